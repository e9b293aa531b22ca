"""What the type names of a variable dictionary mean. Type names ignore case."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
)

from studyframe.functions import json_text
from studyframe.functions.quoting import literals

# Families of dictionary type names.
INTEGER_TYPES = ("int", "integer")
FRACTION_TYPES = ("float", "decimal")
NUMBER_TYPES = ("number", *INTEGER_TYPES, *FRACTION_TYPES)
BOOLEAN_TYPES = ("bool", "boolean")
STRING_TYPES = ("string", "text")
WIDGET_TYPES = ("memo", "date", "radio", "dropdown", "checkbox")


class StorageType(NamedTuple):
    """A column type, and how a token is read into it. A token that does not fit gives null."""

    data_type: DataType
    read: Callable[[str], str]


STORAGE_TYPES = {
    "integer": StorageType(LongType(), json_text.whole_number),
    "number": StorageType(DoubleType(), json_text.number),
    "boolean": StorageType(BooleanType(), json_text.boolean),
    "date": StorageType(DateType(), json_text.calendar_date),
    "text": StorageType(StringType(), json_text.text),
}


def canonical_type(type_name: str) -> str:
    """Fold synonyms into ``string``, ``number`` or a widget type; other names give null."""
    name = f"lower({type_name})"
    return (
        f"CASE WHEN {name} IN ({literals(STRING_TYPES)}) THEN 'string'"
        f" WHEN {name} IN ({literals(NUMBER_TYPES)}) THEN 'number'"
        f" WHEN {name} IN ({literals(WIDGET_TYPES)}) THEN {name} END"
    )


def is_valid_for_type(lower_type: str, token: str) -> str:
    """Whether validation lets a non-null token pass; null for a type it has no rule for.

    Validation reads ``number`` as a whole number, and lets booleans pass as numbers.
    """
    is_boolean = json_text.is_boolean(token)
    return (
        f"CASE WHEN {lower_type} IN ({literals(FRACTION_TYPES)})"
        f" THEN {json_text.is_number(token)} OR {is_boolean}"
        f" WHEN {lower_type} IN ({literals(NUMBER_TYPES)})"
        f" THEN {json_text.is_integer(token)} OR {is_boolean}"
        f" WHEN {lower_type} IN ({literals(BOOLEAN_TYPES)}) THEN {is_boolean}"
        f" WHEN {lower_type} IN ({literals(STRING_TYPES)}) THEN {json_text.is_string(token)} END"
    )


def storage_kind(lower_type: str) -> str:
    """How analysis stores a type: as ``integer``, ``number``, ``boolean``, ``date`` or ``text``."""
    return (
        f"CASE WHEN {lower_type} IN ({literals(INTEGER_TYPES)}) THEN 'integer'"
        f" WHEN {lower_type} IN ({literals(NUMBER_TYPES)}) THEN 'number'"
        f" WHEN {lower_type} IN ({literals(BOOLEAN_TYPES)}, 'checkbox') THEN 'boolean'"
        f" WHEN {lower_type} = 'date' THEN 'date' ELSE 'text' END"
    )
