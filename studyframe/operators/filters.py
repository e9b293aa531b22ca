"""Declarative filters on table columns and on values inside record payloads.

A filter maps names to conditions, which are combined with AND::

    {"formKey": ["AE", "LAB"], "grade": (">=", 2), "deleted": False, "parent_record_id": None}

A scalar tests equality, a list tests membership, an (operator, value) tuple is a comparison, and
``None`` is a null check. Nulls match only the null check, and an empty list matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from numbers import Number
from typing import Any

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.functions.naming import snake_case
from studyframe.functions.quoting import identifier, is_in, literal
from studyframe.operators.frames import with_column_once

Filter = Mapping[str, Any]

OPERATORS = ("==", "!=", "<", "<=", ">", ">=")


def _combine_conditions(conditions: list[str], logical_operator: str) -> str:
    identity = "TRUE" if logical_operator == "AND" else "FALSE"
    return (
        f" {logical_operator} ".join(f"({condition})" for condition in conditions)
        or identity
    )


def _parse_comparison(condition: Any) -> tuple[str, Any]:
    operator, value = condition if isinstance(condition, tuple) else ("==", condition)
    if operator not in OPERATORS:
        raise ValueError(f"unknown operator {operator!r}; choose from {OPERATORS}")
    if value is None and operator not in ("==", "!="):
        raise ValueError(f"null cannot be compared with {operator!r}")
    return operator, value


def _build_column_predicate(column: str, condition: Any) -> str:
    if isinstance(condition, list):
        in_predicate = is_in(
            column, (value for value in condition if value is not None)
        )
        return (
            f"{in_predicate} OR {column} IS NULL" if None in condition else in_predicate
        )
    operator, value = _parse_comparison(condition)
    if value is None:
        return f"{column} IS NULL" if operator == "==" else f"{column} IS NOT NULL"
    return f"{column} {operator} {literal(value)}"


def merge_filters(base: Filter | None, overrides: Filter | None) -> dict[str, Any]:
    """Merge two filters, normalizing column names to snake_case. ``overrides`` takes precedence."""
    return {
        snake_case(name): condition
        for spec in (base, overrides)
        for name, condition in (spec or {}).items()
    }


def scope_to_study(
    spec: Filter | None, study_key: str | None = None, default_study: str | None = None
) -> dict[str, Any]:
    """Scope a filter to a study. Precedence is ``study_key``, then the study in ``spec``, then ``default_study``."""
    spec_with_default = merge_filters(
        {"study_key": default_study} if default_study else None, spec
    )
    return merge_filters(
        spec_with_default, {"study_key": study_key} if study_key else None
    )


def build_predicate(table: DataFrame, spec: Filter | None) -> str:
    """Build the SQL predicate for a filter on ``table``. Names may be camelCase or snake_case."""
    predicates = []
    for name, condition in (spec or {}).items():
        column = name if name in table.columns else snake_case(name)
        if column not in table.columns:
            raise ValueError(f"unknown column {name!r}; the table has {table.columns}")
        predicates.append(_build_column_predicate(identifier(column), condition))
    return _combine_conditions(predicates, "AND")


def filter_table(
    table: DataFrame,
    spec: Filter | None,
    *,
    study_key: str | None = None,
    default_study: str | None = None,
) -> DataFrame:
    """Filter an entity table by ``spec``, optionally scoped to a study (see ``scope_to_study``)."""
    if study_key or default_study:
        spec = scope_to_study(spec, study_key, default_study)
    return table.where(build_predicate(table, spec))


def _build_payload_predicate(token: str, condition: Any) -> str:
    if isinstance(condition, list):
        return _combine_conditions(
            [_build_payload_predicate(token, value) for value in condition], "OR"
        )
    operator, value = _parse_comparison(condition)
    if value is None:
        return f"coalesce({token}, 'null') {operator} 'null'"
    for value_type, reader in (
        (bool, json_text.boolean),
        (Number, json_text.number),
        (str, json_text.string),
    ):
        if isinstance(value, value_type):
            return f"{reader(token)} {operator} {literal(value)}"
    raise TypeError(
        f"payload values are booleans, numbers or strings, not {type(value).__name__}"
    )


def build_payload_prefilter(spec: Filter) -> str:
    """Build a cheap substring predicate to avoid parsing payloads that cannot match ``spec``.

    Every required key must appear in the raw JSON. Payloads containing a backslash always pass,
    because a key could be written with escape sequences.
    """

    def allows_missing_key(condition: Any) -> bool:
        options = condition if isinstance(condition, list) else [condition]
        return any(_parse_comparison(option) == ("==", None) for option in options)

    quoted_keys = [
        f'"{key}"'
        for key, condition in spec.items()
        if not allows_missing_key(condition)
    ]
    contains_keys = _combine_conditions(
        [f"contains(record_data, {literal(key)})" for key in quoted_keys], "AND"
    )
    return rf"{contains_keys} OR contains(record_data, '\\')"


def matching_payload(records: DataFrame, spec: Filter) -> DataFrame:
    """Filter records by their top-level payload values and add the parsed ``payload`` column.

    Keys match exactly and types are not coerced: the string ``"3"`` is not a number and ``0`` is not false.
    """
    predicates = [
        _build_payload_predicate(json_text.member("payload", key), condition)
        for key, condition in spec.items()
    ]
    parsed = with_column_once(
        records.where(build_payload_prefilter(spec)),
        "payload",
        json_text.checked_members("record_data"),
    )
    return parsed.where(_combine_conditions(predicates, "AND"))
