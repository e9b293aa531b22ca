"""Parse JSON items from list responses into typed rows using an entity's declared fields."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame

from studyframe.entities import STUDIES, Entity, Fields, FieldKind
from studyframe.functions import coercion, json_text
from studyframe.functions.json_text import evaluate_once
from studyframe.functions.naming import camel_case
from studyframe.functions.quoting import identifier, literal
from studyframe.operators.frames import with_columns, with_column_once, first_per_key
from studyframe.sources.pages import (
    explode_page_items,
    filter_pages_by_entity,
    with_fields,
)

# Timestamp fields across all entities, in priority order for reporting parse failures.
TIMESTAMP_FIELDS: Fields = {
    "date_created": FieldKind.TIME,
    "date_modified": FieldKind.TIME,
    "enrollment_start_date": FieldKind.TIME,
    "start_date": FieldKind.TIME,
    "end_date": FieldKind.TIME,
    "due_date": FieldKind.TIME,
    "visit_date": FieldKind.TIME,
    "date_coded": FieldKind.TIME,
    "keywords": {"date_added": FieldKind.TIME},
    "query_comments": {"date": FieldKind.TIME},
    "roles": {"date_created": FieldKind.TIME, "date_modified": FieldKind.TIME},
}

Readers = dict[FieldKind, Callable[[str], str]]

_READERS: Readers = {
    FieldKind.TEXT: coercion.text,
    FieldKind.OPTIONAL_TEXT: coercion.optional_text,
    FieldKind.FLAG: coercion.flag,
    FieldKind.TIME: partial(coercion.timestamp, if_absent="fetched_at"),
    FieldKind.OPTIONAL_TIME: coercion.optional_timestamp,
    FieldKind.PAYLOAD: coercion.payload,
}


def _parse_struct(members: str, fields: Fields, readers: Readers) -> str:
    def parse_field(name: str, kind: FieldKind | Fields) -> str:
        reader = (
            readers[kind]
            if isinstance(kind, FieldKind)
            else partial(_parse_struct_array, fields=kind, readers=readers)
        )
        return f"{literal(name)}, {evaluate_once(coercion.field_token(members, name), reader)}"

    return f"named_struct({', '.join(parse_field(name, kind) for name, kind in fields.items())})"


def _parse_struct_array(token: str, fields: Fields, readers: Readers) -> str:
    member_maps = f"transform({coercion.list_tokens(token)}, _element -> {json_text.members('_element')})"
    return f"transform({member_maps}, _members -> {_parse_struct('_members', fields, readers)})"


def _parse_failure_conditions(
    fields: Fields, *kinds: FieldKind
) -> Iterator[tuple[str, str]]:
    """Yield the API field name and a parse-failure predicate for each field of the given kinds."""
    for name, kind in fields.items():
        if not isinstance(kind, FieldKind):
            for subfield in (subfield for subfield in kind if kind[subfield] in kinds):
                yield camel_case(
                    f"{name}.{subfield}"
                ), f"exists(typed.{name}, _row -> _row.{identifier(subfield)} IS NULL)"
        elif kind is FieldKind.OPTIONAL_TIME and kind in kinds:
            is_empty = evaluate_once(
                coercion.field_token("fields", name), coercion.is_empty_timestamp
            )
            yield camel_case(name), f"typed.{name} IS NULL AND NOT {is_empty}"
        elif kind in kinds:
            yield camel_case(name), f"typed.{name} IS NULL"


def _rejection_struct(reason: str, field: str | None = None) -> str:
    return f"named_struct('reason', '{reason}', 'field', string({literal(field)}))"


def normalize(
    items: DataFrame,
    fields: Fields,
    *,
    integer_default: int = 0,
    strict_integers: bool = False,
) -> DataFrame:
    """Add a typed column per declared field of the ``item`` token; undeclared keys are dropped.

    ``items`` supplies ``study_key``, which overrides the value in the item, and ``fetched_at``, the
    default for missing timestamps. Items that are not JSON objects or have an invalid timestamp get
    a ``rejection`` struct with ``reason`` and ``field``; that column is null for valid items.
    Empty or invalid integers default to ``integer_default``; ``strict_integers`` rejects invalid ones instead.
    """
    item_fields = {name: kind for name, kind in fields.items() if name != "study_key"}
    kinds_by_reason = {
        "bad_integer": [FieldKind.INTEGER] * strict_integers,
        "bad_timestamp": [FieldKind.TIME, FieldKind.OPTIONAL_TIME],
    }
    rejection_cases = [
        f"WHEN {json_text.is_object('item')} IS NOT TRUE THEN {_rejection_struct('not_object')}"
    ] + [
        f"WHEN {condition} THEN {_rejection_struct(reason, field_name)}"
        for reason, kinds in kinds_by_reason.items()
        for field_name, condition in _parse_failure_conditions(item_fields, *kinds)
    ]
    readers = _READERS | {
        FieldKind.INTEGER: partial(
            coercion.integer, default=integer_default, strict=strict_integers
        )
    }
    parsed = with_column_once(
        with_fields(items), "typed", _parse_struct("fields", item_fields, readers)
    )
    passthrough_columns = [name for name in items.columns if name not in item_fields]
    return parsed.selectExpr(
        *passthrough_columns,
        "fields",
        "typed.*",
        f"CASE {' '.join(rejection_cases)} END AS rejection",
    )


def reject_missing_ids(
    df: DataFrame, id_field: str, *, accept_true: bool = False
) -> DataFrame:
    """Mark normalized rows as rejected if their id is 0 or was defaulted, preserving existing rejections.

    Ids coerced from JSON ``true`` are also rejected unless ``accept_true`` is set.
    """
    token = coercion.field_token("fields", id_field)
    is_string_id = dict(df.dtypes)[id_field] == "string"
    is_invalid = (
        f"{id_field} IN ('', '0', 'False')"
        if is_string_id
        else f"{evaluate_once(token, coercion.integer)} = 0"
    )
    if not accept_true:
        is_invalid += f" OR {token} = 'true'"
    id_rejection = _rejection_struct("bad_id", camel_case(id_field))
    return with_columns(
        df, rejection=f"coalesce(rejection, IF({is_invalid}, {id_rejection}, NULL))"
    )


def _get_valid_rows(pages: DataFrame, entity: Entity) -> DataFrame:
    return normalize(
        explode_page_items(filter_pages_by_entity(pages, entity)), entity.fields
    ).where("rejection IS NULL")


def get_latest_entity_rows(pages: DataFrame, entity: Entity) -> DataFrame:
    """Parse ``entity`` rows from ingested pages, keeping the latest valid row per study and id."""
    latest = first_per_key(
        _get_valid_rows(pages, entity),
        ["study_key", entity.id_field],
        "page_id DESC, item_pos DESC",
    )
    return latest.select(*entity.fields)


def get_first_listed_studies(pages: DataFrame) -> DataFrame:
    """Return the first valid row for each study, using the study key in the item itself.

    The page's study key is ignored because a service-wide listing contains multiple studies.
    """
    item_study_key = evaluate_once(
        coercion.field_token("fields", "study_key"), json_text.string
    )
    studies = with_columns(
        _get_valid_rows(pages, STUDIES), study_key=item_study_key
    ).where("study_key IS NOT NULL")
    return first_per_key(studies, ["study_key"], "page_id, item_pos").select(
        *STUDIES.fields
    )


def with_full_name(users: DataFrame) -> DataFrame:
    """Add ``name``: first and last name joined by a space, skipping empty parts."""
    return with_columns(
        users, name="concat_ws(' ', nullif(first_name, ''), nullif(last_name, ''))"
    )
