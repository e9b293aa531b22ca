"""Parse, explode and flatten record payloads. Null, malformed and non-object payloads are treated as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.operators.frames import with_column_once

_PAYLOAD = json_text.checked_members("record_data")


def with_payload(records: DataFrame) -> DataFrame:
    """Add ``payload``, a map from each top-level key to its JSON token."""
    return with_column_once(records, "payload", _PAYLOAD)


def explode_payload(records: DataFrame) -> DataFrame:
    """Return one row per top-level payload key, replacing ``record_data`` with ``variable_name`` and ``token``."""
    return records.selectExpr(
        "*", f"explode({_PAYLOAD}) AS (variable_name, token)"
    ).drop("record_data")


def build_long_table(records: DataFrame) -> DataFrame:
    """Return one row per payload value, including undeclared variables, with the record's modification time."""
    return explode_payload(records).selectExpr(
        "study_key",
        "record_id",
        "form_id",
        "variable_name",
        f"{json_text.text('token')} AS value",
        "date_modified AS timestamp",
    )


def _leaf_values_sql() -> str:
    """Build SQL for an array of the payload's non-object values, each with ``path``, ``depth`` and ``token``.

    The traversal is breadth-first: ``fresh`` holds the current level and ``done`` accumulates the leaves.
    """
    is_nested = json_text.is_object("leaf.token")
    top_level = f"transform(map_entries({_PAYLOAD}), top -> struct(top.key AS path, 1 AS depth, top.value AS token))"
    children = (
        f"transform(map_entries({json_text.object_members('leaf.token')}), child ->"
        " struct(concat(leaf.path, '_', child.key) AS path, leaf.depth + 1 AS depth, child.value AS token))"
    )
    return f"""
        aggregate(
            array_repeat(0, {json_text.depth_bound('record_data')} - 1),
            struct({top_level} AS fresh, CAST(array() AS ARRAY<STRUCT<path STRING, depth INT, token STRING>>) AS done),
            (walk, level) -> IF(size(walk.fresh) = 0, walk, struct(
                flatten(transform(filter(walk.fresh, leaf -> {is_nested}), leaf -> {children})) AS fresh,
                concat(walk.done, filter(walk.fresh, leaf -> NOT {is_nested})) AS done)),
            walk -> concat(walk.done, walk.fresh))"""


def flatten_payload(records: DataFrame) -> DataFrame:
    """Replace ``record_data`` with ``cells``, a map from each payload path to its text value.

    Nested keys are joined with ``_`` to any depth; arrays are not flattened. If two paths in a
    record collide, the deeper value takes precedence. Each record is flattened within its own
    row, so no shuffle is needed.
    """
    deduplicated_leaves = (
        "filter(leaves, (leaf, at) -> NOT leaf.path <=> get(leaves, at + 1).path)"
    )
    cells = f"map_from_entries(transform({deduplicated_leaves}, leaf -> struct(leaf.path, {json_text.text('leaf.token')})))"
    with_sorted_leaves = with_column_once(
        records, "leaves", f"sort_array({_leaf_values_sql()})"
    )
    return with_column_once(with_sorted_leaves, "cells", cells).drop(
        "leaves", "record_data"
    )
