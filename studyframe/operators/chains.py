"""Traverse parent-child relationships of any depth for record hierarchies and visit schedules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from studyframe.operators.frames import (
    aggregate,
    with_columns,
    lookup_join,
    select_columns,
)
from studyframe.workspace import materialize

_JUMPS_PER_PASS = 3


def _extend_paths(walks: DataFrame, onward: DataFrame) -> DataFrame:
    """Extend each unresolved path in ``walks`` with the ``onward`` path that starts at its last node."""
    keyed_paths = with_columns(walks, stop="IF(status IS NULL, reached, NULL)")
    return lookup_join(keyed_paths, onward, ["study_key", "stop"]).selectExpr(
        "study_key",
        "node",
        "coalesce(status, onward.status) AS status",
        "coalesce(onward.reached, reached) AS reached",
        "try_add(depth, coalesce(onward.depth, 0)) AS depth",
        "try_add(distance, coalesce(onward.distance, 0)) AS distance",
    )


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Traverse ``parent`` edges from each ``node`` within its ``study_key``, summing ``weight``.

    ``status`` is ``rooted`` if the path ends at a node without a parent, ``orphaned`` if it ends
    at one whose parent does not exist, and ``cyclic`` if it enters a cycle. Unless cyclic, ``reached``
    is the terminal node, ``depth`` the number of edges and ``distance`` their total weight.

    Paths are extended by pointer jumping, so each pass quadruples their length and only non-root
    nodes are processed. If a pass resolves no paths, all remaining paths are cyclic.
    """
    roots = edges.where("parent IS NULL").selectExpr(
        "study_key",
        "node",
        "'rooted' AS status",
        "node AS reached",
        "0L AS depth",
        "0L AS distance",
    )
    parents = edges.selectExpr(
        "study_key", "node AS parent", "parent IS NULL AS parent_is_root"
    )
    initial_paths = lookup_join(
        edges.where("parent IS NOT NULL"), parents, ["study_key", "parent"]
    ).selectExpr(
        "study_key",
        "node",
        "CASE WHEN parent_is_root IS NULL THEN 'orphaned' WHEN parent_is_root THEN 'rooted' END AS status",
        "IF(parent_is_root IS NULL, node, parent) AS reached",
        "IF(parent_is_root IS NULL, 0L, 1L) AS depth",
        "IF(parent_is_root IS NULL, 0L, weight) AS distance",
    )
    resolved = []
    paths = initial_paths
    prev_unresolved_count = None
    while True:
        paths = materialize(paths, "walks")
        resolved.append(paths.where("status IS NOT NULL"))
        unresolved = paths.where("status IS NULL")
        unresolved_count = unresolved.count()
        if unresolved_count in (0, prev_unresolved_count):
            break
        path_lookup = reduce(DataFrame.union, resolved[:-1], paths).selectExpr(
            "study_key",
            "node AS stop",
            "struct(status, reached, depth, distance) AS onward",
        )
        paths = reduce(_extend_paths, [path_lookup] * _JUMPS_PER_PASS, unresolved)
        prev_unresolved_count = unresolved_count
    cyclic = unresolved.selectExpr(
        "study_key", "node", "'cyclic'", "NULL", "NULL", "NULL"
    )
    return reduce(DataFrame.union, [roots, *resolved, cyclic])


def build_record_hierarchy(records: DataFrame) -> DataFrame:
    """Resolve each record to its root record, such as a follow-up to its original event."""
    edges = select_columns(
        records,
        "study_key",
        node="record_id",
        parent="nullif(parent_record_id, 0)",
        weight="0L",
    )
    paths = resolve_roots(edges)
    return paths.selectExpr(
        "node AS record_id", "study_key", "status", "reached AS root_record_id", "depth"
    )


def build_interval_schedule(intervals: DataFrame) -> DataFrame:
    """Resolve chains of anchored intervals into due days and visit windows relative to the root interval.

    Anchors are referenced by name, which resolves to the study's first interval with that name.
    """
    ids_by_name = aggregate(
        intervals,
        ["study_key", "interval_name"],
        anchor_id="min(struct(ord, interval_id)).interval_id",
    )
    anchors = ids_by_name.withColumnRenamed("interval_name", "defined_using_interval")
    edges = lookup_join(
        intervals, anchors, ["study_key", "defined_using_interval"]
    ).selectExpr(
        "study_key",
        "string(interval_id) AS node",
        "IF(defined_using_interval <> '', coalesce(string(anchor_id), 'unknown'), NULL) AS parent",
        "coalesce(due_date_will_be_in, 0) AS weight",
    )
    paths = with_columns(resolve_roots(edges), interval_id="bigint(node)").drop(
        "study_key"
    )
    return intervals.join(paths, "interval_id").selectExpr(
        "interval_id",
        "study_key",
        "interval_name",
        "CASE status WHEN 'rooted' THEN 'resolved' WHEN 'orphaned' THEN 'missing_anchor' ELSE status END AS status",
        "IF(status = 'rooted', bigint(reached), NULL) AS root_interval_id",
        "IF(status = 'rooted', depth, NULL) AS depth",
        "IF(status = 'rooted', distance, NULL) AS due_day",
        "IF(status = 'rooted', distance - coalesce(negative_slack, 0), NULL) AS first_day",
        "IF(status = 'rooted', distance + coalesce(positive_slack, 0), NULL) AS last_day",
    )
