"""Record history: the revision audit log and field-level changes between versions.

``revisions`` and ``queries`` must already be deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame

from studyframe.functions import json_text, timestamps
from studyframe.functions.quoting import literal, literals
from studyframe.operators.filters import Filter, filter_table, merge_filters
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    with_column_once,
    first_per_key,
    lookup_join,
)
from studyframe.operators.sequences import id_slice, with_neighbours
from studyframe.operators.versions import RECORD_KEY


def audit_trail(
    revision_log: DataFrame,
    start: date | None = None,
    end: date | None = None,
    base_filter: Filter | None = None,
    **filters: Any,
) -> DataFrame:
    """Return the revisions between ``start`` and ``end`` (inclusive) that match the filters.

    Keyword filters override ``base_filter`` on the same field. ``revision_log`` may contain duplicates;
    it is filtered before deduplication to allow predicate pushdown.
    """
    in_period = revision_log.where(timestamps.within_days("date_created", start, end))
    return filter_table(in_period, merge_filters(base_filter, filters)).dropDuplicates(
        ["record_revision_id"]
    )


def get_field_changes(versions: DataFrame) -> DataFrame:
    """Return the payload keys added, removed or changed between consecutive versions of a record.

    Versions without a valid payload are skipped. Values are compared as JSON, not as text.
    """
    edit_flags = aggregate(
        versions, ["record_id"], edited="min(date_modified) < max(date_modified)"
    )
    edited = lookup_join(
        versions, edit_flags.where("edited"), ["record_id"], "left_semi"
    )
    deduplicated = with_column_once(
        edited.dropDuplicates(["record_id", "date_modified"]),
        "readable",
        json_text.is_valid_object("record_data"),
    )
    changed_versions = with_neighbours(
        deduplicated.where("readable"),
        "record_data",
        keys=["record_id"],
        order=["date_modified"],
        slices=[timestamps.time_bucket("date_modified", 3600)],
    ).where("previous <> record_data")
    value_pairs_sql = (
        f"map_zip_with({json_text.object_members('previous')}, {json_text.object_members('record_data')},"
        " (name, old, new) -> struct(old, new))"
    )
    is_json_equal = (
        f"{json_text.canonical('side.old')} <=> {json_text.canonical('side.new')}"
    )
    return (
        changed_versions.selectExpr(
            "*", f"explode({value_pairs_sql}) AS (variable_name, side)"
        )
        .where(f"NOT side.old <=> side.new AND NOT {is_json_equal}")
        .selectExpr(
            "record_id",
            "date_modified",
            "variable_name",
            "study_key",
            "form_key",
            "CASE WHEN side.old IS NULL THEN 'added' WHEN side.new IS NULL THEN 'removed' ELSE 'changed' END AS change",
            f"{json_text.text('side.old')} AS old_value",
            f"{json_text.text('side.new')} AS new_value",
        )
    )


def join_queries_to_revisions(
    queries: DataFrame, revisions: DataFrame, tolerance: timedelta = timedelta(days=30)
) -> DataFrame:
    """Join each query on an audited record to the revision it was raised on and the next one within ``tolerance``.

    This is an as-of join. Query and revision timestamps are unioned into one timeline per
    record, which avoids joining each query to every revision of its record.
    """
    join_keys = [*RECORD_KEY, "date_created"]
    record_queries = queries.where("record_id IS NOT NULL").select(
        "annotation_id", *join_keys
    )
    revision_sql = "struct(record_revision_id AS id, date_created AS made_at, record_status, reason_for_change) AS revision"
    # Queries sort after revisions with the same timestamp.
    timeline = revisions.selectExpr(*join_keys, "0 AS turn", revision_sql).unionByName(
        record_queries.selectExpr(*join_keys, "1 AS turn").distinct(),
        allowMissingColumns=True,
    )
    matches = with_neighbours(
        timeline,
        "revision",
        keys=RECORD_KEY,
        order=["date_created", "turn", "revision.id"],
        slices=["date(date_created)"],
    ).where("turn = 1 AND (previous IS NOT NULL OR next IS NOT NULL)")
    in_tolerance = f"{timestamps.seconds_between('date_created', 'next.made_at')} <= {tolerance.total_seconds()}"
    return lookup_join(
        record_queries,
        with_columns(matches, next=f"IF({in_tolerance}, next, NULL)"),
        join_keys,
        "inner",
    ).selectExpr(
        "annotation_id",
        *RECORD_KEY,
        "previous.id AS before_revision_id",
        "previous.record_status AS status_before",
        "next.id AS after_revision_id",
        "next.reason_for_change",
        f"{timestamps.hours_between('date_created', 'next.made_at')} AS hours_to_change",
    )


def count_statuses_at_cutoffs(
    revisions: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Count records by study and status as of 00:00 on each cutoff date.

    Only a record's latest revision before each cutoff is needed, so its window has at most one row per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    cutoff_index_sql = " + ".join(
        f"int(date(date_created) >= {literal(cutoff)})" for cutoff in cutoffs
    )
    bucketed = with_columns(revisions, first_cut=cutoff_index_sql).where(
        f"first_cut < {len(cutoffs)}"
    )
    latest_revisions = first_per_key(
        bucketed,
        [*RECORD_KEY, "first_cut"],
        "date_created DESC, record_revision_id DESC",
    )
    validity_ranges = with_columns(
        latest_revisions,
        end_cut=f"lead(first_cut, 1, {len(cutoffs)}) OVER (PARTITION BY study_key, record_id ORDER BY first_cut)",
        record_status="coalesce(record_status, '')",
    ).where("deleted IS NOT TRUE")
    cutoff_dates_sql = f"explode(slice(array({literals(cutoffs)}), first_cut + 1, end_cut - first_cut)) AS cut_date"
    snapshots = validity_ranges.selectExpr(
        cutoff_dates_sql, "study_key", "record_status"
    )
    return aggregate(snapshots, snapshots.columns, record_count="count(*)")


def find_audit_log_defects(revisions: DataFrame) -> DataFrame:
    """Return records with missing or duplicate revision numbers, or out-of-order revision timestamps."""
    ordered = with_neighbours(
        revisions,
        "date_created",
        keys=RECORD_KEY,
        order=["record_revision", "record_revision_id"],
        slices=[
            id_slice("record_revision"),
            f"struct(record_revision, {id_slice('record_revision_id')})",
        ],
    )
    revision_counts = aggregate(
        ordered,
        [*RECORD_KEY, "record_revision"],
        uses="count(*)",
        backwards="count_if(date_created < previous)",
    )
    return aggregate(
        revision_counts,
        RECORD_KEY,
        revision_count="sum(uses)",
        max_revision="max(record_revision)",
        missing_count="greatest(max(record_revision), 0) - count_if(record_revision > 0)",
        repeated_count="sum(uses) - count(*)",
        backwards_count="sum(backwards)",
    ).where("missing_count + repeated_count + backwards_count > 0")


def sessionize_revisions(
    revisions: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each user's revisions into sessions separated by more than ``gap`` of inactivity.

    A session boundary cannot fall within a time bucket of length ``gap``, so the window runs over
    buckets. This bounds the rows per user regardless of how many revisions a device writes.
    """
    gap_seconds = int(gap.total_seconds())
    user_key = ["study_key", "user_login"]
    window = "OVER (PARTITION BY study_key, user_login ORDER BY slot)"
    bucketed_revisions = with_columns(
        revisions.withColumnRenamed("user", "user_login").where(
            "user_login IS NOT NULL"
        ),
        slot=timestamps.time_bucket("date_created", gap_seconds),
    )
    buckets = aggregate(
        bucketed_revisions,
        [*user_key, "slot"],
        opened="min(date_created)",
        closed="max(date_created)",
    )
    gaps = with_columns(
        buckets, pause=timestamps.seconds_between(f"lag(closed) {window}", "opened")
    )
    sessions = gaps.selectExpr(
        *user_key,
        "slot",
        f"max(IF(pause <= {gap_seconds}, NULL, opened)) {window} AS session_start",
    )
    return aggregate(
        lookup_join(bucketed_revisions, sessions, [*user_key, "slot"], "inner"),
        [*user_key, "session_start"],
        session_end="max(date_created)",
        revision_count="count(*)",
        record_count="count(DISTINCT record_id)",
        edit_count="count_if(record_revision > 1)",
    )
