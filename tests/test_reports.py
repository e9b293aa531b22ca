"""Edge-case tests for the report operators, using hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from studyframe.operators import (
    audit_log,
    chains,
    conduct,
    control,
    data_queries,
    quality,
)
from tests.support import START_DATE, at, create_df, collect_sorted_rows, table


def make_comment_thread(*comments: tuple) -> dict:
    return {
        "query_comments": [
            dict(zip(("sequence", "closed", "date"), comment)) for comment in comments
        ]
    }


def test_query_state_uses_comment_with_highest_sequence(spark):
    threads = [
        make_comment_thread((2, True), (1, False)),
        make_comment_thread((2, None), (2, True)),
        make_comment_thread((None, True), (0, False)),
    ]
    queries_df = table(spark, "data_queries", {}, make_comment_thread(), *threads)
    states = [
        state
        for _, state in collect_sorted_rows(
            data_queries.with_state(queries_df), "annotation_id", "state"
        )
    ]
    assert states == ["unknown", "unknown", "closed", "open", "closed"]
    counts_df = data_queries.count_by_state(
        queries_df, create_df(spark, "study_key STRING", ("QUIET",))
    )
    assert [count for *_, count in collect_sorted_rows(counts_df)] == [0, 0, 0, 2, 1, 2]


def test_resolution_quantiles_are_interpolated(spark):
    closed_threads = [
        make_comment_thread((1, True, at(hours=hours))) for hours in (1, 1, 3, -1)
    ]
    reopened_thread = make_comment_thread(
        (1, True, at()), (2, False, at()), (3, True, at(hours=13))
    )
    (study_stats,) = collect_sorted_rows(
        data_queries.compute_resolution_times(
            table(spark, "data_queries", *closed_threads, reopened_thread)
        )
    )
    assert study_stats[1:] == pytest.approx((4, 1, 4.5, 2, 10))


def test_gap_equal_to_session_timeout_continues_session(spark):
    timestamps = [at(), at(), at(minutes=30), at(minutes=60, microseconds=1)]
    revisions_df = table(
        spark,
        "record_revisions",
        *({"user": "nurse", "date_created": ts} for ts in timestamps),
        {},
    )
    sessions = collect_sorted_rows(
        audit_log.sessionize_revisions(revisions_df),
        "session_start",
        "session_end",
        "revision_count",
    )
    assert sessions == [
        (timestamps[0], timestamps[2], 3),
        (timestamps[3], timestamps[3], 1),
    ]


def test_joins_query_to_previous_and_next_revisions(spark):
    revisions_df = table(
        spark,
        "record_revisions",
        *({"date_created": at(days=day)} for day in (0, 0, 40, 40)),
    )
    queries_df = table(
        spark,
        "data_queries",
        *({"date_created": at(days=day)} for day in (-1, 0, 10)),
        {"record_id": 9},
    )
    joined_df = audit_log.join_queries_to_revisions(queries_df, revisions_df)
    assert collect_sorted_rows(
        joined_df,
        "annotation_id",
        "before_revision_id",
        "after_revision_id",
        "hours_to_change",
    ) == [
        (1, None, 1, 24),
        (2, 2, None, None),
        (3, 2, 3, 720),
    ]


def test_status_uses_latest_revision_strictly_before_cutoff(spark):
    revisions_df = table(
        spark,
        "record_revisions",
        {"date_created": datetime(2024, 1, 15), "record_status": "open"},
        {"date_created": datetime(2024, 2, 1)},
        {"date_created": datetime(2024, 4, 9), "deleted": True},
    )
    status_counts_df = audit_log.count_statuses_at_cutoffs(
        revisions_df, [date(2024, month, 1) for month in range(1, 6)]
    )
    assert collect_sorted_rows(
        status_counts_df, "month(cut_date)", "record_status"
    ) == [(2, "open"), (3, ""), (4, "")]


def test_field_changes_compare_json_and_skip_malformed_versions(spark):
    # The middle payload is deliberately truncated.
    payloads = [
        '{"a":1,"b":{"x":1,"y":2},"c":null}',
        '{"a":',
        '{"b": {"y":2,"x":1}, "a":"1", "d":null}',
    ]
    rows = (
        {"record_id": 1, "date_modified": at(days=day), "record_data": payload}
        for day, payload in enumerate(payloads)
    )
    changes_df = audit_log.get_field_changes(table(spark, "form_records", *rows))
    assert collect_sorted_rows(
        changes_df, "variable_name", "change", "old_value", "new_value"
    ) == [
        ("a", "changed", "1", "1"),
        ("c", "removed", None, None),
        ("d", "added", None, None),
    ]


def test_duplicate_detection_ignores_key_order_but_not_types(spark):
    records_df = table(
        spark,
        "form_records",
        {"record_data": '{"a":1,"b":[1,2]}', "visit_id": 0},
        {"record_data": '{ "b":[1,2], "a":1 }', "date_created": at(days=-1)},
        *(
            {"record_data": payload}
            for payload in ('{"a":"1","b":[1,2]}', '{"a":1,"b":[2,1]}', "{}", "{}")
        ),
    )
    assert collect_sorted_rows(
        quality.find_duplicate_entries(records_df),
        "record_id",
        "original_record_id",
        "group_size",
    ) == [(1, 2, 2)]


def test_change_and_duplicate_detection_ignore_numeric_notation(spark):
    payloads = ['{"a":0.0005,"b":[100]}', '{"a":5e-4,"b":[1e2]}']
    rows = [
        {"date_modified": at(days=day), "record_data": payload}
        for day, payload in enumerate(payloads)
    ]
    assert audit_log.get_field_changes(
        table(spark, "form_records", *(row | {"record_id": 1} for row in rows))
    ).isEmpty()
    assert collect_sorted_rows(
        quality.find_duplicate_entries(table(spark, "form_records", *rows)), "record_id"
    ) == [(2,)]


def test_only_a_successful_day_ends_a_failure_streak(spark):
    runs = [
        (0, "FAILED"),
        (1, "PENDING"),
        (3, "FAILED"),
        (4, "SUCCESS"),
        (4, "FAILED"),
        (5, "FAILED"),
    ]
    rows = (
        {"load_date": START_DATE + timedelta(days=day), "extraction_status": status}
        for day, status in runs
    )
    streaks_df = control.find_failure_streaks(table(spark, "forms_control", *rows))
    assert collect_sorted_rows(
        streaks_df,
        "day(first_failed)",
        "day(last_failed)",
        "failed_days",
        "day(recovered_on)",
    ) == [
        (1, 4, 2, 5),
        (6, 6, 1, None),
    ]


def test_enrollment_curve_fills_gaps_through_last_enrollment_month(spark):
    enrollments = [("a", 1, 1), ("a", 2, 2), ("b", 2, 3), ("c", 2, 3)]
    rows = (
        {
            "subject_key": key,
            "site_id": site_id,
            "enrollment_start_date": datetime(2024, month, 28),
        }
        for key, site_id, month in enrollments
    )
    curve_df = conduct.enrollment_curve(table(spark, "study_subjects", *rows))
    assert collect_sorted_rows(
        curve_df, "site_id", "month(month)", "enrolled", "site_total", "study_total"
    ) == [
        (1, 1, 1, 1, 1),
        (1, 2, 0, 1, 1),
        (1, 3, 0, 1, 3),
        (2, 3, 2, 2, 3),
    ]


def test_interval_schedule_accumulates_offsets_along_anchor_chain(spark):
    anchors = {
        "Start": "",
        "Week 1": "Start",
        "Week 2": "Week 1",
        "Lost": "Nowhere",
        "After": "Lost",
        "Loop": "Loop",
    }
    weekly_interval = {"due_date_will_be_in": 7, "negative_slack": 2}
    rows = (
        {"interval_name": name, "defined_using_interval": anchor, **weekly_interval}
        for name, anchor in anchors.items()
    )
    schedule_df = chains.build_interval_schedule(table(spark, "study_intervals", *rows))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            schedule_df, "interval_id", "status", "first_day", "last_day"
        )
    ] == [
        ("resolved", -2, 0),
        ("resolved", 5, 7),
        ("resolved", 12, 14),
        ("missing_anchor", None, None),
        ("missing_anchor", None, None),
        ("cyclic", None, None),
    ]
