"""Tests that streaming output is independent of input order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studyframe.plans import streams
from studyframe.plans.statements import build_statement
from studyframe.sources.tables import StudyTables
from studyframe.streaming import activity, records, requests, runner
from tests.support import (
    at,
    diff_against_sql,
    page,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

SOURCE_TABLES = {
    "stream_raw_history": "api_pages",
    "stream_current_records": "form_records",
    "stream_request_validation": "write_requests",
    "stream_job_outcomes": "job_polls",
    "stream_revision_activity": "record_revisions",
}


def stop_after_writing(stream, checkpoint, apply, *mode):
    """Run ``catch_up``, simulating a crash after the micro-batch is written but before the checkpoint commit."""

    def apply_and_fail(batch_df, batch_id):
        apply(batch_df, batch_id)
        raise InterruptedError

    runner.catch_up(stream, checkpoint, apply_and_fail, *mode)


@pytest.mark.parametrize("name", SOURCE_TABLES)
def test_output_is_unaffected_by_out_of_order_input_and_replay(
    spark, small_data, tmp_path, monkeypatch, name
):
    plan = getattr(streams, name)
    input_dir = tmp_path / f"{SOURCE_TABLES[name]}.parquet"
    monkeypatch.setattr(
        streams, "scratch_folder", lambda session, label: str(tmp_path / label)
    )
    pq.write_table(
        pq.read_table(f"{small_data}/form_variables.parquet"),
        tmp_path / "form_variables.parquet",
    )
    source_table = pq.read_table(f"{small_data}/{input_dir.name}")
    shuffled_indices = random.Random(7).sample(
        range(len(source_table)), len(source_table)
    )
    input_dir.mkdir()
    for batch_index in range(3):
        pq.write_table(
            source_table.take(shuffled_indices[batch_index::3]),
            input_dir / f"{batch_index}.parquet",
        )
        # Raw history uses Spark's built-in file sink, so there is no batch handler to inject a failure into.
        if batch_index == 1 and name != "stream_raw_history":
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                for module in (activity, records, requests):
                    patch.setattr(module, "catch_up", stop_after_writing)
                plan(spark, str(tmp_path))
        else:
            result_df = plan(spark, str(tmp_path))
    assert diff_against_sql(result_df, build_statement(name), small_data) is None


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a source table and reads that table as a stream."""

    def append_and_read_stream(table_name, *rows):
        table(spark, table_name, *rows).write.parquet(
            str(tmp_path / f"{table_name}.parquet"), "append"
        )
        return StudyTables(spark, str(tmp_path)).stream(table_name)

    return append_and_read_stream


def test_late_arriving_poll_updates_job_outcome(arrive, tmp_path):
    def process_polls(*polls):
        rows = [
            {"poll_id": second, "observed_at": at(seconds=second), "state": state}
            for second, state in polls
        ]
        return collect_sorted_rows(
            requests.watch_jobs(arrive("job_polls", *rows), str(tmp_path / "out")),
            "outcome",
            "poll_id",
        )

    assert process_polls((200, "RUNNING"), (310, "RUNNING")) == []
    assert process_polls((320, "COMPLETED")) == [("completed", 320)]
    assert process_polls((0, "OPEN")) == [("timed_out", 310)]


def test_late_arriving_version_does_not_restore_deleted_record(arrive, tmp_path):
    output_dir = str(tmp_path / "out")
    records.update_current_records(
        arrive("form_records", {"deleted": True, "date_modified": at(days=1)}),
        output_dir,
    )
    assert collect_sorted_values(
        records.update_current_records(
            arrive("form_records", {}, {}), output_dir
        ).live(),
        "record_id",
    ) == [2]


def test_history_is_partitioned_by_date_and_quarantines_malformed_pages(
    arrive, tmp_path
):
    pages_stream = arrive(
        "api_pages",
        page("records", {"dateCreated": "soon"}),
        page("records", body="{", http_status=200),
    )
    history = records.append_raw_history(pages_stream, str(tmp_path / "out"))
    assert collect_sorted_rows(history.table, "record_id", "raw_item") == [
        (0, '{"dateCreated": "soon"}')
    ]
    assert collect_sorted_rows(history.quarantine, "page_id", "problem", "body") == [
        (2, "malformed", "{")
    ]
    assert (
        tmp_path / "out" / "history" / "route=loaded" / "load_date=2025-01-01"
    ).is_dir()


def test_revision_state_uses_rocksdb_without_changing_session_conf(
    spark, arrive, tmp_path
):
    original_conf = spark.conf.getAll
    for many_duplicates in (False, True):
        revisions_stream = arrive("record_revisions", {"site_id": None})
        counts_df = activity.count_revisions(
            revisions_stream,
            str(tmp_path / "out"),
            state_stores=3,
            floods_of_copies=many_duplicates,
        )
    assert len(list(tmp_path.glob("out/checkpoint/state/0/[0-9]*"))) == 3
    assert collect_sorted_rows(counts_df, "site_id", "revision_count") == [(0, 1)]
    assert "RocksDB" in (tmp_path / "out" / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.getAll == original_conf
