"""Tests for warehouse tables: atomic upserts, the restartable daily load and incremental merges."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.errors import PySparkException

from studyframe.jobs.extraction import Warehouse
from studyframe.jobs.merge import CurrentRecords
from studyframe.sinks.keyed_table import KeyedTable
from tests.support import (
    START_DATE,
    at,
    create_df,
    page,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)

KEY_VALUE_SCHEMA = "k BIGINT, v STRING"


def test_upserts_replace_all_rows_per_key_and_trigger_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_layers=3
    )
    assert not keyed_table.exists() and collect_sorted_rows(keyed_table.read()) == []
    keyed_table.upsert(
        create_df(spark, KEY_VALUE_SCHEMA, (1, "a"), (1, "b"), (2, "a"), (3, "a"))
    )
    snapshot_df = keyed_table.read()
    keyed_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, (1, "c"), (2, "c")))
    keyed_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, (2, "d"), (2, None)))
    expected = [(1, "c"), (2, None), (2, "d"), (3, "a")]
    assert (
        collect_sorted_rows(keyed_table.read()) == expected
        and keyed_table.superseded_folders() == []
    )
    keyed_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, (4, "e")))
    assert (
        collect_sorted_rows(keyed_table.read()) == [*expected, (4, "e")]
        and len(keyed_table.superseded_folders()) == 4
    )
    assert snapshot_df.count() == 4
    keyed_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, (3, "f")))
    assert keyed_table.greatest("k") == 4


def test_small_upserts_never_rewrite_a_large_table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"], max_layers=3
    )
    base_df = keyed_table.replace(
        spark.range(5000).selectExpr("id AS k", "md5(string(id)) AS v")
    )
    for i in range(7):
        keyed_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, (i % 3, f"turn {i}")))
    current_df = keyed_table.read()
    assert (
        set(base_df.inputFiles()) <= set(current_df.inputFiles())
        and current_df.count() == 5000
    )
    assert collect_sorted_rows(current_df.where("k < 3")) == [
        (0, "turn 6"),
        (1, "turn 4"),
        (2, "turn 5"),
    ]
    assert collect_sorted_rows(
        keyed_table.replace(create_df(spark, KEY_VALUE_SCHEMA, (9, "only")))
    ) == collect_sorted_rows(keyed_table.read())


def test_uncommitted_writes_are_ignored_and_overwritten(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["k"])
    keyed_table.replace(create_df(spark, KEY_VALUE_SCHEMA, (1, "old")))
    with pytest.raises(PySparkException):
        keyed_table.upsert(
            spark.range(4).selectExpr(
                "id AS k", "IF(id = 3, raise_error('lost'), 'new') AS v"
            )
        )
    # Simulate a write that failed after moving its files but before creating the _SUCCESS marker.
    uncommitted_writer = create_df(spark, KEY_VALUE_SCHEMA, (1, "half")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "00000001-00000001"), "overwrite")
    assert collect_sorted_rows(keyed_table.read()) == [(1, "old")]
    keyed_table.upsert(create_df(spark, KEY_VALUE_SCHEMA, (2, "next")))
    assert collect_sorted_rows(keyed_table.read()) == [(1, "old"), (2, "next")]


@pytest.fixture(scope="module")
def pages(spark):
    active_record = {"recordId": 1}
    deleted_record = {"recordId": 2, "deleted": " Yes"}
    enabled_forms = [{"formId": form_id} for form_id in range(1, 6)]
    return table(
        spark,
        "api_pages",
        page("forms", *enabled_forms, {"formId": 6, "disabled": True}, {"formId": "7"}),
        page("records", active_record, form_id=1, pull_id=11),
        page(
            "records",
            active_record,
            active_record,
            active_record,
            active_record,
            form_id=2,
            pull_id=12,
        ),
        page(
            "records",
            body='{"data":[{"w": 1.50},"junk"],"pagination":{"totalPages":2}}',
            form_id=2,
            pull_id=13,
        ),
        page(
            "records",
            deleted_record,
            active_record,
            form_id=2,
            pull_id=13,
            page_no=1,
            fetched_at=at(minutes=5),
        ),
        page("records", active_record, total=2, form_id=3, pull_id=14),
        page("records", form_id=4, pull_id=15),
        page("records", active_record, form_id=6, pull_id=16),
    )


def simulate_interrupted_run(spark, warehouse_dir) -> Warehouse:
    warehouse = Warehouse(spark, str(warehouse_dir))
    previous_day_row = {
        "form_id": 2,
        "load_date": START_DATE - timedelta(days=1),
        "extraction_status": "FAILED",
    }
    rows = [
        previous_day_row,
        {"extraction_status": "SUCCESS", "record_count": 99},
        {"form_id": 2},
        {"form_id": 2},
    ]
    warehouse.control.replace(
        table(spark, "forms_control", *({"disabled": False, **row} for row in rows))
    )
    return warehouse


def read_control_and_staging(warehouse: Warehouse) -> tuple:
    return collect_sorted_rows(warehouse.control.read()), collect_sorted_rows(
        warehouse.staging.read()
    )


@pytest.fixture(scope="module")
def finished(spark, pages, tmp_path_factory) -> Warehouse:
    warehouse = simulate_interrupted_run(spark, tmp_path_factory.mktemp("finished"))
    assert collect_sorted_rows(warehouse.run_day(pages, START_DATE)) == [
        ("S", 7, 4, 3, 1, 2, 2)
    ]
    return warehouse


def test_daily_run_updates_control_and_staging_tables(finished):
    assert collect_sorted_rows(
        finished.control.read(), "ord", "form_id", "extraction_status", "record_count"
    ) == [
        (1, 2, "FAILED", None),
        (2, 1, "SUCCESS", 99),
        (3, 2, "SUCCESS", 2),
        (4, 2, "SUCCESS", 2),
        (5, 3, "FAILED", None),
        (6, 4, "SUCCESS", 0),
        (7, 5, "PENDING", None),
        (8, 6, "PENDING", None),
    ]
    assert (
        "1 of 2 pages"
        in finished.control.read().where("form_id = 3").first().error_message
    )
    assert collect_sorted_rows(
        finished.staging.read(),
        "form_id",
        "page_no",
        "raw_records",
        "extraction_timestamp",
    ) == [
        (2, 0, ['{"w": 1.50}'], at(minutes=5)),
        (2, 1, ['{"recordId": 1}'], at(minutes=5)),
        (4, 0, [], at()),
    ]


def test_date_filter_prunes_partitions_in_every_control_table_layer(finished, capsys):
    finished.control_rows(START_DATE).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        plan.count("ReadSchema")
        == len(re.findall(f"PartitionFilters: .*{START_DATE}", plan))
        > 3
    )


def test_rerun_retries_only_failed_extractions(finished, pages):
    initial_state = read_control_and_staging(finished)
    assert collect_sorted_rows(
        finished.run_day(pages, START_DATE),
        "added_rows",
        "extracted_rows",
        "failed_rows",
    ) == [(0, 0, 1)]
    assert read_control_and_staging(finished) == initial_state


@pytest.mark.parametrize("writes_before_stop", [1, 2])
def test_daily_run_recovers_from_interruption_after_any_write(
    spark, pages, finished, tmp_path, monkeypatch, writes_before_stop
):
    warehouse = simulate_interrupted_run(spark, tmp_path)
    original_upsert = KeyedTable.upsert
    written_paths = []

    def upsert_or_fail(keyed_table, df):
        if len(written_paths) == writes_before_stop:
            raise InterruptedError
        written_paths.append(keyed_table.path)
        return original_upsert(keyed_table, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_or_fail)
        warehouse.run_day(pages, START_DATE)
    assert collect_sorted_values(
        warehouse.control.read().where("extraction_status = 'SUCCESS'"), "form_id"
    ) == [1]
    warehouse.run_day(pages, START_DATE)
    assert read_control_and_staging(warehouse) == read_control_and_staging(finished)


def test_extraction_skips_write_when_no_forms_are_pending(spark, pages, tmp_path):
    warehouse = simulate_interrupted_run(spark, tmp_path)
    assert warehouse.extract_pending(pages, START_DATE + timedelta(days=1)).isEmpty()
    assert not warehouse.staging.exists()


def test_restaging_replaces_only_matching_form_and_load_date(spark, pages, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.stage_all(pages)
    replacement_page = page("records", {}, form_id=2, pull_id=20)
    warehouse.stage_all(
        table(
            spark,
            "api_pages",
            replacement_page,
            {**replacement_page, "pull_id": 21, "fetched_at": at(days=1)},
        )
    )
    staged_rows = collect_sorted_rows(
        warehouse.staging.read(), "day(load_date)", "form_id", "pull_id"
    )
    assert staged_rows == [(1, 1, 11), (1, 2, 20), (1, 4, 15), (1, 6, 16), (2, 2, 21)]


def test_merge_applies_only_inserts_and_strictly_newer_updates(spark, tmp_path):
    def make_change(record_id, hours, status):
        return {
            "recordId": record_id,
            "dateModified": str(at(hours=hours)),
            "recordStatus": status,
        }

    current_records = CurrentRecords(spark, str(tmp_path / "records"))
    current_records.start_from(
        table(spark, "form_records", *[{"record_status": "stored"}] * 3)
    )
    pages_df = table(
        spark,
        "api_pages",
        page(
            "records",
            make_change(1, -1, "stale"),
            make_change(2, 0, "same time"),
            make_change(3, 1, "first"),
            make_change(True, 9, ""),
        ),
        page(
            "records",
            make_change(3, 1, "second"),
            make_change(" 4 ", -5, "new"),
            {"recordId": 5, "dateCreated": "soon"},
            {},
        ),
        page("records", make_change(1, 9, "a form listing, not a change"), form_id=1),
    )
    merge_result = current_records.merge_change_listings(
        pages_df, str(tmp_path / "first")
    )
    expected = [
        (1, "stored", "kept"),
        (2, "stored", "kept"),
        (3, "second", "updated"),
        (4, "new", "inserted"),
    ]
    assert (
        collect_sorted_rows(
            current_records.read(), "record_id", "record_status", "action"
        )
        == expected
    )
    assert collect_sorted_values(merge_result.quarantine, "reason") == [
        "bad_id",
        "bad_id",
        "bad_timestamp",
    ]

    assert current_records.merge_change_listings(
        pages_df, str(tmp_path / "again")
    ).table.isEmpty()
    assert (
        collect_sorted_rows(
            current_records.read(), "record_id", "record_status", "action"
        )
        == expected
    )


def test_incomplete_newer_pull_removes_stale_staging_rows(spark, tmp_path):
    older_pages = [
        page("records", {"recordId": i}, form_id=i, pull_id=i) for i in (1, 2)
    ]
    newer_page = page("records", {"recordId": 1}, total=2, form_id=1, pull_id=3)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.stage_all(table(spark, "api_pages", *older_pages))
    warehouse.stage_all(table(spark, "api_pages", older_pages[0], newer_page))
    assert collect_sorted_values(warehouse.staging.read(), "form_id") == [2]
