"""Tests for publishing landed pages as study tables and running downstream workflows on them."""

from __future__ import annotations

import pytest

from studyframe.entities import RECORDS, SITES
from studyframe.jobs.ingest import RejectedItemError
from studyframe.jobs.publishing import export_landed_cohort, publish_tables
from studyframe.operators.catalog import Catalog
from studyframe.operators.validation import check_requests
from studyframe.plans import exports, selections
from studyframe.sinks.databases import CatalogDatabase
from studyframe.sources.tables import StudyTables
from tests.support import page, collect_sorted_rows, table, collect_sorted_values


def record(record_id: int, modified_day: int, **fields: object) -> dict:
    defaults = {
        "formId": 5,
        "formKey": "VS",
        "subjectKey": "01",
        "visitId": 8,
        "recordStatus": "Record Complete",
    }
    return {
        "recordId": record_id,
        "dateModified": f"2024-01-0{modified_day}",
        **defaults,
        **fields,
    }


@pytest.fixture(scope="module")
def pages(spark):
    variable_defaults = {"formId": 5, "formKey": "VS", "variableType": "float"}
    return table(
        spark,
        "api_pages",
        page("forms", {"formId": 5, "formKey": "VS"}, pull_id=1),
        page(
            "intervals",
            {"intervalId": 2, "intervalName": "Baseline", "forms": {"formId": 5}},
            pull_id=2,
        ),
        page(
            "variables",
            {
                "variableId": 9,
                "variableName": "kg",
                "label": "Weight",
                **variable_defaults,
            },
            total=2,
            pull_id=3,
        ),
        page(
            "variables",
            {"variableId": 7, "variableName": "cm", **variable_defaults},
            pull_id=3,
            page_no=1,
        ),
        page(
            "subjects",
            {"subjectId": 1, "subjectKey": "01", "subjectStatus": "Active"},
            pull_id=4,
        ),
        page(
            "subjects",
            {"subjectId": 2, "subjectKey": "02", "subjectStatus": "Withdrawn"},
            pull_id=5,
        ),
        page(
            "visits",
            {"visitId": 8, "subjectKey": "01", "intervalName": "Baseline"},
            pull_id=6,
        ),
        page(
            "records",
            record(1, 2, recordData={"kg": 1}),
            record(2, 1, subjectKey="02"),
            "junk",
            {},
            pull_id=7,
        ),
        page(
            "records",
            record(1, 2, recordData={"kg": 72.0, "cm": 180}),
            record(3, 1, formId=6),
            pull_id=8,
        ),
        page("records", record(1, 1, recordData={"kg": "stale"}), pull_id=9),
        page("records", record(4, 1), total=2, pull_id=10),
    )


@pytest.fixture(scope="module")
def published(pages, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    return output_dir, publish_tables(pages, output_dir)


def test_publishes_latest_versions_from_complete_pulls_in_listing_order(published):
    _, result = published
    records = collect_sorted_rows(
        result.tables["records"], "ord", "record_id", "version_count", "record_data"
    )
    assert [row[1:] for row in records] == [
        (2, 1, "{}"),
        (1, 3, '{"kg": 72.0, "cm": 180}'),
        (3, 1, "{}"),
    ]
    variables = collect_sorted_rows(
        result.tables["variables"], "ord", "variable_name", "required"
    )
    assert [row[1:] for row in variables] == [("kg", False), ("cm", False)]
    assert collect_sorted_rows(result.quarantine, "reason", "raw_text") == [
        ("bad_id", "{}"),
        ("not_object", '"junk"'),
    ]
    assert collect_sorted_rows(result.incomplete_pulls, "pull_id", "first_page") == [
        (10, 1)
    ]


def test_downstream_workflows_run_on_published_tables(spark, published):
    output_dir, _ = published
    assert collect_sorted_values(
        selections.cohort_records(spark, output_dir), "record_id"
    ) == [1, 3]
    assert collect_sorted_rows(
        exports.export_wide_parquet(spark, output_dir), "column_no", "value"
    ) == [(8, "72.0"), (9, "180")]
    assert collect_sorted_rows(
        selections.subject_bundles(spark, output_dir), "subject_id", "record_ids"
    ) == [(1, "1,3"), (2, "2")]
    assert collect_sorted_rows(
        selections.study_structure(spark, output_dir), "variable_pos", "variable_id"
    ) == [(1, 9), (2, 7)]
    catalog = Catalog.from_definitions(StudyTables(spark, output_dir).variables())
    write_requests = table(
        spark, "write_requests", {"form_key": "VS", "record_data": {"kg": "72"}}
    )
    assert collect_sorted_values(
        check_requests(write_requests, catalog), "violations.rule"
    ) == [["wrong_type"]]


def test_rerun_overwrites_tables_unless_strict_integer_validation_fails(
    spark, tmp_path
):
    def publish(*items, **options):
        pages = table(spark, "api_pages", page("records", *items))
        return publish_tables(pages, str(tmp_path), [RECORDS, SITES], **options).tables[
            "records"
        ]

    publish({"recordId": 1})
    assert collect_sorted_rows(
        publish({"recordId": 2, "siteId": "x"}, {}, integer_default=-1),
        "record_id",
        "site_id",
    ) == [(2, -1)]
    with pytest.raises(RejectedItemError, match="siteId"):
        publish({"recordId": 3, "siteId": "x"}, strict_integers=True)
    assert collect_sorted_values(
        StudyTables(spark, str(tmp_path)).records(), "record_id"
    ) == [2]


def test_exports_cohort_directly_from_landed_pages(spark, pages, tmp_path):
    exported_tables = export_landed_cohort(
        pages,
        CatalogDatabase(spark, tmp_path.name, str(tmp_path)),
        subject_filter={"subject_status": "Active"},
        visit_filter={"interval_name": "Baseline"},
        labels=True,
        max_columns=8,
    )
    assert list(exported_tables) == ["VS"] and list(exported_tables["VS"]) == [
        "vs_part1",
        "vs_part2",
    ]
    assert collect_sorted_rows(
        exported_tables["VS"]["vs_part1"], "recordId", "Weight"
    ) == [(1, "72.0")]
    assert collect_sorted_rows(
        exported_tables["VS"]["vs_part2"], "study_key", "recordId", "cm"
    ) == [("S", 1, "180")]
