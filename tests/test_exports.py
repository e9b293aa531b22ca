"""Tests for export layouts, lossless round trips and handling of existing output."""

from __future__ import annotations

import csv
import gzip
import json
import os
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter

from studyframe.entities import ENTITIES
from studyframe.jobs import file_exports, table_exports
from studyframe.operators import frames
from studyframe.operators.payloads import flatten_payload
from studyframe.operators.wide import (
    RECORD_COLUMNS,
    Selection,
    unpivot_cells,
    build_wide_table,
)
from studyframe.plans import exports
from studyframe.sinks import files
from studyframe.sinks.databases import CatalogDatabase, JdbcDatabase
from studyframe.sources.tables import StudyTables
from tests.support import at, collect_sorted_rows, table, collect_sorted_values

SPECIAL_CHARS_TEXT = ' a,"b"\r\n\\"研究 \n'


@pytest.fixture(scope="module")
def variables(spark):
    return table(
        spark,
        "form_variables",
        {"variable_name": "age", "label": "Old label", "variable_type": "int"},
        {"variable_name": "AGE", "label": 'Age, "`typed`"'},
        {"variable_name": "dateCreated", "label": ""},
        {
            "variable_name": "lab.value",
            "form_key": "LAB-2",
            "form_id": 2,
            "variable_type": "float",
        },
        {"variable_name": "note", "label": "years"},
        {
            "variable_name": "age",
            "label": "Years",
            "study_key": "T",
            "variable_type": "Integer",
        },
    )


@pytest.fixture(scope="module")
def records(spark):
    conflicting_payload = {
        "age": 40,
        "AGE": "x",
        "dateCreated": "then",
        "note": SPECIAL_CHARS_TEXT,
        "stray": 1,
    }
    return table(
        spark,
        "form_records",
        {"record_data": conflicting_payload, "visit_id": 7},
        {
            "record_data": '{"lab.value":0.00050,\n"age":"41"}',
            "form_key": "LAB-2",
            "form_id": 2,
        },
        {
            "record_data": {"age": 42, "note": "undeclared here"},
            "study_key": "T",
            "subject_key": None,
        },
        {"record_data": {"age": 43}, "study_key": "NO-VARIABLES", "form_key": "BARE"},
    )


@pytest.fixture
def database(spark, tmp_path):
    return CatalogDatabase(spark, tmp_path.name, str(tmp_path))


def read_csv_rows(folder: Path) -> list[dict]:
    rows = []
    for part in folder.glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_json_lines(folder: Path) -> list[str]:
    return [
        line
        for part in folder.glob("part-*")
        for line in part.read_text(encoding="utf-8").splitlines()
    ]


def read_gzip_parts(folder: Path) -> list[list[str]]:
    return [
        gzip.decompress(part.read_bytes()).decode().splitlines()
        for part in folder.glob("part-*")
    ]


def test_wide_table_columns_and_cells(records, variables, caplog):
    wide_df = build_wide_table(records, variables)
    assert wide_df.columns == [*RECORD_COLUMNS, "age", "lab.value", "note"]
    assert [warning.args[0] for warning in caplog.records] == ["AGE", "dateCreated"]
    assert collect_sorted_rows(
        wide_df, "recordId", "subjectKey", "dateCreated", "age", "`lab.value`", "note"
    ) == [
        (1, "01", "2025-01-01T08:00:00Z", "40", None, SPECIAL_CHARS_TEXT),
        (2, "01", "2025-01-01T08:00:00Z", "41", "0.00050", None),
        (3, "", "2025-01-01T08:00:00Z", "42", None, None),
    ]


def test_labels_replace_names_before_columns_are_deduplicated(records, variables):
    assert build_wide_table(records, variables, labels=True).columns[7:] == [
        "Years",
        'Age, "`typed`"',
        "lab.value",
    ]


def test_typed_wide_table(spark, records, variables):
    typed_df = build_wide_table(records, variables, typed=True)
    assert [dtype for _, dtype in typed_df.dtypes[7:]] == ["bigint", "double", "string"]
    assert collect_sorted_rows(typed_df, "recordId", "age", "`lab.value`") == [
        (1, 40, None),
        (2, None, 0.0005),
        (3, 42, None),
    ]

    definitions = [("day", "date"), ("mixed", "int"), ("mixed", "bool")]
    declared_variables = table(
        spark,
        "form_variables",
        *({"variable_name": n, "variable_type": t} for n, t in definitions),
    )
    record = table(
        spark, "form_records", {"record_data": {"day": "2024-02-29", "mixed": True}}
    )
    assert collect_sorted_rows(
        build_wide_table(record, declared_variables, typed=True), "day", "mixed"
    ) == [(date(2024, 2, 29), "true")]


def test_selection_filters_rows_and_columns(records, variables):
    def apply_selection(**filters):
        wide_df = build_wide_table(records, variables, Selection(**filters))
        return collect_sorted_values(wide_df, "recordId"), wide_df.columns[7:]

    assert apply_selection(study_key="T") == ([3], ["age"])
    assert apply_selection(form_ids=[2]) == ([2], ["lab.value"])
    assert apply_selection(visit_id="7", variable_names=["note"]) == ([1], ["note"])
    assert apply_selection(form_keys=[], variable_names=["note"]) == ([], ["note"])


@pytest.mark.parametrize("visit_id", ["week 1", 1.5, True, ""])
def test_selection_rejects_non_integer_visit_id(visit_id):
    with pytest.raises(ValueError, match="visit_id"):
        Selection(visit_id=visit_id)


def test_too_many_columns_raises_instead_of_truncating(records, variables, monkeypatch):
    monkeypatch.setattr(frames, "MAX_SCHEMA_ENTRIES", 3)
    with pytest.raises(ValueError, match="long layout"):
        build_wide_table(records, variables)


def test_wide_exports_are_readable_by_other_tools_and_overwrite_existing_output(
    records, variables, tmp_path
):
    for _ in range(2):
        file_exports.export_wide(records, variables, str(tmp_path / "csv"), "csv")
    assert sorted(row["note"] for row in read_csv_rows(tmp_path / "csv")) == [
        "",
        "",
        SPECIAL_CHARS_TEXT,
    ]
    file_exports.export_wide(records, variables, str(tmp_path / "json"), "json")
    assert {
        tuple(json.loads(line))[7:] for line in read_json_lines(tmp_path / "json")
    } == {("age", "lab.value", "note")}


def test_sparse_json_export_is_compressed_and_preserves_nulls(
    spark, tmp_path, monkeypatch
):
    names = [f"v{i}" for i in range(150)]
    payloads = [{names[i % 150]: str(i)} for i in range(600)]
    variables = table(
        spark, "form_variables", *({"variable_name": name} for name in names)
    )
    records = table(
        spark, "form_records", *({"record_data": payload} for payload in payloads)
    )
    variables.write.parquet(f"{tmp_path}/form_variables.parquet")
    records.write.parquet(f"{tmp_path}/form_records.parquet")
    folder = tmp_path / "out"
    monkeypatch.setattr(exports, "scratch_folder", lambda *_: str(folder))

    report = exports.export_wide_json(spark, str(tmp_path))
    assert (
        collect_sorted_rows(report, "field_count", "filled_count") == [(157, 1)] * 600
    )
    assert (
        sum(part.stat().st_size for part in folder.glob("part-*")) < 600 * 150
    ), "less than a byte per cell"
    rows = sorted(
        (json.loads(line) for part in read_gzip_parts(folder) for line in part),
        key=lambda r: r["recordId"],
    )
    assert [{name: row[name] for name in names} for row in rows] == [
        dict.fromkeys(names) | p for p in payloads
    ]


def test_gzipped_json_overwrites_uncompressed_export_with_same_lines(
    records, variables, tmp_path
):
    file_exports.export_wide(records, variables, str(tmp_path), "json")
    uncompressed_lines = sorted(read_json_lines(tmp_path))
    exported_df = file_exports.export_wide(records, variables, str(tmp_path), "json.gz")
    assert (
        sorted(line for part in read_gzip_parts(tmp_path) for line in part)
        == collect_sorted_values(exported_df, "value")
        == uncompressed_lines
    )


def test_large_partition_is_split_into_multiple_gzip_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "_CELLS_PER_GZIP_FILE", 8)
    files.write_json(
        spark.range(10, numPartitions=1).selectExpr("id", "-id"),
        str(tmp_path),
        gzipped=True,
    )
    assert sorted(map(len, read_gzip_parts(tmp_path))) == [2, 4, 4]


def test_snapshot_supports_only_plain_or_gzipped_json(spark, records, tmp_path):
    records.write.parquet(f"{tmp_path}/form_records.parquet")
    tables = StudyTables(spark, str(tmp_path))
    folder = tmp_path / "out"
    uncompressed_lines = collect_sorted_values(
        file_exports.export_snapshot(tables, str(folder)), "value"
    )
    file_exports.export_snapshot(tables, str(folder), file_format="json.gz")
    assert (
        len(uncompressed_lines) == 4
        and sorted(line for part in read_gzip_parts(folder) for line in part)
        == uncompressed_lines
    )
    with pytest.raises(ValueError, match="unknown format"):
        file_exports.export_snapshot(tables, str(folder), file_format="csv")


def test_rejects_unknown_formats_entities_layouts_and_modes(
    spark, records, variables, database, tmp_path
):
    target = str(tmp_path / "out")
    invalid_calls = [
        lambda: file_exports.export_wide(records, variables, target, "xlsx"),
        lambda: file_exports.export_raw_records(records, target, "parquet"),
        lambda: file_exports.export_snapshot(
            StudyTables(spark, target), target, "patients"
        ),
        lambda: table_exports.export_sql(records, variables, database, "tall"),
        lambda: table_exports.export_sql(
            records, variables, database, "single", if_exists="merge"
        ),
    ]
    for call in invalid_calls:
        with pytest.raises(ValueError):
            call()


def test_flat_csv_names_columns_by_nested_path(spark, tmp_path):
    nested_payload = "leaf"
    for _ in range(30):
        nested_payload = {"d": nested_payload}
    payloads = [
        {
            "bp_sys": 1,
            "bp": {"sys": 120, "none": {}},
            "tags": [{"a": 1}],
            "Pulse": 2,
            "text": "{not: nested}",
        },
        {"bp": "120/80", "pulse": 3, **nested_payload},
    ]
    keywords = [{"keyword_key": "k", "date_added": at(microseconds=10)}]
    records = table(
        spark,
        "form_records",
        *({"record_data": p, "keywords": keywords} for p in payloads),
    )
    file_exports.export_flat_csv(records, str(tmp_path))
    first, second = sorted(read_csv_rows(tmp_path), key=lambda row: row["record_id"])
    nested_path = "_".join("d" * 30)
    assert list(first)[18:] == [
        "Pulse",
        "bp",
        "bp_sys",
        nested_path,
        "pulse",
        "tags",
        "text",
    ]
    assert list(first.values())[18:] == [
        "2",
        "",
        "120",
        "",
        "",
        '[{"a": 1}]',
        "{not: nested}",
    ]
    assert list(second.values())[18:] == ["", "120/80", "", "leaf", "3", "", ""]
    assert (
        json.loads(first["keywords"])[0]["date_added"] == "2025-01-01T08:00:00.000010Z"
    )


def test_payload_with_many_nested_objects_is_fully_flattened(spark):
    payload = {f"k{i}": {"a": {"b": i}} for i in range(30_000)} | {"k1_a_b": "shallow"}
    flattened_df = flatten_payload(
        table(spark, "form_records", {"record_data": payload})
    )
    assert collect_sorted_rows(flattened_df, "size(cells)", "cells['k1_a_b']") == [
        (30_000, "1")
    ]


def test_any_payload_key_can_be_used_as_column_name(spark, tmp_path):
    payload = {
        key: "x"
        for key in [
            "",
            " ",
            "record_id",
            "cells",
            "_corrupt_record",
            "a\nb",
            "`",
            "it's ${x}",
            "*",
        ]
    }
    exported_df = file_exports.export_flat_csv(
        table(spark, "form_records", {"record_data": payload}), str(tmp_path)
    )
    assert (
        dict(
            collect_sorted_rows(
                unpivot_cells(exported_df, leading=18), "column_name", "value"
            )
        )
        == payload
    )


def test_raw_export_preserves_payload_literals_in_json_and_csv(records, tmp_path):
    json_df = file_exports.export_raw_records(records, str(tmp_path / "json"), "json")
    csv_df = file_exports.export_raw_records(records, str(tmp_path / "csv"), "csv")
    assert collect_sorted_rows(json_df) == collect_sorted_rows(csv_df)
    (line,) = [line for line in read_json_lines(tmp_path / "json") if "0.00050" in line]
    exported_record = json.loads(line)
    assert (
        len(exported_record),
        exported_record["keywords"],
        exported_record["parentRecordId"],
    ) == (19, [], 0)
    assert exported_record["recordData"] == {"lab.value": 0.0005, "age": "41"}


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_snapshot_supports_every_entity(spark, small_data, tmp_path, entity):
    file_exports.export_snapshot(
        StudyTables(spark, small_data), str(tmp_path), entity.name
    )
    assert set(entity.fields) <= set(json.loads(read_json_lines(tmp_path)[0]))


def test_snapshot_fully_overwrites_previous_snapshot(spark, small_data, tmp_path):
    for spec in (None, {"record_id": []}):
        file_exports.export_snapshot(
            StudyTables(spark, small_data), str(tmp_path), spec=spec
        )
    assert read_json_lines(tmp_path) == []


def test_folder_with_unrelated_files_is_not_overwritten(
    records, variables, database, tmp_path
):
    unrelated_file = tmp_path / "records" / "protocol.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(FileExistsError, match="protocol.txt"):
        file_exports.export_wide(records, variables, str(unrelated_file.parent), "csv")
    with pytest.raises(FileExistsError, match="protocol.txt"):
        table_exports.export_single_table(records, variables, database)
    assert unrelated_file.exists()


def test_relative_database_location_is_not_resolved_against_warehouse_dir(
    spark, records, tmp_path
):
    table_exports.export_long_table(
        records, CatalogDatabase(spark, tmp_path.name, os.path.relpath(tmp_path))
    )
    assert list(tmp_path.glob("record_values/*.parquet"))


def test_replace_append_and_fail_write_modes(records, variables, database):
    def export(if_exists):
        return table_exports.export_sql(
            records, variables, database, "single", if_exists=if_exists
        )["records"].count()

    assert [export("fail"), export("append"), export("replace")] == [3, 6, 3]
    with pytest.raises(table_exports.TableExistsError):
        export("fail")
    database.retire("records")
    assert (
        export("append") == 6
    ), "files that the catalog has forgotten must not be overwritten"


def test_split_export_joins_back_to_wide_table_and_drops_stale_tables(
    records, variables, database
):
    def export(max_columns):
        return table_exports.export_single_table(
            records, variables, database, max_columns=max_columns
        )

    assert list(export(10)) == ["records"]
    assert len(export(4)) == 4 and not database.exists("records")
    first, second = export(9).values()
    assert collect_sorted_rows(
        first.join(second, ["study_key", "recordId"])
    ) == collect_sorted_rows(build_wide_table(records, variables))
    assert not database.exists("records_part3") and not database.exists("records_part4")


def test_wide_table_splits_at_default_column_limit(spark, database):
    names = [f"v{i}" for i in range(2100)]
    variables = table(
        spark, "form_variables", *({"variable_name": name} for name in names)
    )
    records = table(
        spark, "form_records", {"record_data": {"v0": "first", "v2099": "last"}}
    )
    first, second = table_exports.export_single_table(
        records, variables, database
    ).values()
    assert (
        len(first.columns),
        collect_sorted_values(first, "v0"),
        collect_sorted_values(second, "v2099"),
    ) == (2000, ["first"], ["last"])


def test_exports_one_table_per_form(records, variables, database):
    tables_by_form = table_exports.export_form_tables(records, variables, database)
    df_by_form = {
        form: df for form, tables in tables_by_form.items() for df in tables.values()
    }
    assert {
        form: (df.columns[7:], collect_sorted_values(df, "recordId"))
        for form, df in df_by_form.items()
    } == {
        "F": (["age", "note"], [1, 3]),
        "LAB-2": (["lab.value"], [2]),
        "BARE": ([], [4]),
    }
    selection = Selection(form_keys=["F"], variable_names=["note"])
    filtered_tables = table_exports.export_sql(
        records, variables, database, selection=selection
    )
    assert {name: df.columns[7:] for name, df in filtered_tables.items()} == {
        "f": ["note"]
    }


def test_both_wide_layouts_support_labels_and_split_at_column_limit(spark, database):
    labelled_variables = [
        {"variable_name": "a", "label": "Age (years)"},
        {"variable_name": "A", "label": "Arm"},
    ]
    variables = table(
        spark,
        "form_variables",
        *labelled_variables,
        {"variable_name": "b", "label": "ARM"},
    )
    records = table(
        spark, "form_records", {"record_data": {"a": 7, "A": "left", "b": "dropped"}}
    )
    for layout, name in (("per_form", "f"), ("single", "records")):
        parts = table_exports.export_sql(
            records, variables, database, layout, labels=True, max_columns=8
        )
        assert list(parts) == [f"{name}_part1", f"{name}_part2"]
        assert parts[f"{name}_part1"].first()["Age (years)"] == "7"
        assert parts[f"{name}_part2"].first().asDict() == {
            "study_key": "S",
            "recordId": 1,
            "Arm": "left",
        }


def test_fail_mode_writes_nothing_if_any_table_exists(records, variables, database):
    table_exports.export_sql(
        records, variables, database, selection=Selection(form_keys=["F"])
    )
    with pytest.raises(table_exports.TableExistsError, match="already: f$"):
        table_exports.export_sql(records, variables, database, if_exists="fail")
    assert not database.exists("bare")


def test_payload_key_colliding_with_record_field_is_prefixed(spark, tmp_path):
    records = table(
        spark, "form_records", {"deleted": False, "record_data": {"deleted": "maybe"}}
    )
    file_exports.export_flat_csv(records, str(tmp_path))
    row = spark.read.csv(str(tmp_path), header=True).first()
    assert (row["deleted"], row["record_data.deleted"]) == ("false", "maybe")


def test_connection_error_is_not_treated_as_missing_table(spark):
    with pytest.raises(Py4JJavaError, match="No suitable"):
        JdbcDatabase(spark, "jdbc:madeup:test").exists("records")


def test_form_table_names_never_collide():
    assert table_exports.form_table_name("AE_PART1") != "ae_part1"
    keys = ["AE_FU", "AE-FU", "ae_fu", "AE FU", "1", "", "研究"]
    names = [table_exports.form_table_name(key) for key in keys]
    assert (
        names[0] == "ae_fu"
        and len(set(names)) == len(keys)
        and all(map(str.isidentifier, names))
    )


def test_empty_input_overwrites_long_table(records, database):
    assert table_exports.export_long_table(records, database).count() == 10
    assert table_exports.export_long_table(records.limit(0), database).isEmpty()


def test_jdbc_passes_table_and_mode_to_spark_writer(
    spark, records, variables, monkeypatch
):
    write_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda writer, *args: write_calls.append(args)
    )
    monkeypatch.setattr(
        DataFrameReader, "jdbc", lambda reader, *args, **kwargs: records
    )
    database = JdbcDatabase(spark, "jdbc:madeup:test", {"user": "analyst"})
    table_exports.export_sql(
        records, variables, database, "single", "wide", if_exists="append"
    )
    assert write_calls == [("jdbc:madeup:test", "wide", "append", {"user": "analyst"})]
