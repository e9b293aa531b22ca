"""Export records to files and SQL tables, then read the output back to report on it."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from studyframe.entities import RECORDS, SUBJECTS, VISITS, Entity
from studyframe.functions import json_text
from studyframe.functions.naming import snake_case
from studyframe.functions.quoting import literal
from studyframe.jobs import file_exports, publishing, table_exports
from studyframe.operators.frames import with_columns, select_columns
from studyframe.operators.wide import (
    RECORD_COLUMNS,
    Selection,
    profile_columns,
    unpivot_cells,
)
from studyframe.session import side_by_side
from studyframe.sinks.databases import CatalogDatabase
from studyframe.sources.tables import StudyTables
from studyframe.workspace import create_empty_df, scratch_folder

SAFETY_MEASUREMENTS = Selection(
    form_keys=["VITALS", "LAB"],
    variable_names=[
        "weight_kg",
        "pulse",
        "temp_c",
        "bp",
        "hemoglobin",
        "glucose",
        "fasting",
    ],
)
RECENT_LIVE_ROWS_FILTER = {
    "deleted": [False, None],
    "date_modified": (">=", datetime(2024, 7, 1)),
}
NARROW_SINK_MAX_COLUMNS = 64
COHORT_SINK_MAX_COLUMNS = 20

_SNAKE_CASE_NAMES = {header: snake_case(header) for header in RECORD_COLUMNS}


def _create_scratch_database(spark: SparkSession) -> CatalogDatabase:
    return CatalogDatabase(
        spark, f"export_{uuid.uuid4().hex[:12]}", scratch_folder(spark, "database")
    )


def _export_wide(
    spark: SparkSession, data_dir: str, file_format: str, **options: bool
) -> DataFrame:
    tables = StudyTables(spark, data_dir)
    destination = scratch_folder(spark, f"wide-{file_format}")
    return file_exports.export_wide(
        tables.records(), tables.variables(), destination, file_format, **options
    )


def _unpivot_variables(wide_df: DataFrame, keep_empty_rows: bool = False) -> DataFrame:
    cells = unpivot_cells(wide_df, len(RECORD_COLUMNS), keep_empty_rows=keep_empty_rows)
    return cells.withColumnRenamed("recordId", "record_id")


def export_wide_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table to Parquet and return its populated cells."""
    cells = _unpivot_variables(_export_wide(spark, data_dir, "parquet"))
    return select_columns(cells, "study_key record_id column_name column_no value")


def export_typed_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table to Parquet with data dictionary types and profile each column's type and completeness."""
    return profile_columns(_export_wide(spark, data_dir, "parquet", typed=True))


def export_wide_csv_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table to CSV with labels as headers and return its non-empty cells."""
    cells = _unpivot_variables(_export_wide(spark, data_dir, "csv", labels=True)).where(
        "value <> ''"
    )
    return cells.selectExpr(
        "study_key", "record_id", "column_name AS header", "column_no", "value"
    )


def export_wide_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table as gzipped JSON Lines and return each line's record fields and cell counts."""
    lines = with_columns(
        _export_wide(spark, data_dir, "json.gz"),
        fields=json_text.parse_json("value", "map<string,string>"),
    )
    record_fields = (
        f"{'bigint' if header.endswith('Id') else 'string'}(fields['{header}']) AS {name}"
        for header, name in _SNAKE_CASE_NAMES.items()
    )
    return lines.selectExpr(
        *record_fields,
        "bigint(size(fields)) AS field_count",
        f"bigint(size(array_compact(map_values(fields))) - {len(RECORD_COLUMNS)}) AS filled_count",
    )


def export_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main vital signs and lab values to one SQL table."""
    tables = StudyTables(spark, data_dir)
    records = tables.entity(RECORDS, SAFETY_MEASUREMENTS.record_filter)
    written = table_exports.export_sql(
        records,
        tables.variables(),
        _create_scratch_database(spark),
        "single",
        "measurements",
        SAFETY_MEASUREMENTS,
    )
    return written["measurements"].withColumnsRenamed(_SNAKE_CASE_NAMES)


def export_split_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide table as tables of at most 64 columns and return each table's column completeness."""
    tables = StudyTables(spark, data_dir)
    split_tables = table_exports.export_single_table(
        tables.records(),
        tables.variables(),
        _create_scratch_database(spark),
        max_columns=NARROW_SINK_MAX_COLUMNS,
    )
    profiles = (
        profile_columns(table).selectExpr(
            f"{literal(name)} AS table_name", "* EXCEPT (column_type)"
        )
        for name, table in split_tables.items()
    )
    return reduce(DataFrame.union, profiles)


def _unpivot_form_tables(
    spark: SparkSession, written: dict[str, dict[str, DataFrame]], keep_empty_rows: bool
) -> DataFrame:
    """Unpivot the variable columns of each form's tables, adding ``form_key`` and a 1-based ``part_no``."""

    def unpivot_table(form_key: str, part_no: int, table: DataFrame) -> DataFrame:
        record_column_count = sum(name in RECORD_COLUMNS for name in table.columns)
        return unpivot_cells(
            table, record_column_count, keep_empty_rows=keep_empty_rows
        ).selectExpr(
            literal(form_key),
            "study_key",
            "recordId",
            f"{part_no}L",
            "column_no",
            "column_name",
            "value",
        )

    schema = """form_key STRING, study_key STRING, record_id BIGINT, part_no BIGINT, column_no BIGINT,
                column_name STRING, value STRING"""
    tasks = [
        partial(unpivot_table, form_key, part_no, table)
        for form_key, tables in written.items()
        for part_no, table in enumerate(tables.values(), start=1)
    ]
    return reduce(
        DataFrame.union,
        side_by_side(spark, tasks),
        create_empty_df(spark, StructType.fromDDL(schema)),
    )


def export_form_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one SQL table per form and return the populated cells, keeping records that have none."""
    tables = StudyTables(spark, data_dir)
    written = table_exports.export_form_tables(
        tables.records(), tables.variables(), _create_scratch_database(spark)
    )
    return _unpivot_form_tables(spark, written, keep_empty_rows=True).drop("part_no")


def export_landed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the active cohort's complete records as labelled per-form tables, using only landed pages."""
    written = publishing.export_landed_cohort(
        StudyTables(spark, data_dir).pages(),
        _create_scratch_database(spark),
        subject_filter={"subject_status": ["Active", "Enrolled"]},
        record_filter={"record_status": "Record Complete"},
        labels=True,
        max_columns=COHORT_SINK_MAX_COLUMNS,
    )
    return _unpivot_form_tables(
        spark, written, keep_empty_rows=False
    ).withColumnRenamed("column_name", "header")


def export_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records to a long-format SQL table with one row per payload value."""
    return table_exports.export_long_table(
        StudyTables(spark, data_dir).records(), _create_scratch_database(spark)
    )


def export_flat_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records to CSV with one column per payload path and return the non-empty payload cells."""
    records = StudyTables(spark, data_dir).records()
    written_df = file_exports.export_flat_csv(
        records, scratch_folder(spark, "flat-csv")
    )
    cells = unpivot_cells(written_df, leading=len(records.columns) - 1).where(
        "value <> ''"
    )
    return select_columns(cells, "study_key record_id column_name value")


def export_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export unflattened records as JSON and CSV and return one row per record and format."""
    records = StudyTables(spark, data_dir).records()

    def export(file_format: str) -> DataFrame:
        written_df = file_exports.export_raw_records(
            records, scratch_folder(spark, f"raw-{file_format}"), file_format
        )
        return select_columns(
            with_columns(
                written_df.toDF(*map(snake_case, written_df.columns)),
                format=literal(file_format),
            ),
            "format record_id study_key form_key subject_key visit_id parent_record_id record_status deleted",
            date_modified="CAST(date_modified AS TIMESTAMP_NTZ)",
            keyword_count="bigint(size(keywords))",
            value_count=json_text.key_count("record_data"),
        )

    return reduce(
        DataFrame.union,
        side_by_side(spark, [partial(export, fmt) for fmt in file_exports.RAW_FORMATS]),
    )


def export_entity_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gzipped JSON snapshots of the non-deleted records, subjects and visits modified since July 2024."""
    tables = StudyTables(spark, data_dir)
    output_dir = scratch_folder(spark, "snapshots")

    def publish_snapshot(entity: Entity) -> DataFrame:
        destination = f"{output_dir}/{entity.name}"
        file_exports.export_snapshot(
            tables, destination, entity.name, RECENT_LIVE_ROWS_FILTER, "json.gz"
        )
        schema = f"{entity.id_field} BIGINT, study_key STRING, subject_key STRING, date_modified STRING"
        return spark.read.json(destination, schema).selectExpr(
            f"'{entity.name}' AS entity",
            f"{entity.id_field} AS entity_id",
            "study_key",
            "coalesce(subject_key, '') AS subject_key",
            "date_modified",
        )

    return reduce(
        DataFrame.union,
        side_by_side(
            spark, [partial(publish_snapshot, e) for e in (RECORDS, SUBJECTS, VISITS)]
        ),
    )
