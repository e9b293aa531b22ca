"""Daily warehouse load, incremental merge and control table reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.functions import coercion, json_text
from studyframe.jobs.extraction import Warehouse
from studyframe.jobs.merge import CurrentRecords
from studyframe.operators import control
from studyframe.operators.frames import aggregate, select_columns
from studyframe.plans import RUN_DATE
from studyframe.sources.pages import with_fields
from studyframe.sources.tables import StudyTables
from studyframe.workspace import scratch_folder


def _resume_warehouse(tables: StudyTables) -> Warehouse:
    """Create a writable warehouse seeded with the control table from the data directory."""
    warehouse = Warehouse(tables.spark, scratch_folder(tables.spark, "warehouse"))
    warehouse.control.replace(tables.control())
    return warehouse


def populate_forms_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the forms listed on the run date as pending and return all control rows for that date."""
    tables = StudyTables(spark, data_dir)
    warehouse = _resume_warehouse(tables)
    inserted_df = warehouse.add_listed_forms(tables.pages(), RUN_DATE).selectExpr(
        "ord", "TRUE AS is_new"
    )
    return select_columns(
        warehouse.control_rows(RUN_DATE).join(inserted_df, "ord", "left"),
        """study_key form_id load_date form_key form_name form_type revision disabled date_modified
           record_count extraction_status""",
        added="is_new IS NOT NULL",
    )


def extract_pending_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume extraction for the run date and return the status of all control rows for that date."""
    tables = StudyTables(spark, data_dir)
    warehouse = _resume_warehouse(tables)
    warehouse.extract_pending(tables.pages(), RUN_DATE)
    return select_columns(
        warehouse.control_rows(RUN_DATE),
        "ord study_key form_id extraction_status record_count last_extracted",
        has_error="error_message IS NOT NULL",
    )


def daily_extraction_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run or resume the entire daily load and return a per-study summary of added, extracted and remaining work."""
    tables = StudyTables(spark, data_dir)
    return _resume_warehouse(tables).run_day(tables.pages(), RUN_DATE)


def stage_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every fully fetched form and return record and value counts per form and load date."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.stage_all(StudyTables(spark, data_dir).pages())
    items = with_fields(
        warehouse.staging.read().selectExpr("*", "explode_outer(raw_records) AS item")
    )
    return aggregate(
        items,
        ["load_date", "study_key", "form_id"],
        record_count="count(item)",
        value_count=f"sum({json_text.key_count(coercion.field_token('fields', 'record_data'))})",
        extraction_timestamp="max(extraction_timestamp)",
    )


def merge_record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily change listings into the current records and return each record with its merge action."""
    tables = StudyTables(spark, data_dir)
    output_dir = scratch_folder(spark, "merge")
    records = CurrentRecords(spark, f"{output_dir}/records")
    records.start_from(tables.raw("form_records"))
    records.merge_change_listings(tables.pages(), f"{output_dir}/changes")
    value_count_expr = f"{json_text.key_count(json_text.object_or_empty('record_data'))} AS value_count"
    return records.read().selectExpr(
        "record_id", "study_key", "date_modified", value_count_expr, "action", "page_id"
    )


def pending_form_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the run date's pending forms to numbered extraction batches of 20."""
    batches = control.batch_pending_forms(
        StudyTables(spark, data_dir).control(), RUN_DATE
    )
    return select_columns(
        batches, "ord study_key form_id form_key position batch_num pending_total"
    )


def form_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, enabled and disabled forms per study and day, with enabled forms broken down by type."""
    return control.form_summary(StudyTables(spark, data_dir).control())


def form_definition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity period of each version of each form's definition."""
    return control.build_definition_history(StudyTables(spark, data_dir).control())


def extraction_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each form's streaks of consecutive daily extraction failures and when it recovered."""
    return control.find_failure_streaks(StudyTables(spark, data_dir).control())


def reconcile_extraction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forms whose record count in the control table differs from the number of live records stored."""
    tables = StudyTables(spark, data_dir)
    return control.find_count_mismatches(tables.control(), tables.live_records())
