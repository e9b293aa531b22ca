"""Cohorts, filters, lookups and nested documents."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studyframe.functions import json_text
from studyframe.operators import filters, nesting, selection
from studyframe.operators.frames import select_columns
from studyframe.operators.normalize import get_first_listed_studies
from studyframe.operators.versions import (
    RECORD_KEY,
    current_records,
    get_current_records_by_ids,
)
from studyframe.sinks.files import write_parquet
from studyframe.sources.tables import StudyTables
from studyframe.workspace import scratch_folder

EDITABLE_SAFETY_RECORDS_FILTER = {
    "formKey": ["AE", "MEDS", "LAB"],
    "record_status": ("!=", "Record Locked"),
    "dateModified": (">=", datetime(2024, 1, 1)),
    "date_created": ("<", datetime(2025, 1, 1)),
    "deleted": False,
    "parentRecordId": None,
}
NOTABLE_NON_SERIOUS_EVENTS_FILTER = {
    "grade": (">=", 2),
    "serious": False,
    "outcome": ["2", "3", "4"],
}


def cohort_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records of active or enrolled subjects at screening and baseline visits."""
    tables = StudyTables(spark, data_dir)
    cohort = selection.cohort_records(
        tables.raw("form_records"),
        tables.subjects(),
        tables.raw("subject_visits"),
        subject_filter={"subject_status": ["Active", "Enrolled"]},
        visit_filter={"interval_name": ["Screening", "Baseline"]},
        record_filter={"record_status": "Record Complete"},
    )
    return select_columns(
        cohort,
        "record_id study_key subject_key visit_id form_key record_status deleted date_modified record_data",
    )


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlocked top-level safety records created before 2025 and modified in 2024 or later."""
    versions = StudyTables(spark, data_dir).raw("form_records")
    records = current_records(
        versions, filters.build_predicate(versions, EDITABLE_SAFETY_RECORDS_FILTER)
    )
    return select_columns(
        records,
        "record_id study_key form_key subject_key record_status date_created date_modified record_data",
    )


def filter_by_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter on payload fields to find non-serious events of grade 2 or higher with outcome 2, 3 or 4."""
    candidates = StudyTables(spark, data_dir).records(
        filters.build_payload_prefilter(NOTABLE_NON_SERIOUS_EVENTS_FILTER)
    )
    return select_columns(
        filters.matching_payload(candidates, NOTABLE_NON_SERIOUS_EVENTS_FILTER),
        "record_id study_key form_key subject_key",
        grade=json_text.number("payload['grade']"),
        outcome=json_text.string("payload['outcome']"),
    )


def lookup_records_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the record referenced by each data query, flagging unmatched IDs."""
    tables = StudyTables(spark, data_dir)
    keys_df = (
        tables.raw("data_queries").where("record_id IS NOT NULL").select(*RECORD_KEY)
    )
    result_df = selection.look_up_keys(
        keys_df, get_current_records_by_ids(tables.raw("form_records"), keys_df)
    )
    return select_columns(
        result_df,
        "study_key record_id found form_key record_status deleted date_modified record_data",
    )


def lookup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the subject and study referenced by each write request, flagging unmatched keys."""
    tables = StudyTables(spark, data_dir)
    result_df = selection.look_up_subjects(
        tables.requests(), tables.subjects(), get_first_listed_studies(tables.pages())
    )
    return select_columns(
        result_df,
        "study_key subject_key subject_found subject_id subject_status site_name study_found study_id study_name",
    )


def records_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's first five records and its total record count."""
    preview_df = selection.preview_records(StudyTables(spark, data_dir).records())
    return select_columns(
        preview_df,
        "study_key position record_id form_key subject_key record_status date_modified total_records",
    )


def first_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's first eligible form, site, subject and interval."""
    tables = StudyTables(spark, data_dir)
    return selection.find_write_targets(
        tables.pages(), tables.subjects(), tables.intervals()
    )


def subject_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each subject's nested casebook and return the subject details with its visit, record and query IDs."""
    tables = StudyTables(spark, data_dir)
    bundles = nesting.subject_bundles(
        tables.subjects(), tables.visits(), tables.records(), tables.queries()
    )
    written_df = write_parquet(bundles, scratch_folder(spark, "subject-bundles"))

    def concat_ids(ids_column: str) -> str:
        return f"array_join(CAST({ids_column} AS ARRAY<STRING>), ',')"

    return select_columns(
        written_df.select("*", "details.*"),
        "study_key subject_key subject_id subject_status site_name",
        visit_ids=concat_ids("visits.visit_id"),
        record_ids=concat_ids("records.record_id"),
        annotation_ids=concat_ids("queries.annotation_id"),
    )


def study_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each study's design tree and return it flattened to one row per interval, form and variable."""
    tables = StudyTables(spark, data_dir)
    trees = nesting.study_trees(tables.intervals(), tables.forms(), tables.variables())
    return (
        write_parquet(trees, scratch_folder(spark, "study-trees"))
        .selectExpr("study_key", "explode(intervals) AS planned")
        .selectExpr(
            "*",
            "planned.position",
            "planned.interval_id",
            "planned.interval_name",
            "planned.forms",
        )
        .selectExpr("*", "posexplode_outer(forms) AS (form_at, form)")
        .selectExpr("*", "form.form_id", "form.form_key", "form.variables")
        .selectExpr("*", "posexplode_outer(variables) AS (variable_at, field)")
        .selectExpr(
            "study_key",
            "interval_id",
            "position + 1 AS interval_pos",
            "interval_name",
            "bigint(coalesce(form_at + 1, 0)) AS form_pos",
            "form_id",
            "form_key",
            "bigint(coalesce(variable_at + 1, 0)) AS variable_pos",
            "field.variable_id",
            "field.variable_name",
            "field.variable_type",
        )
    )
