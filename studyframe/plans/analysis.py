"""Analysis datasets, medical coding and profiles of payload values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.functions import json_text
from studyframe.functions.quoting import is_in
from studyframe.operators import chains, coding, values
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import lookup_join, select_columns
from studyframe.operators.values import PayloadField
from studyframe.operators.versions import SUBJECT_KEY, VISIT_KEY, deduplicate_subjects
from studyframe.sources.tables import StudyTables

VITAL_SIGNS = {
    "seen_on": PayloadField(["seen_on"], json_text.calendar_date),
    "weight_kg": PayloadField(["weight_kg"], json_text.number),
    "pulse": PayloadField(["pulse"], json_text.number),
    "temp_c": PayloadField(["temp_c"], json_text.number),
    "bp_sys": PayloadField(["bp", "sys"], json_text.number),
    "bp_dia": PayloadField(["bp", "dia"], json_text.number),
}


def cohort_wide_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed vital signs of active subjects at their screening and baseline visits."""
    tables = StudyTables(spark, data_dir)
    vitals = tables.live_records(
        "form_key = 'VITALS' AND record_status = 'Record Complete'"
    )
    active_subjects = deduplicate_subjects(tables.subjects()).where(
        "lower(subject_status) = 'active'"
    )
    entry_visits = tables.visits().where("interval_name IN ('Screening', 'Baseline')")
    cohort = lookup_join(
        vitals, active_subjects.select(*SUBJECT_KEY, "site_name"), SUBJECT_KEY, "inner"
    )
    cohort = lookup_join(
        cohort, entry_visits.select(*VISIT_KEY, "interval_name"), VISIT_KEY, "inner"
    )
    return values.with_typed_fields(cohort, VITAL_SIGNS).select(
        "record_id", *SUBJECT_KEY, "site_name", "interval_name", *VITAL_SIGNS
    )


def typed_record_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every declared payload value to its dictionary type, flagging failed conversions."""
    tables = StudyTables(spark, data_dir)
    return values.extract_typed_values(
        tables.records(), Catalog.from_definitions(tables.variables())
    )


def decode_choice_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join coded answers to their choice text from the study's uploaded dictionary."""
    tables = StudyTables(spark, data_dir)
    decoded = values.decode_choices(
        tables.live_records(), values.get_uploaded_choices(tables.dictionary_files())
    )
    return select_columns(
        decoded, "record_id variable_name study_key form_key choice_value choice_text"
    )


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's change from baseline for every numeric measurement at a later visit."""
    tables = StudyTables(spark, data_dir)
    return select_columns(
        values.compute_changes_from_baseline(tables.live_records(), tables.visits()),
        "record_id variable_name study_key subject_key form_key interval_name days_since value baseline_value change",
    )


def approx_variable_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quantiles of every payload field across all studies, using sketches."""
    return values.profile_variables(StudyTables(spark, data_dir).live_records())


def record_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's root and depth, flagging records whose parent chain contains a cycle."""
    return chains.build_record_hierarchy(StudyTables(spark, data_dir).records())


def coding_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reported events and medications that are uncoded or changed after they were coded."""
    tables = StudyTables(spark, data_dir)
    term_records = tables.live_records(is_in("form_key", coding.TERM_VARIABLES))
    return coding.build_coding_worklist(
        term_records, coding.get_current_codings(tables.pages())
    )


def coding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reported terms that were assigned different codes in the same dictionary."""
    return coding.find_coding_conflicts(
        coding.get_current_codings(StudyTables(spark, data_dir).pages())
    )


def coded_event_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate adverse events by code: event count, serious event count and the proportion of subjects affected."""
    tables = StudyTables(spark, data_dir)
    events = tables.live_records(is_in("form_key", [coding.EVENT_FORM]))
    return coding.compute_event_incidence(
        events, coding.get_current_codings(tables.pages()), tables.subjects()
    )
