"""Reports on data quality, the audit log, and study and site conduct."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studyframe.jobs import edit_checks
from studyframe.operators import audit_log, chains, conduct, quality
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import select_columns
from studyframe.operators.validation import count_violations
from studyframe.plans import RUN_DATE
from studyframe.sources.tables import StudyTables
from studyframe.workspace import scratch_folder

# The first day of each quarter from April 2023 to July 2025.
QUARTERLY_CUTOFFS = [
    date(2023 + quarter // 4, quarter % 4 * 3 + 1, 1) for quarter in range(1, 11)
]


def audit_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live records that violate each rule of the current data dictionary, per form and variable."""
    tables = StudyTables(spark, data_dir)
    return count_violations(
        tables.live_records(), Catalog.from_definitions(tables.variables())
    )


def run_edit_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each study's uploaded rules on its live records, write the findings and return each rule's outcome."""
    tables = StudyTables(spark, data_dir)
    rules = edit_checks.parse_uploaded_rules(tables.dictionary_files())
    outcomes = edit_checks.run_edit_checks(
        tables.live_records(), rules, scratch_folder(spark, "findings")
    ).outcomes
    return select_columns(
        outcomes,
        "study_key rule_no form_key variable_name rule usable checked_count triggered_count first_record_id",
    )


def variable_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each declared variable."""
    tables = StudyTables(spark, data_dir)
    return quality.variable_completeness(tables.live_records(), tables.variables())


def missing_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expected forms that are missing or incomplete for visits that have occurred."""
    tables = StudyTables(spark, data_dir)
    return select_columns(
        quality.missing_forms(
            tables.visits(), tables.intervals(), tables.live_records()
        ),
        "visit_id form_key study_key subject_key interval_id visit_date record_count problem",
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys across the extracted tables."""
    tables = StudyTables(spark, data_dir)
    return quality.find_orphaned_references(
        tables.records(),
        tables.subjects(),
        tables.visits(),
        tables.queries(),
        tables.revisions(),
    )


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate form entries with identical content."""
    return quality.find_duplicate_entries(StudyTables(spark, data_dir).live_records())


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each study's uploaded question list and its current variable definitions."""
    tables = StudyTables(spark, data_dir)
    return quality.detect_dictionary_drift(
        tables.dictionary_files(), tables.variables()
    )


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revisions made by coordinators and investigators in 2024."""
    revisions = StudyTables(spark, data_dir).raw("record_revisions")
    audit_df = audit_log.audit_trail(
        revisions,
        date(2024, 1, 1),
        date(2024, 12, 31),
        role=["Coordinator", "Investigator"],
    )
    return select_columns(
        audit_df.withColumnRenamed("user", "user_login"),
        """record_revision_id study_key record_id record_revision data_revision subject_key form_key record_status
           role user_login reason_for_change deleted date_created""",
    )


def record_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive old and new field values from consecutive record versions, since the audit log does not store them."""
    return audit_log.get_field_changes(StudyTables(spark, data_dir).raw("form_records"))


def query_triggered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each data query to the revision it was raised on and the first revision in the following 30 days."""
    tables = StudyTables(spark, data_dir)
    return audit_log.join_queries_to_revisions(tables.queries(), tables.revisions())


def record_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by status as of each quarterly cutoff."""
    return audit_log.count_statuses_at_cutoffs(
        StudyTables(spark, data_dir).raw("record_revisions"), QUARTERLY_CUTOFFS
    )


def revision_log_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose audit log has missing or duplicate revision numbers, or out-of-order timestamps."""
    return audit_log.find_audit_log_defects(StudyTables(spark, data_dir).revisions())


def user_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's revisions, ending a session after more than 30 minutes of inactivity."""
    return audit_log.sessionize_revisions(StudyTables(spark, data_dir).revisions())


def visit_window_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each visit against its allowed window to find protocol deviations."""
    visits = conduct.classify_window_compliance(
        StudyTables(spark, data_dir).visits(), RUN_DATE
    )
    return select_columns(
        visits,
        "visit_id study_key subject_key interval_name status days_outside days_from_due",
    )


def interval_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each planned visit's due day and window relative to the first visit in its dependency chain."""
    return chains.build_interval_schedule(StudyTables(spark, data_dir).intervals())


def enrollment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and cumulative enrollment per site."""
    return conduct.enrollment_curve(StudyTables(spark, data_dir).subjects())


def site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each study's sites by subject counts, record completion and data query volume."""
    tables = StudyTables(spark, data_dir)
    return conduct.site_scorecard(
        tables.subjects(), tables.live_records(), tables.queries()
    )


def approx_entry_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between a visit and the entry of its forms, per site."""
    tables = StudyTables(spark, data_dir)
    return conduct.entry_lag(tables.live_records(), tables.visits())
