"""Data quality checks across the tables of a study. All input tables must already be deduplicated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    with_column_once,
    lookup_join,
)
from studyframe.operators.payloads import explode_payload
from studyframe.operators.versions import (
    FORM_KEY,
    SUBJECT_KEY,
    VARIABLE_KEY,
    VISIT_KEY,
    deduplicate_variables,
)
from studyframe.sources.dictionary_files import read_latest_file_rows
from studyframe.workspace import materialize

COMPLETE = "record_status = 'Record Complete'"

_SALT_BUCKETS = 1024

# The entity that each foreign key column references within the same study.
_FOREIGN_KEY_TARGETS = {
    "subject_key": "subject",
    "visit_id": "visit",
    "record_id": "record",
    "parent_record_id": "record",
}


def variable_completeness(records: DataFrame, variables: DataFrame) -> DataFrame:
    """Count absent, null, blank and filled values for each declared variable across its form's records."""
    value_counts = aggregate(
        explode_payload(records),
        VARIABLE_KEY,
        given="count(*)",
        null_count="count_if(token = 'null')",
        blank_count=f"count_if({json_text.is_blank('token')})",
    )
    declared_variables = (
        variables.select(*VARIABLE_KEY)
        .distinct()
        .join(value_counts, VARIABLE_KEY, "left")
    )
    counts = lookup_join(
        declared_variables,
        aggregate(records, FORM_KEY, record_count="count(*)"),
        FORM_KEY,
    ).fillna(0)
    return with_columns(
        counts, filled_count="given - null_count - blank_count"
    ).selectExpr(
        *VARIABLE_KEY,
        "record_count",
        "record_count - given AS absent_count",
        "null_count",
        "blank_count",
        "filled_count",
        "try_divide(filled_count, record_count) AS filled_share",
    )


def missing_forms(
    visits: DataFrame, intervals: DataFrame, records: DataFrame
) -> DataFrame:
    """For each visit that occurred, find its interval's expected forms that are ``missing`` or ``not_complete``."""
    interval_key = ["study_key", "interval_id"]
    visit_form_key = [*VISIT_KEY, "form_key"]
    interval_forms = intervals.where("disabled IS NOT TRUE").selectExpr(
        *interval_key, "array_distinct(forms.form_key) AS expected"
    )
    attended_visits = visits.where("visit_date IS NOT NULL AND deleted IS NOT TRUE")
    expected_forms = lookup_join(
        attended_visits, interval_forms, interval_key, "inner"
    ).selectExpr("*", "explode(expected) AS form_key")
    entered_forms = aggregate(
        records,
        visit_form_key,
        record_count="count(*)",
        completed=f"bool_or({COMPLETE})",
    )
    return with_columns(
        expected_forms.where("form_key IS NOT NULL")
        .join(entered_forms, visit_form_key, "left")
        .where("completed IS NOT TRUE"),
        problem="IF(record_count IS NULL, 'missing', 'not_complete')",
        record_count="coalesce(record_count, 0)",
    )


def find_orphaned_references(
    records: DataFrame,
    subjects: DataFrame,
    visits: DataFrame,
    queries: DataFrame,
    revisions: DataFrame,
) -> DataFrame:
    """Find subject, visit and record foreign keys that have no matching row in the same study."""

    def unpivot_foreign_keys(
        table: DataFrame, source: str, id_column: str, *columns: str
    ) -> DataFrame:
        stack_args = (
            f"""'{name}', '{_FOREIGN_KEY_TARGETS[name]}', string(nullif({name}, {"''" if name == "subject_key" else 0}))"""
            for name in columns
        )
        return table.selectExpr(
            f"'{source}' AS source",
            f"{id_column} AS source_id",
            "study_key",
            f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, target, value)",
        ).where("value IS NOT NULL")

    def select_target_keys(table: DataFrame, column: str) -> DataFrame:
        return table.selectExpr(
            "study_key",
            f"'{_FOREIGN_KEY_TARGETS[column]}' AS target",
            f"string({column}) AS value",
        )

    # Materialize so records are ranked only once. with_column_once stops the join being pushed into each union branch.
    columns = ["record_id", *SUBJECT_KEY, "visit_id", "parent_record_id"]
    records = materialize(records.select(*columns), "record-links")
    foreign_keys = [
        unpivot_foreign_keys(
            records,
            "record",
            "record_id",
            "subject_key",
            "visit_id",
            "parent_record_id",
        ),
        unpivot_foreign_keys(visits, "visit", "visit_id", "subject_key"),
        unpivot_foreign_keys(
            queries, "query", "annotation_id", "subject_key", "record_id"
        ),
        unpivot_foreign_keys(revisions, "revision", "record_revision_id", "record_id"),
    ]
    target_keys = [
        select_target_keys(subjects, "subject_key").distinct(),
        select_target_keys(visits, "visit_id"),
        select_target_keys(records, "record_id"),
    ]
    orphans = lookup_join(
        with_column_once(reduce(DataFrame.union, foreign_keys), "value", "value"),
        reduce(DataFrame.union, target_keys),
        ["study_key", "target", "value"],
        "left_anti",
    )
    return orphans.selectExpr(
        "source", "source_id", "column_name", "study_key", "value AS missing_value"
    )


def find_duplicate_entries(records: DataFrame) -> DataFrame:
    """Find records that duplicate an earlier record's payload for the same subject, form and visit.

    Payloads are compared by a SHA-256 digest of their canonical JSON, and each duplicate is joined
    only to its group's original, which avoids shuffling payloads or pairs of duplicates. Group keys
    are salted to spread large groups across tasks.
    """
    group_keys = [*SUBJECT_KEY, "form_id", "visit_id", "digest"]
    canonical_payload = json_text.evaluate_once(
        json_text.object_or_empty("record_data"), json_text.canonical
    )
    hashed_records = with_columns(
        records.where("subject_key IS NOT NULL"),
        visit_id="coalesce(visit_id, 0)",
        digest=f"unhex(sha2({canonical_payload}, 256))",
    )
    non_empty_records = materialize(
        hashed_records.select(*group_keys, "record_id", "date_created"),
        "payload-digests",
    ).where("digest <> unhex(sha2('{}', 256))")
    salted = with_columns(
        non_empty_records, salt=f"pmod(xxhash64(record_id), {_SALT_BUCKETS})"
    )
    partial_aggregates = aggregate(
        salted,
        [*group_keys, "salt"],
        first="min(struct(date_created, record_id))",
        size="count(*)",
    )
    group_window = f"OVER (PARTITION BY {', '.join(group_keys)})"
    duplicate_groups = with_columns(
        partial_aggregates,
        original_record_id=f"(min(first) {group_window}).record_id",
        group_size=f"sum(size) {group_window}",
    ).where("group_size > 1")
    return (
        salted.join(duplicate_groups, [*group_keys, "salt"])
        .where("record_id <> original_record_id")
        .select(
            "record_id", *SUBJECT_KEY, "form_id", "original_record_id", "group_size"
        )
    )


def detect_dictionary_drift(files: DataFrame, variables: DataFrame) -> DataFrame:
    """Find differences between each study's latest uploaded question list and its currently declared variables."""
    file_name = "QUESTIONS.csv"
    questions = read_latest_file_rows(
        files,
        file_name,
        form_key="Form Key",
        variable_name="Variable Name",
        file_type="Type",
    )
    file_variables = aggregate(
        questions.where("form_key <> '' AND variable_name <> ''"),
        VARIABLE_KEY,
        file_type="max_by(file_type, row_no)",
    )
    studies_with_file = (
        files.where(files.file_name == file_name).select("study_key").distinct()
    )
    service_variables = deduplicate_variables(
        lookup_join(variables, studies_with_file, ["study_key"], "left_semi")
    )
    return (
        file_variables.join(service_variables, VARIABLE_KEY, "full")
        .selectExpr(
            *VARIABLE_KEY,
            """CASE WHEN variable_type IS NULL THEN 'only_in_file'
                    WHEN file_type IS NULL THEN 'only_in_service'
                    WHEN lower(file_type) <> lower(variable_type) THEN 'type_changed' END AS drift""",
            "file_type",
            "variable_type AS service_type",
        )
        .where("drift IS NOT NULL")
    )
