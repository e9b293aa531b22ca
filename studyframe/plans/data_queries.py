"""The state, backlog and turnaround of data queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.operators import data_queries
from studyframe.operators.frames import select_columns
from studyframe.plans import RUN_DATE
from studyframe.sources.tables import StudyTables


def open_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open data queries with their latest comment."""
    return select_columns(
        data_queries.open_queries(StudyTables(spark, data_dir).queries()),
        "annotation_id study_key subject_key record_id variable description",
        comment_count="bigint(size(query_comments))",
        last_status="latest.annotation_status",
        last_user="latest.user",
        last_date="latest.date",
    )


def query_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, closed and unknown data queries per study, including studies with no queries."""
    tables = StudyTables(spark, data_dir)
    return data_queries.count_by_state(
        tables.queries(), tables.raw("api_pages").where("endpoint = 'studies'")
    )


def queries_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data queries for each site's subjects."""
    tables = StudyTables(spark, data_dir)
    return select_columns(
        data_queries.get_site_queries(tables.queries(), tables.subjects()),
        "site_name annotation_id study_key subject_key annotation_type record_id variable date_created",
    )


def queries_for_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question and record queries for active subjects, each with its state."""
    tables = StudyTables(spark, data_dir)
    active_subjects = tables.subjects().where("lower(subject_status) = 'active'")
    return select_columns(
        data_queries.get_subject_queries(
            tables.queries(),
            active_subjects,
            {"annotation_type": ["question", "record"]},
        ),
        "annotation_id study_key subject_key annotation_type record_id variable description state",
    )


def open_query_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open data queries per site and age bucket."""
    tables = StudyTables(spark, data_dir)
    return data_queries.count_backlog_by_age(
        tables.queries(), tables.subjects(), RUN_DATE
    )


def query_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per study, how long data queries take to close and how often they are reopened."""
    return data_queries.compute_resolution_times(StudyTables(spark, data_dir).queries())
