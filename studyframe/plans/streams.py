"""Run the streaming jobs on all input in the data directory and report on their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import select_columns
from studyframe.sources.tables import StudyTables
from studyframe.streaming.activity import count_revisions
from studyframe.streaming.records import append_raw_history, update_current_records
from studyframe.streaming.requests import route_requests, watch_jobs
from studyframe.workspace import scratch_folder


def stream_raw_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every record from the landed pages to a history table as raw JSON, by load date."""
    pages = StudyTables(spark, data_dir).stream("api_pages")
    history = append_raw_history(pages, scratch_folder(spark, "raw-history")).table
    return select_columns(
        history,
        "page_id item_pos load_date pull_id study_key record_id field_count raw_item",
    )


def stream_current_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of record versions into the current records table and return the live records."""
    versions = StudyTables(spark, data_dir).stream("form_records")
    records = update_current_records(
        versions, scratch_folder(spark, "current-records")
    ).live()
    return select_columns(
        records,
        "record_id study_key form_key subject_key record_status date_modified record_data",
    )


def stream_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate a stream of write requests and return each request's route and violation count."""
    tables = StudyTables(spark, data_dir)
    catalog = Catalog.from_definitions(tables.variables())
    routing_result = route_requests(
        tables.stream("write_requests"),
        catalog,
        scratch_folder(spark, "request-routes"),
    )
    return routing_result.table.unionByName(routing_result.quarantine).selectExpr(
        "request_id",
        "study_key",
        "batch_id",
        "resolved_form_key AS form_key",
        "route",
        "bigint(size(violations)) AS violation_count",
    )


def stream_job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job with a final outcome, from a stream of status poll responses."""
    return watch_jobs(
        StudyTables(spark, data_dir).stream("job_polls"),
        scratch_folder(spark, "job-outcomes"),
    )


def stream_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily data entry counts per site from the audit log stream."""
    revisions = StudyTables(spark, data_dir).stream("record_revisions")
    return count_revisions(revisions, scratch_folder(spark, "revision-activity"))
