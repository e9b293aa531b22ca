"""Validate and submit write requests, and track the resulting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.jobs.submission import BatchSubmitter
from studyframe.jobs.validation import refresh_catalog, validate_and_write_requests
from studyframe.operators import job_status, requests
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import select_columns
from studyframe.operators.validation import get_listed_site_names
from studyframe.sinks.senders import Outbox
from studyframe.sources.tables import StudyTables
from studyframe.workspace import scratch_folder


def _create_outbox_submissions(spark: SparkSession) -> BatchSubmitter:
    output_dir = scratch_folder(spark, "submissions")
    return BatchSubmitter(spark, output_dir, Outbox(spark, f"{output_dir}/outbox"))


def schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validation catalog and return each variable with its canonical type."""
    return refresh_catalog(
        StudyTables(spark, data_dir).variables(), scratch_folder(spark, "catalog")
    ).variables


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending requests against the data dictionary and return all violations."""
    tables = StudyTables(spark, data_dir)
    catalog = Catalog.from_definitions(tables.variables())
    validation_result = validate_and_write_requests(
        tables.requests(), catalog, scratch_folder(spark, "screened-requests")
    )
    return select_columns(
        validation_result.quarantine,
        "request_id rule variable_name study_key batch_id form_key",
    )


def build_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the JSON request body for each registration, scheduled update and new record."""
    supported_requests = requests.filter_known_kinds(
        StudyTables(spark, data_dir).requests()
    )
    return select_columns(
        requests.with_body(supported_requests),
        "request_id study_key batch_id kind body",
    )


def plan_record_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each scheduled request would update an existing record or insert a new one."""
    tables = StudyTables(spark, data_dir)
    return requests.plan_upserts(
        tables.requests(), tables.subjects(), tables.intervals(), tables.live_records()
    )


def submit_record_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send fully valid batches to an outbox and return every batch with its status and first error."""
    tables = StudyTables(spark, data_dir)
    batches = _create_outbox_submissions(spark).submit_records(
        tables.requests(), Catalog.from_definitions(tables.variables())
    )
    return select_columns(
        batches,
        "study_key batch_id status request_count sent_count bad_request_id fault",
    )


def register_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send valid registration batches to an outbox and return every batch with all its errors."""
    tables = StudyTables(spark, data_dir)
    batches = _create_outbox_submissions(spark).register_subjects(
        tables.requests(), get_listed_site_names(tables.pages()), tables.subjects()
    )
    return select_columns(
        batches, "study_key batch_id request_count error_count status message"
    )


def submit_and_await_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and submit batches, await their background jobs and return the submission ledger."""
    tables = StudyTables(spark, data_dir)
    catalog = Catalog.from_definitions(tables.variables())
    return _create_outbox_submissions(spark).submit_and_await(
        tables.requests(), catalog, tables.polls()
    )


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each polled job, using a five-minute timeout."""
    outcomes = job_status.job_outcomes(StudyTables(spark, data_dir).polls())
    return select_columns(
        outcomes, "study_key batch_id outcome decided_at polls_used is_failure"
    )


def job_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest known job status for each request batch."""
    tables = StudyTables(spark, data_dir)
    status = job_status.get_latest_status(tables.requests(), tables.polls())
    return select_columns(
        status, "study_key batch_id found job_id observed_at state progress result_url"
    )
