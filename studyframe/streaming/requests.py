"""Streaming jobs for the write path: validate incoming requests and track job outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.jobs.ingest import LoadResult
from studyframe.jobs.validation import routed_requests
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import lookup_join
from studyframe.operators.job_status import TIMEOUT_SECONDS, job_outcomes
from studyframe.operators.versions import BATCH_KEY
from studyframe.sinks.files import write_parquet
from studyframe.sinks.keyed_table import KeyedTable
from studyframe.streaming.runner import catch_up
from studyframe.workspace import read_parquet_or_empty

_POLL_SCHEMA = """
    study_key STRING, batch_id STRING, poll_id BIGINT, observed_at TIMESTAMP_NTZ, job_id STRING,
    state STRING, result_url STRING"""
_OUTCOME_SCHEMA = "study_key STRING, batch_id STRING, outcome STRING, poll_id BIGINT, decided_at TIMESTAMP_NTZ"
_ROUTES = ("accepted", "quarantined")


def route_requests(requests: DataFrame, catalog: Catalog, folder: str) -> LoadResult:
    """Validate each request independently and append it to ``folder/accepted`` or ``folder/quarantined``.

    Each micro-batch overwrites its own partition of each table, so replays are idempotent.
    """

    def route_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        routed_df = routed_requests(batch_df, catalog).persist()
        try:
            for route in _ROUTES:
                write_parquet(
                    routed_df.where(f"route = '{route}'"),
                    f"{folder}/{route}/increment={micro_batch_id}",
                )
        finally:
            routed_df.unpersist()

    catch_up(requests, f"{folder}/checkpoint", route_batch)
    schema = routed_requests(requests, catalog).schema
    return LoadResult(
        *(
            read_parquet_or_empty(requests.sparkSession, f"{folder}/{route}", schema)
            for route in _ROUTES
        )
    )


def watch_jobs(
    polls: DataFrame, folder: str, timeout_seconds: float = TIMEOUT_SECONDS
) -> DataFrame:
    """Upsert one outcome per resolved job into ``folder/outcomes`` as polls arrive, and return that table.

    There is no watermark, because a late poll can shift a job's start time and therefore its timeout.
    Late data can only move ``decided_at`` earlier, so polls observed after it are discarded. The rest
    are stored in ``folder/evidence`` to recompute the outcome when another poll for the job arrives.
    """

    def get_outcomes_table(spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{folder}/outcomes", _OUTCOME_SCHEMA, BATCH_KEY)

    def update_outcomes(batch_df: DataFrame, _: int) -> None:
        poll_history = KeyedTable(
            batch_df.sparkSession, f"{folder}/evidence", _POLL_SCHEMA, BATCH_KEY
        )
        previous_polls = lookup_join(
            poll_history.read(),
            batch_df.select(*BATCH_KEY).distinct(),
            BATCH_KEY,
            "left_semi",
        )
        all_polls = previous_polls.unionByName(batch_df.select(*previous_polls.columns))
        outcomes = get_outcomes_table(batch_df.sparkSession).upsert(
            job_outcomes(all_polls, timeout_seconds).where("poll_id IS NOT NULL")
        )
        cutoffs = outcomes.select(*BATCH_KEY, "decided_at")
        retained_polls = lookup_join(all_polls, cutoffs, BATCH_KEY).where(
            "decided_at IS NULL OR observed_at <= decided_at"
        )
        poll_history.upsert(retained_polls.distinct())

    catch_up(polls, f"{folder}/checkpoint", update_outcomes)
    return get_outcomes_table(polls.sparkSession).read()
