"""Derive the status of the service's background jobs (one per submitted batch) from poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe.functions import timestamps
from studyframe.functions.quoting import is_in
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.selection import look_up_keys
from studyframe.operators.versions import BATCH_KEY

# Terminal job states, in lowercase.
TERMINAL_STATES = ("completed", "failed", "cancelled")
TIMEOUT_SECONDS = 300

_POLL_ORDER = "struct(observed_at, poll_id)"
_REPORTED_OUTCOME = (
    "CASE WHEN job_id IS NULL THEN 'not_found'"
    f" WHEN {is_in('lower(state)', TERMINAL_STATES)} THEN lower(state) END"
)


def job_outcomes(
    polls: DataFrame,
    timeout_seconds: float = TIMEOUT_SECONDS,
    *,
    cancelled_is_failure: bool = False,
) -> DataFrame:
    """Return each job's ``outcome`` and the poll that determined it. Duplicate polls are allowed.

    The outcome comes from the first poll that is empty, terminal, or at least ``timeout_seconds``
    after the job's first poll. A reported outcome takes precedence over a timeout on the same poll,
    and jobs with neither are ``pending``. Uses two aggregations instead of a sort to scale to any
    number of polls per job.
    """
    classified_polls = with_columns(polls, reported_end=_REPORTED_OUTCOME)
    poll_bounds = aggregate(
        classified_polls,
        BATCH_KEY,
        first_polled="min(observed_at)",
        first_end=f"min(IF(reported_end IS NULL, NULL, {_POLL_ORDER}))",
    )
    is_timed_out = f"{timestamps.seconds_between('first_polled', 'observed_at')} >= {float(timeout_seconds)}"
    polls_until_terminal = with_columns(
        lookup_join(classified_polls, poll_bounds, BATCH_KEY, "inner").where(
            f"first_end IS NULL OR {_POLL_ORDER} <= first_end"
        ),
        outcome=f"coalesce(reported_end, IF({is_timed_out}, 'timed_out', NULL))",
    )
    failure_outcomes = [
        "failed",
        "timed_out",
        "not_found",
        *(["cancelled"] if cancelled_is_failure else []),
    ]
    return aggregate(
        polls_until_terminal,
        BATCH_KEY,
        deciding="min(IF(outcome IS NULL, NULL, struct(observed_at, poll_id, outcome, result_url)))",
        undecided_polls="count(DISTINCT IF(outcome IS NULL, poll_id, NULL))",
    ).selectExpr(
        *BATCH_KEY,
        "coalesce(deciding.outcome, 'pending') AS outcome",
        "deciding.poll_id",
        "deciding.observed_at AS decided_at",
        "deciding.result_url",
        "undecided_polls + int(deciding IS NOT NULL) AS polls_used",
        f"({is_in('deciding.outcome', failure_outcomes)}) IS TRUE AS is_failure",
    )


def get_latest_status(batches: DataFrame, polls: DataFrame) -> DataFrame:
    """Return the latest status response for each batch. ``found`` is false if it is missing or empty."""
    latest_responses = (
        first_per_key(polls, BATCH_KEY, "observed_at DESC, poll_id DESC")
        .where("job_id IS NOT NULL")
        .selectExpr(
            *BATCH_KEY,
            "job_id",
            "observed_at",
            "coalesce(state, '') AS state",
            "coalesce(try_cast(progress AS BIGINT), 0) AS progress",
            "coalesce(result_url, '') AS result_url",
        )
    )
    return look_up_keys(batches.select(*BATCH_KEY), latest_responses)
