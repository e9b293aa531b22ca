"""Data queries: threads in which a monitor asks a site to clarify data.

A query's state comes from its latest comment, the one with the highest sequence. All functions
expect deduplicated queries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from studyframe.functions import timestamps
from studyframe.functions.quoting import literal
from studyframe.operators.filters import Filter, filter_table
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.sequences import with_offset
from studyframe.operators.versions import SUBJECT_KEY, deduplicate_subjects

STATES = ("open", "closed", "unknown")

_SEQUENCES = "transform(query_comments, c -> coalesce(c.sequence, 0))"
_LATEST_COMMENT = f"get(query_comments, int(array_position({_SEQUENCES}, array_max({_SEQUENCES}))) - 1)"
_FIRST_CLOSED_SEQUENCE = "array_min(transform(query_comments, c -> IF(c.closed, coalesce(c.sequence, 0), NULL)))"
_LAST_OPEN_SEQUENCE = "array_max(transform(query_comments, c -> IF(c.closed, NULL, coalesce(c.sequence, 0))))"


def with_state(queries: DataFrame) -> DataFrame:
    """Add the ``latest`` comment and the ``state``: open, closed, or unknown if there are no comments.

    A null sequence is treated as 0, and ties resolve to the first comment in the array.
    """
    return with_columns(
        with_columns(queries, latest=_LATEST_COMMENT),
        state="CASE WHEN latest.closed THEN 'closed' WHEN size(query_comments) > 0 THEN 'open' ELSE 'unknown' END",
    )


def open_queries(queries: DataFrame, extra_filter: Filter | None = None) -> DataFrame:
    """Return open queries, optionally filtered by ``extra_filter``."""
    return with_state(filter_table(queries, extra_filter)).where("state = 'open'")


def count_by_state(queries: DataFrame, studies: DataFrame) -> DataFrame:
    """Count queries by state for every study in ``queries`` or ``studies``, including zero counts."""
    states = (
        with_state(queries)
        .select("study_key", "state")
        .union(studies.selectExpr("study_key", "NULL"))
    )
    counts = aggregate(
        states,
        ["study_key"],
        **{state: f"count_if(state = '{state}')" for state in STATES},
    )
    return counts.unpivot("study_key", list(STATES), "state", "query_count")


def get_site_queries(
    queries: DataFrame,
    subjects: DataFrame,
    site_name: str | None = None,
    extra_filter: Filter | None = None,
) -> DataFrame:
    """Return the queries for each site's subjects. A subject registered at two sites appears under both."""
    site_subjects = filter_table(
        subjects, {"site_name": ("!=", None) if site_name is None else site_name}
    )
    site_lookup = site_subjects.select(*SUBJECT_KEY, "site_name").distinct()
    return lookup_join(
        filter_table(queries, extra_filter), site_lookup, SUBJECT_KEY, "inner"
    )


def get_subject_queries(
    queries: DataFrame, subjects: DataFrame, extra_filter: Filter | None = None
) -> DataFrame:
    """Return the queries for the given ``subjects``, each with its state."""
    subject_keys = subjects.select(*SUBJECT_KEY).distinct()
    return lookup_join(
        with_state(filter_table(queries, extra_filter)),
        subject_keys,
        SUBJECT_KEY,
        "left_semi",
    )


def count_backlog_by_age(
    queries: DataFrame, subjects: DataFrame, as_of_date: date
) -> DataFrame:
    """Count open queries per site and age band. Queries with no matching subject are assigned to site 0."""
    site_lookup = deduplicate_subjects(subjects).select(*SUBJECT_KEY, "site_id")
    query_ages = open_queries(queries).selectExpr(
        *SUBJECT_KEY, f"bigint(datediff({literal(as_of_date)}, date_created)) AS age"
    )
    bucketed = with_columns(
        lookup_join(query_ages, site_lookup, SUBJECT_KEY),
        site_id="coalesce(site_id, 0)",
        age_band="""CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                         WHEN age <= 365 THEN '91-365' ELSE '366+' END""",
    )
    return aggregate(
        bucketed,
        ["study_key", "site_id", "age_band"],
        query_count="count(*)",
        subject_count="count(DISTINCT subject_key)",
        oldest_days="max(age)",
    )


def _interpolated_quantile_sql(quantile: str) -> str:
    """Return aggregate SQL for an exact quantile over distinct ``hours``, each with its starting rank in ``shorter``."""
    position = f"(closed_count - 1) * {quantile}"
    lower = f"max(IF(shorter <= floor({position}), hours, NULL))"
    upper = f"max(IF(shorter <= ceil({position}), hours, NULL))"
    return f"{lower} + ({upper} - {lower}) * double({position} - floor({position}))"


def compute_resolution_times(queries: DataFrame) -> DataFrame:
    """Compute closed and reopened query counts and resolution times in hours, per study.

    Quantiles are exact. They are computed from ranks because the ``percentile`` aggregate would hold
    all of a study's durations in one task's memory.
    """
    closed_queries = (
        with_state(queries)
        .where("state = 'closed' AND latest.date >= date_created")
        .selectExpr(
            "study_key",
            f"{timestamps.hours_between('date_created', 'latest.date')} AS hours",
            f"{_FIRST_CLOSED_SEQUENCE} < {_LAST_OPEN_SEQUENCE} AS reopened",
        )
    )
    study_totals = aggregate(
        closed_queries,
        ["study_key"],
        closed_count="count(*)",
        reopened_count="count_if(reopened)",
        mean_hours="avg(hours)",
    )
    duration_counts = aggregate(closed_queries, ["study_key", "hours"], ties="count(*)")
    ranked = with_offset(
        duration_counts,
        "shorter",
        keys=["study_key"],
        order=["hours"],
        slices=["floor(hours)"],
        weight="ties",
    )
    return aggregate(
        lookup_join(ranked, study_totals, ["study_key"], "inner"),
        study_totals.columns,
        median_hours=_interpolated_quantile_sql("0.5"),
        p90_hours=_interpolated_quantile_sql("0.9"),
    )
