"""Study conduct metrics: visit window compliance, enrollment, entry lag and site comparisons.

All inputs must already be deduplicated, but ``subjects`` may contain multiple registrations per subject.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from studyframe.functions import timestamps
from studyframe.functions.quoting import literal
from studyframe.operators.data_queries import with_state
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.quality import COMPLETE
from studyframe.operators.values import QUANTILE_ACCURACY
from studyframe.operators.versions import SUBJECT_KEY, VISIT_KEY, deduplicate_subjects

SITE_KEY = ["study_key", "site_id"]


def classify_window_compliance(visits: DataFrame, as_of_date: date) -> DataFrame:
    """Classify each non-deleted visit against its allowed window, by calendar day."""
    visit_offsets = with_columns(
        visits.where("deleted IS NOT TRUE"),
        after_start="bigint(datediff(visit_date, start_date))",
        after_end="bigint(datediff(visit_date, end_date))",
        days_from_due="bigint(datediff(visit_date, due_date))",
    )
    classified = with_columns(
        visit_offsets,
        status=f"""CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'no_window'
                        WHEN visit_date IS NULL THEN IF(date(end_date) < {literal(as_of_date)}, 'missed', 'upcoming')
                        WHEN after_start < 0 THEN 'early'
                        WHEN after_end > 0 THEN 'late' ELSE 'in_window' END""",
    )
    return with_columns(
        classified,
        days_outside="CASE status WHEN 'early' THEN after_start WHEN 'late' THEN after_end WHEN 'in_window' THEN 0 END",
    ).drop("after_start", "after_end")


def enrollment_curve(subjects: DataFrame) -> DataFrame:
    """Compute monthly and cumulative enrollment per site, from the site's first month to the study's last.

    Subjects are pre-aggregated by month, so running totals are computed over months rather than subjects.
    """
    enrolled = deduplicate_subjects(subjects).where(
        "deleted IS NOT TRUE AND enrollment_start_date IS NOT NULL"
    )
    monthly_counts = aggregate(
        with_columns(enrolled, month="trunc(date(enrollment_start_date), 'MONTH')"),
        [*SITE_KEY, "month"],
        enrolled="count(*)",
    )
    study_window = "OVER (PARTITION BY study_key ORDER BY month)"
    study_months = (
        aggregate(monthly_counts, ["study_key", "month"], enrolled="sum(enrolled)")
        .selectExpr(
            "*",
            f"sum(enrolled) {study_window} AS study_total",
            f"coalesce(add_months(lead(month) {study_window}, -1), month) AS held_until",
        )
        .selectExpr(
            "study_key",
            "study_total",
            "explode(sequence(month, held_until, INTERVAL 1 MONTH)) AS month",
        )
    )
    calendars = aggregate(
        study_months, ["study_key"], calendar="collect_list(struct(month, study_total))"
    )
    sites = aggregate(
        monthly_counts,
        SITE_KEY,
        opened="min(month)",
        intake="collect_list(struct(month, enrolled))",
    )

    def sum_enrollment_sql(comparison: str) -> str:
        return f"aggregate(intake, 0L, (total, i) -> total + IF(i.month {comparison} month, i.enrolled, 0))"

    return (
        lookup_join(sites, calendars, ["study_key"], "inner")
        .selectExpr(*SITE_KEY, "opened", "intake", "inline(calendar)")
        .where("month >= opened")
        .selectExpr(
            *SITE_KEY,
            "month",
            f"{sum_enrollment_sql('=')} AS enrolled",
            f"{sum_enrollment_sql('<=')} AS site_total",
            "study_total",
        )
    )


def site_scorecard(
    subjects: DataFrame, records: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compare each study's sites by subject count, record completion and data query volume.

    Records and queries are attributed to a site through their subject, and are pre-aggregated per
    subject before joining. ``open_rank`` 1 is the site with the most open queries; the ranking window
    contains only a study's aggregated site rows.
    """
    record_counts = aggregate(
        records, SUBJECT_KEY, records="count(*)", completed=f"count_if({COMPLETE})"
    )
    query_counts = aggregate(
        with_state(queries),
        SUBJECT_KEY,
        queries="count(*)",
        open="count_if(state = 'open')",
    )
    subject_metrics = (
        deduplicate_subjects(subjects)
        .join(record_counts, SUBJECT_KEY, "left")
        .join(query_counts, SUBJECT_KEY, "left")
    )
    site_metrics = aggregate(
        subject_metrics,
        SITE_KEY,
        subject_count="count(*)",
        record_count="coalesce(sum(records), 0)",
        query_count="coalesce(sum(queries), 0)",
        open_count="coalesce(sum(open), 0)",
        complete_share="sum(completed) / sum(records)",
        queries_per_100="100 * coalesce(sum(queries), 0) / sum(records)",
    )
    return with_columns(
        site_metrics,
        open_rank="bigint(rank() OVER (PARTITION BY study_key ORDER BY open_count DESC))",
    )


def with_entry_lag(records: DataFrame, visits: DataFrame) -> DataFrame:
    """Add ``lag_minutes``, the whole minutes from visit to record entry, or null if there is no visit date."""
    joined = lookup_join(records, visits.select(*VISIT_KEY, "visit_date"), VISIT_KEY)
    return with_columns(
        joined,
        lag_minutes=f"bigint(floor({timestamps.seconds_between('visit_date', 'date_created')} / 60))",
    )


def entry_lag(records: DataFrame, visits: DataFrame) -> DataFrame:
    """Summarize entry lag in minutes per site, with an exact count and maximum and approximate quantiles."""
    lags = with_columns(
        with_entry_lag(records, visits).where("visit_date IS NOT NULL"),
        site_id="coalesce(site_id, 0)",
    )
    return aggregate(
        lags,
        SITE_KEY,
        record_count="count(*)",
        max_minutes="max(lag_minutes)",
        marks=f"percentile_approx(lag_minutes, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (marks)",
        "marks[0] AS p50_minutes",
        "marks[1] AS p90_minutes",
        "marks[2] AS p99_minutes",
    )
