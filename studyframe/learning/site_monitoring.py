"""Central statistical monitoring: find sites whose data differ from the rest of their study.

A subject's repeated measurements are not independent, so every indicator is first aggregated to one
value per subject. A t-test then compares a site's subjects with those of the study's non-outlier sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.learning.norms import OUTLIER_DISTANCE, compute_robust_stats
from studyframe.learning.query_risk import with_label
from studyframe.operators.conduct import SITE_KEY, with_entry_lag
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.payloads import with_payload
from studyframe.operators.versions import VARIABLE_KEY
from studyframe.workspace import materialize

INDICATORS = ("level", "spread", "gaps", "entry_lag", "queries")

_SUBJECT_KEY = [*SITE_KEY, "subject_key"]
_TEST_KEY = ["indicator", "measure"]
_MIN_DEGREES_OF_FREEDOM = 3
# In standard errors of a site's mean.
_PEER_DISTANCE = 4


def _build_observations(records: DataFrame) -> DataFrame:
    """Return each record's numeric values, missing-data flag, entry lag and query flag."""
    valid_records = records.where("site_id IS NOT NULL AND subject_key IS NOT NULL")
    has_missing_value = f"exists(map_values(payload), token -> token = 'null' OR {json_text.is_blank('token')})"
    numeric_values = (
        f"map_filter(payload, (name, token) -> {json_text.is_number('token')})"
    )
    return with_payload(valid_records).selectExpr(
        *_SUBJECT_KEY,
        "form_key",
        f"CAST({numeric_values} AS MAP<STRING, DOUBLE>) AS numbers",
        f"size(payload) = 0 OR {has_missing_value} AS has_gap",
        "lag_minutes",
        "was_queried",
    )


def _compute_value_metrics(observations: DataFrame) -> DataFrame:
    numeric_values = observations.selectExpr(
        *_SUBJECT_KEY, "form_key", "explode(numbers) AS (variable_name, number)"
    )
    value_stats = compute_robust_stats(numeric_values, VARIABLE_KEY).where(
        "scale IS NOT NULL"
    )
    clipped_z = f"greatest(-{OUTLIER_DISTANCE}, least({OUTLIER_DISTANCE}, (number - centre) / scale))"
    subject_stats = aggregate(
        with_columns(
            lookup_join(numeric_values, value_stats, VARIABLE_KEY, "inner"),
            standard=clipped_z,
        ),
        [*_SUBJECT_KEY, "form_key", "variable_name"],
        level="avg(standard)",
        spread="stddev(standard)",
    )
    measures = with_columns(
        subject_stats, measure="concat(form_key, '.', variable_name)"
    )
    # The grouping set without a measure detects a small shift shared by all of a site's variables.
    rollup = measures.groupingSets(
        [[*_SUBJECT_KEY, "measure"], _SUBJECT_KEY], *_SUBJECT_KEY, "measure"
    ).avg("level", "spread")
    return rollup.toDF(*_SUBJECT_KEY, "measure", "level", "spread").selectExpr(
        *_SUBJECT_KEY,
        "stack(2, 'level', level, 'spread', IF(measure IS NULL, spread, NULL)) AS (indicator, figure)",
        "measure",
    )


def _compute_conduct_metrics(observations: DataFrame) -> DataFrame:
    # Arcsine and inverse hyperbolic sine transforms make proportions and skewed lags approximately normal.
    per_subject = aggregate(
        observations,
        _SUBJECT_KEY,
        gaps="asin(sqrt(avg(int(has_gap))))",
        entry_lag="avg(asinh(lag_minutes / 1440))",
        queries="asin(sqrt(avg(int(was_queried))))",
    )
    return with_columns(
        per_subject.unpivot(_SUBJECT_KEY, None, "indicator", "figure"),
        measure="string(NULL)",
    )


def compute_site_tests(
    records: DataFrame, visits: DataFrame, queries: DataFrame
) -> DataFrame:
    """Compute a signed ``z`` score per site, ``indicator`` and ``measure`` (a variable, or null for all).

    ``z`` is null where the study has no other site or too few subjects to estimate a baseline.
    """
    return _compute_z_scores(with_entry_lag(with_label(records, queries), visits))


def compute_site_tests_from_records(records: DataFrame) -> DataFrame:
    """Run the same tests as ``compute_site_tests``, using the records' own ``visit_date`` and no data queries."""
    lag = "timestampdiff(MINUTE, visit_date, date_created)"
    return _compute_z_scores(
        with_columns(records, lag_minutes=lag, was_queried="boolean(NULL)")
    )


def _compute_z_scores(records: DataFrame) -> DataFrame:
    observations = materialize(_build_observations(records), "site-observations")
    metrics = (
        _compute_value_metrics(observations)
        .unionByName(_compute_conduct_metrics(observations))
        .where("figure IS NOT NULL")
    )
    site_stats = aggregate(
        metrics,
        [*SITE_KEY, *_TEST_KEY],
        subjects="count(*)",
        site_mean="avg(figure)",
        scatter="var_pop(figure) * count(*)",
    )
    over_sites = "OVER (PARTITION BY study_key, indicator, measure)"
    with_variance = with_columns(
        site_stats,
        freedom=f"sum(subjects - 1) {over_sites}",
        variance=f"greatest(try_divide(sum(scatter) {over_sites}, sum(subjects - 1) {over_sites}), 1e-6)",
        offset=f"abs(site_mean - median(site_mean) {over_sites})",
    )
    # Exclude sites far from the median from the peer group, or typical sites would look like outliers too.
    is_peer = f"offset <= greatest({_PEER_DISTANCE} * sqrt(variance / subjects), 2 * median(offset) {over_sites})"
    pooled = with_columns(
        with_columns(with_variance, weight=f"IF({is_peer}, subjects, 0)"),
        peers=f"sum(weight) {over_sites} - weight",
        peer_total=f"sum(weight * site_mean) {over_sites} - weight * site_mean",
        # Between-site variance: typical sites also differ slightly, beyond what sampling error explains.
        site_variance=f"""greatest(0, try_divide(sum(weight * offset * offset - sign(weight) * variance) {over_sites},
                                                 sum(weight) {over_sites}))""",
    )
    is_testable = f"peers > 0 AND freedom >= {_MIN_DEGREES_OF_FREEDOM}"
    standard_error = "sqrt(variance * (1 / subjects + 1 / peers) + site_variance)"
    t_stats = with_columns(
        pooled,
        t=f"IF({is_testable}, (site_mean - peer_total / peers) / {standard_error}, NULL)",
    )
    # Convert Student's t to a z-score using Wallace's (1959) approximation.
    z = "sign(t) * (8 * freedom + 1) / (8 * freedom + 3) * sqrt(freedom * log1p(t * t / freedom))"
    return t_stats.selectExpr(
        *SITE_KEY,
        *_TEST_KEY,
        "subjects",
        "site_mean",
        "try_divide(peer_total, peers) AS peer_mean",
        f"{z} AS z",
    )


def flag_outlier_sites(tests: DataFrame, false_alarm_rate: float = 0.01) -> DataFrame:
    """Return one row per site: its most extreme ``z`` per indicator, its main signal, and whether it is ``flagged``.

    ``p_value`` is Bonferroni-corrected: it bounds the probability of so extreme a result in any test of a typical site.
    """
    extremes = {
        f"{name}_z": f"max_by(z, abs(z)) FILTER (WHERE indicator = '{name}')"
        for name in INDICATORS
    }
    sites = aggregate(
        tests,
        SITE_KEY,
        subject_count="max(subjects)",
        test_count="count(z)",
        **extremes,
        main_signal="max(IF(z IS NULL, NULL, struct(abs(z), concat_ws(' of ', indicator, measure) AS name))).name",
        peak="max(abs(z))",
    )
    tail_bound = "exp(-peak * peak / 2) / greatest(1, peak * sqrt(pi() / 2))"
    with_p_value = with_columns(
        sites, p_value=f"IF(test_count > 0, least(1, test_count * {tail_bound}), NULL)"
    )
    return with_columns(
        with_p_value, flagged=f"(p_value < {false_alarm_rate}) IS TRUE"
    ).drop("peak")
