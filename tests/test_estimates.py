"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data against baselines."""

from __future__ import annotations

import json
import math
import random
from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest

from studyframe.learning import metrics
from studyframe.learning.code_suggestions import CodeModel
from studyframe.learning.query_risk import RiskModel
from studyframe.learning.site_monitoring import (
    compute_site_tests_from_records,
    compute_site_tests,
    flag_outlier_sites,
)
from studyframe.operators.coding import get_current_codings
from studyframe.plans import analysis, oversight, predictions
from studyframe.sources.tables import StudyTables
from tests.support import (
    START_TIME,
    at,
    create_df,
    collect_sorted_rows,
    table,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def live_records(large_data) -> list[dict]:
    versions = (
        pq.read_table(f"{large_data}/form_records.parquet")
        .sort_by("date_modified")
        .to_pylist()
    )
    return [
        row
        for row in {row["record_id"]: row for row in versions}.values()
        if not row["deleted"]
    ]


def is_approx_quantile(estimate, quantile: float, values: list) -> bool:
    count_below = sum(v < estimate for v in values)
    count_at_or_below = sum(v <= estimate for v in values)
    return (
        count_below < count_at_or_below
        and count_below <= (quantile + 0.01) * len(values)
        and count_at_or_below >= (quantile - 0.01) * len(values)
    )


def test_approx_variable_profile_is_within_error_bounds(
    spark, large_data, live_records
):
    values_by_variable = defaultdict(list)
    for record in live_records:
        try:
            payload_items = json.loads(record["record_data"]).items()
        except (TypeError, ValueError, AttributeError):
            continue
        for name, value in payload_items:
            if value is not None:
                values_by_variable[record["form_key"], name].append(value)
    profile = analysis.approx_variable_profile(spark, large_data).collect()
    assert len(profile) == len(values_by_variable)
    for row in profile:
        values = values_by_variable[row.form_key, row.variable_name]
        numeric_values = [value for value in values if type(value) in (int, float)]
        distinct_count = len({json.dumps(value, sort_keys=True) for value in values})
        assert (row.value_count, row.number_count) == (len(values), len(numeric_values))
        assert abs(row.distinct_estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        for estimate, quantile in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert (
                is_approx_quantile(estimate, quantile, numeric_values)
                if numeric_values
                else estimate is None
            )


def test_approx_entry_lag_is_within_error_bounds(spark, large_data, live_records):
    visits = pq.read_table(f"{large_data}/subject_visits.parquet").to_pylist()
    visit_dates = {
        (visit["study_key"], visit["visit_id"]): visit["visit_date"] for visit in visits
    }
    lags_by_site = defaultdict(list)
    for record in live_records:
        if visit_date := visit_dates.get((record["study_key"], record["visit_id"])):
            minutes = math.floor(
                (record["date_created"] - visit_date).total_seconds() / 60
            )
            lags_by_site[record["study_key"], record["site_id"] or 0].append(minutes)
    sites = oversight.approx_entry_lag(spark, large_data).collect()
    assert len(sites) == len(lags_by_site)
    for site in sites:
        exact_lags = lags_by_site[site.study_key, site.site_id]
        assert (site.record_count, site.max_minutes) == (
            len(exact_lags),
            max(exact_lags),
        )
        assert all(
            is_approx_quantile(
                site[f"p{percentile}_minutes"], percentile / 100, exact_lags
            )
            for percentile in (50, 90, 99)
        )


def test_code_suggestions_outperform_term_lookup_baseline(spark, large_data):
    code_counts_by_term = defaultdict(Counter)
    terms = {}
    for coding in get_current_codings(StudyTables(spark, large_data).pages()).collect():
        term = coding.dictionary_name, coding.value.lower().strip()
        terms[coding.study_key, coding.record_id, coding.variable] = term
        if coding.record_id % 5:
            code_counts_by_term[term][coding.code] += 1
    most_frequent_codes = {
        term: min(counts, key=lambda code: (-counts[code], code))
        for term, counts in code_counts_by_term.items()
    }
    held_out = predictions.suggest_codes(spark, large_data).collect()
    baseline_correct = sum(
        most_frequent_codes.get(terms[row[:3]]) == row.actual_code for row in held_out
    )
    assert sum(row.suggested_code == row.actual_code for row in held_out) > max(
        baseline_correct, 0.85 * len(held_out)
    )
    assert all(row.record_id % 5 == 0 and 0 <= row.confidence <= 1 for row in held_out)


def test_saved_code_model_scores_new_terms(spark, tmp_path):
    schema = "dictionary_name STRING, value STRING, code STRING"
    # Synthetic terms and codes.
    train_rows = [
        ("D", "head pain", "HP"),
        ("D", "knee pain", "KP"),
        ("D", "head rash", "HR"),
        ("D", "zorbatrexin", "Z"),
    ]
    CodeModel.train(
        create_df(spark, schema, *train_rows * 3, train_rows[1]),
        str(tmp_path / "model"),
    )
    test_rows = [
        ("D", " HEAD  pain", "HP"),
        ("D", "pain in head", "HP"),
        ("D", "zorbatrxin", "Z"),
        ("D", "", "KP"),
    ]
    test_df = create_df(
        spark, schema, *test_rows, ("other dictionary", "head rash", "KP")
    )
    suggestions = CodeModel.load(spark, str(tmp_path / "model")).suggest(test_df)
    assert collect_sorted_rows(
        metrics.compute_accuracy(suggestions, "code", "suggested_code")
    ) == [(5, 1.0)]

    untrained_model = CodeModel.train(create_df(spark, schema), str(tmp_path / "empty"))
    assert set(
        collect_sorted_rows(
            untrained_model.suggest(test_df), "suggested_code", "confidence"
        )
    ) == {(None, 0.0)}


def roc_area(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_query_risk_outperforms_per_form_rate_baseline(spark, large_data, live_records):
    queries = pq.read_table(
        f"{large_data}/data_queries.parquet", columns=["study_key", "record_id"]
    ).to_pylist()
    queried_keys = {tuple(query.values()) for query in queries}
    train_records = [
        record
        for record in live_records
        if record["date_created"] < predictions.RISK_TRAINING_END
    ]
    labels = pd.Series(
        [
            (record["study_key"], record["record_id"]) in queried_keys
            for record in train_records
        ]
    )
    form_rates = labels.groupby([record["form_key"] for record in train_records]).mean()

    result = predictions.predict_query_risk(spark, large_data)
    scored = result.toPandas()
    assert (
        len(scored) == len(live_records) - len(train_records)
        and scored.risk.between(0, 1).all()
    )
    assert list(scored.was_queried) == [
        key in queried_keys for key in zip(scored.study_key, scored.record_id)
    ]
    auc = roc_area(scored.was_queried, scored.risk)
    assert (
        auc
        > roc_area(scored.was_queried, scored.form_key.map(form_rates).fillna(0)) + 0.02
    )
    assert collect_sorted_values(
        metrics.compute_auc_and_brier(result, "was_queried", "risk"), "roc_area"
    ) == [pytest.approx(auc)]


def test_saved_risk_model_scores_edge_cases_without_label_leakage(spark, tmp_path):
    train_df = table(
        spark,
        "form_records",
        *({"record_data": {"x": "" if n < 10 else n}} for n in range(60)),
    )
    test_rows = [
        {"record_data": {"x": " "}},
        {"record_data": {"x": 30}},
        {"record_data": "{", "site_id": None},
    ]
    test_df = table(
        spark,
        "form_records",
        *({"record_id": 100 + n, **row} for n, row in enumerate(test_rows)),
    )

    def train_and_score(model_dir, *queried_ids):
        RiskModel.train(
            train_df,
            table(spark, "data_queries", *({"record_id": n} for n in queried_ids)),
            str(model_dir),
        )
        return [
            risk
            for _, risk in collect_sorted_rows(
                RiskModel.load(spark, str(model_dir)).score(test_df),
                "record_id",
                "risk",
            )
        ]

    blank_risk, normal_risk, malformed_risk = train_and_score(
        tmp_path / "plain", *range(1, 9)
    )
    assert blank_risk > malformed_risk > normal_risk > 0
    assert train_and_score(
        tmp_path / "tempted", *range(1, 9), 101, 102
    ) == pytest.approx([blank_risk, normal_risk, malformed_risk])


def test_flags_only_sites_with_injected_anomalies(spark):
    rng, records = random.Random(11), []
    injected_anomalies = {
        1: "level",
        2: "spread",
        3: "gaps",
        4: "entry_lag",
        5: "queries",
    }
    for site in range(1, 41):
        for subject in range(10):
            subject_mean = rng.gauss(100 if site == 1 else 75, 8)
            for _ in range(6):
                pulse = rng.gauss(subject_mean, 0.1 if site == 2 else 5)
                payload = {
                    "pulse": pulse,
                    "note": "" if rng.random() < (0.7 if site == 3 else 0.1) else "ok",
                }
                created_at = at(days=rng.expovariate(1 / (12 if site == 4 else 2)))
                keys = {
                    "site_id": site,
                    "subject_key": f"{site}-{subject}",
                    "visit_id": 1,
                }
                records.append(
                    {**keys, "record_data": payload, "date_created": created_at}
                )
    queried_ids = [
        n
        for n, row in enumerate(records, start=1)
        if rng.random() < (0.7 if row["site_id"] == 5 else 0.1)
    ]
    site_tests = compute_site_tests(
        table(
            spark, "form_records", *records, {"study_key": "ONE-SITE", "site_id": 99}
        ),
        table(spark, "subject_visits", {"visit_date": START_TIME}),
        table(spark, "data_queries", *({"record_id": n} for n in queried_ids)),
    )
    sites = {site.site_id: site for site in flag_outlier_sites(site_tests).collect()}
    assert {
        site_id: site.main_signal.split()[0]
        for site_id, site in sites.items()
        if site.flagged
    } == injected_anomalies
    assert sites[2].spread_z < 0 < sites[1].level_z
    assert (sites[99].test_count, sites[99].p_value) == (0, None)


def test_outlier_site_does_not_cause_false_positives_in_small_study(spark):
    rng = random.Random(3)
    records = [
        {
            "site_id": site,
            "subject_key": f"{site}-{subject}",
            "visit_date": START_TIME,
            "record_data": {"pulse": pulse},
        }
        for site in range(1, 6)
        for subject in range(25)
        for pulse in [rng.gauss(130 if site == 1 else 70, 5)]
    ]
    sites = flag_outlier_sites(
        compute_site_tests_from_records(table(spark, "trial_records", *records))
    )
    assert collect_sorted_rows(sites.where("flagged"), "site_id") == [(1,)]
