"""Tests for quality rule statistics against brute force, and for the calibrated isolation forest."""

from __future__ import annotations

import numpy as np
import pytest

from studyframe.llm import queries
from studyframe.llm.isolation_forest import IsolationForest
from studyframe.llm.quality_rules import (
    ForestSettings,
    calibrate_threshold,
    drop_low_quality,
    assess_quality,
    rule_statistics,
)
from studyframe.llm.statements import RULE_STATISTICS
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    make_corpus,
    sort_rows,
    make_labels,
    odd_corpus,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows, collect_sorted_values

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_distinct_words(count: int) -> str:
    return " ".join(f"w{i:02}" for i in range(count))


def test_rule_statistics_match_hand_computed_values(spark):
    texts = [
        "a#\n\n \na#\na# \n\na#\r",
        "x x x x x x",
        "é\xa0🙂 <b>",
        make_distinct_words(10),
        f"a b c d e {make_distinct_words(40)} a b c d e",
        f"a b c d e {make_distinct_words(39)} a b c d e",
    ]
    assert collect_sorted_rows(
        rule_statistics(make_corpus(spark, texts)), *BASE_COLUMNS
    ) == [
        (0, 4, 8, 4, 1, 0, True),
        (1, 6, 6, 0, 0, 6, True),
        (2, 2, 6, 2, 0, 0, True),
        (3, 10, 30, 0, 0, 0, False),
        (4, 50, 130, 0, 0, 10, False),
        (5, 49, 127, 0, 0, 10, True),
    ]


def test_rule_statistics_match_sql_for_edge_case_texts(spark):
    documents = make_corpus(
        spark,
        [*EDGE_CASE_TEXTS[:-1], "a b c", "d e a b c", "d e", generate_text(1) * 3],
    )
    assert sort_rows(
        rule_statistics(documents).select(*BASE_COLUMNS).collect()
    ) == run_duckdb_query(RULE_STATISTICS, documents)


def test_quality_decisions_query_matches_sql_and_labels(spark, data_dir):
    decisions = queries.quality_decisions(spark, data_dir)
    documents, labels = (
        queries.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    assert sort_rows(decisions.select(*BASE_COLUMNS).collect()) == run_duckdb_query(
        RULE_STATISTICS, documents
    )
    assert decisions.where("base_failed AND kept").isEmpty()
    labelled_rows = (
        decisions.join(labels, "doc_id")
        .where("NOT base_failed AND quality IS NOT NULL")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in labelled_rows]) > 0.99


def test_isolation_forest_detects_outlier_and_gives_neutral_scores_for_degenerate_samples():
    features = np.vstack([np.random.default_rng(0).normal(size=(200, 3)), [[9, 9, 9]]])
    scores = IsolationForest.grow(features, 100, 64, seed=0).scores(features)
    assert scores.argmax() == 200 and np.median(scores) < 0.5 < 0.7 < scores[200]
    for sample in (features[:0], features[:1], np.ones((9, 3))):
        assert IsolationForest.grow(sample, 5, 64, seed=0).scores(
            features
        ) == pytest.approx(0.5)


def test_calibrated_threshold_separates_classes_and_limits_false_rejections(spark):
    def calibrate(*rows, **settings):
        scores_df = create_df(spark, "anomaly_score DOUBLE, good BOOLEAN", *rows)
        return calibrate_threshold(scores_df, ForestSettings(**settings))

    assert calibrate((0.4, True), (0.8, False)) == pytest.approx(0.6, abs=0.002)
    overlapping = [(0.4, True), (0.7, True), *[(0.6, False)] * 5]
    assert (
        calibrate(*overlapping) > 0.7
        and calibrate(*overlapping, max_good_loss=0.5) < 0.6
    )
    assert calibrate() == calibrate((0.1, False)) == ForestSettings().default_threshold


def test_drops_unlabelled_low_quality_documents_that_pass_base_rules(spark):
    texts = [
        (
            " | ".join(generate_text(seed).split())
            if seed % 20 == 0
            else generate_text(seed)
        )
        for seed in range(300)
    ]
    labels = make_labels(spark, "quality", [int(seed % 20 > 0) for seed in range(100)])
    retained_ids = set(
        collect_sorted_values(
            drop_low_quality(make_corpus(spark, texts), labels), "doc_id"
        )
    )
    assert not retained_ids & set(range(0, 300, 20)) and len(retained_ids) >= 283


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = odd_corpus(spark)
    labels = make_labels(spark, "quality", [None, 7, 0])
    decisions = assess_quality(documents, labels).select(
        "doc_id", "kept", "anomaly_score"
    )
    assert sort_rows(decisions.collect()) == sort_rows(
        (n, n == 9, 0.5 if n == 9 else None) for n, _ in EDGE_CASE_ROWS
    )
    assert (
        drop_low_quality(documents, labels).collect()
        == documents.where("doc_id = 9").collect()
    )
    assert (
        assess_quality(
            make_corpus(spark, []), make_labels(spark, "quality", [])
        ).collect()
        == []
    )
