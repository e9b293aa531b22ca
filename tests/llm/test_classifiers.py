"""Tests for the quality classifier and the toxicity model on held-out data and edge cases."""

from __future__ import annotations

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from studyframe.llm import queries
from studyframe.llm.quality_classifier import (
    SubwordFeaturizer,
    score_quality,
    train_quality_classifier,
)
from studyframe.llm.toxicity import (
    SCHEDULE,
    FtrlSettings,
    WordNgramFeaturizer,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from studyframe.llm.training import TrainingSchedule, train_learners, uniform_sample
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    make_labels,
    odd_corpus,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows, collect_sorted_values

MODELS = {
    "quality": (train_quality_classifier, score_quality),
    "toxic": (train_toxicity_model, score_toxicity),
}
FAST_SCHEDULE = TrainingSchedule(
    max_rows=1000, rows_per_learner=150, passes=8, min_steps=0
)


def make_low_quality_text(seed: int) -> str:
    words = generate_text(seed).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:6] * 9)),
    ][seed % 3]


def make_toxic_text(seed: int) -> str:
    # The insults are made up for the test.
    return f"{generate_text(seed, 30)} You {['snarfwit', 'GROMBLER', 'vexnog'][seed % 3]}! {generate_text(-seed, 30)}"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    texts = [
        make_toxic_text(seed) if seed % 4 == 0 else f"You {generate_text(seed)}"
        for seed in range(300)
    ]
    labels = make_labels(spark, "toxic", [int(seed % 4 == 0) for seed in range(300)])
    return train_toxicity_model(
        make_corpus(spark, texts), labels, schedule=FAST_SCHEDULE
    )


def test_averaged_learners_classify_quality_of_held_out_texts(spark):
    documents = make_corpus(
        spark,
        [
            make_low_quality_text(seed) if seed % 4 == 0 else generate_text(seed)
            for seed in range(400)
        ],
    )
    labels = [int(seed % 4 > 0) for seed in range(400)]
    model = train_quality_classifier(
        documents, make_labels(spark, "quality", labels[:300]), schedule=FAST_SCHEDULE
    )
    predictions = score_quality(documents.where("doc_id >= 300"), model)
    assert (
        collect_sorted_rows(predictions, "doc_id", "predicted")
        == list(enumerate(labels))[300:]
    )


def test_scoring_by_distinct_words_matches_naive_average():
    featurizer = SubwordFeaturizer(buckets=997)
    texts = pa.array([generate_text(1), "", "a a a", make_low_quality_text(2)])
    weights = np.random.default_rng(0).normal(size=997)
    words, word_features, bigrams = featurizer.split(texts)
    doc_features = [
        np.concatenate(
            [
                bigrams[n],
                *(features[word] for word in words[n] for features in word_features),
            ]
        )
        for n in range(4)
    ]
    assert featurizer.average(texts, weights) == pytest.approx(
        [weights[indices].sum() / max(len(indices), 1) for indices in doc_features]
    )


def test_detects_insult_at_end_of_long_text(spark, toxicity_model):
    documents = make_corpus(
        spark,
        [
            LONG_TEXT,
            f"{LONG_TEXT} “Snarfwits”",
            make_toxic_text(1000),
            generate_text(1000),
        ],
    )
    assert collect_sorted_values(
        score_toxicity(documents, toxicity_model).where("predicted = 1"), "doc_id"
    ) == [1, 2]
    assert 0 < len(toxicity_model.weights) < 100


def test_drop_toxic_preserves_schema_and_non_toxic_rows(spark, toxicity_model):
    documents = odd_corpus(spark)
    filtered_df = drop_toxic(documents, toxicity_model)
    assert filtered_df.schema == documents.schema and sort_rows(
        filtered_df.collect()
    ) == sort_rows(documents.collect())


def test_skip_grams_capture_patterns_missed_by_unigrams_and_bigrams(spark):
    def make_text(seed: int) -> str:
        first, second = ("go", "away") if seed % 2 else ("away", "go")
        return f"{first} w{seed} {second}"

    documents = make_corpus(spark, [make_text(seed) for seed in range(220)])
    labels = [seed % 2 for seed in range(220)]
    model = train_toxicity_model(
        documents, make_labels(spark, "toxic", labels[:150]), schedule=FAST_SCHEDULE
    )
    assert collect_sorted_rows(
        score_toxicity(documents, model), "doc_id", "predicted"
    ) == list(enumerate(labels))


def test_two_ftrl_steps_match_manual_calculation(spark):
    schedule = replace(SCHEDULE, passes=2, min_steps=0)
    ftrl = FtrlSettings(alpha=1, beta=1, l1=0.2, l2=0.5, min_weight=0)
    model = train_toxicity_model(
        make_corpus(spark, ["bad"]),
        make_labels(spark, "toxic", [1]),
        ftrl=ftrl,
        schedule=schedule,
    )
    l1_penalties = np.array([0.2, 0])
    step1_weights = (0.5 - l1_penalties) / (1 + 0.5 + 0.5)
    gradient = 1 / (1 + np.exp(-step1_weights.sum())) - 1
    gradient_norm = np.hypot(0.5, gradient)
    step2_weights = (
        0.5 - gradient + (gradient_norm - 0.5) * step1_weights - l1_penalties
    ) / (1 + gradient_norm + 0.5)
    assert [*model.weights, model.bias] == pytest.approx(step2_weights, rel=1e-5)
    assert model.coordinates[0] < WordNgramFeaturizer().buckets


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    class RecordingLearner:
        def __init__(self):
            self.seen = []

        def learn(self, texts, labels, progress):
            self.seen += texts.to_pylist()

        def parameters(self):
            return {"seen": self.seen}

    documents = make_corpus(spark, [str(doc_id) for doc_id in range(100)])
    labels = create_df(
        spark,
        "doc_id BIGINT, y INT",
        *((n, n % 4 if n % 7 else None) for n in [*range(300), 1, 1]),
    )
    schedule = TrainingSchedule(30, 15, 1, 0)
    columns = {"id_col": "doc_id", "text_col": "text", "label_col": "y"}
    baseline, repartitioned = (
        train_learners(
            documents.repartition(n), labels, RecordingLearner, schedule, **columns
        )
        for n in (1, 5)
    )
    sampled_ids = [int(text) for learner in baseline for text in learner["seen"]]
    assert (
        baseline == repartitioned
        and len(baseline) == 2
        and len(sampled_ids) == len(set(sampled_ids)) == 30
    )
    assert all(doc_id % 4 < 2 and doc_id % 7 for doc_id in sampled_ids)


def test_small_sample_is_prefix_of_full_sample(spark):
    df = spark.range(5000)
    assert (
        uniform_sample(df, 40, seed=3).collect()
        == uniform_sample(df, 5000, seed=3).collect()[:40]
    )


@pytest.mark.parametrize("label", MODELS)
def test_training_and_scoring_handle_edge_case_rows(spark, label):
    train, score = MODELS[label]
    documents = odd_corpus(spark)
    labels = make_labels(spark, label, [0, 1, None, 5, 0, 1, 0, 1, 0, 1])
    model = train(documents, labels, schedule=replace(FAST_SCHEDULE, passes=2))
    scored_rows = (
        score(documents, model).select("doc_id", "text", "score", "predicted").collect()
    )
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for equivalent_ids in ({0, 1, 2}, {7, 8}):
        assert (
            len({row.score for row in scored_rows if row.doc_id in equivalent_ids}) == 1
        )


@pytest.mark.parametrize(("label", "expected"), [("quality", 0.5), ("toxic", 0.0)])
def test_training_and_scoring_handle_empty_input(spark, label, expected):
    train, score = MODELS[label]
    model = train(make_corpus(spark, []), make_labels(spark, label, [1]))
    assert (
        collect_sorted_values(score(make_corpus(spark, ["text", None]), model), "score")
        == [expected] * 2
    )
    assert score(make_corpus(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least"),
    [
        (queries.quality_scores, "quality", 0, 5, 0.99),
        (queries.toxicity_scores, "toxic", 2, 4, 0.97),
    ],
)
def test_held_out_accuracy(spark, large_data, query, label, fold, folds, least):
    scored_rows = (
        query(spark, large_data)
        .join(queries.read_table(spark, large_data, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row[label] for row in scored_rows if row.held_out])
        >= least
    )
