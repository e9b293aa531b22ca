"""Tests for Kneser-Ney models against the textbook recursion, and for language identification on unseen texts."""

from __future__ import annotations

import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from studyframe.llm import queries
from studyframe.llm.kneser_ney import log_probabilities
from studyframe.llm.language_id import identify_language, train_language_identifier
from tests.llm.support import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_corpus,
    sort_rows,
    odd_corpus,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

SCHEMA = "text STRING, lang STRING"
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "schö tzü pfä rkt ein ung".split(),
    "cc": "ко ли ма ну ры".split(),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(seed, 30, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for seed in range(300)
    ]
    return train_language_identifier(
        create_df(spark, SCHEMA, *rows), rejection_rate=0.05
    )


def predict_probabilities(identifier, ngrams: list[str]) -> np.ndarray:
    code_points = np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)
    return np.exp(log_probabilities([identifier.models["aa"]], code_points)[0])


def test_probabilities_match_interpolated_kneser_ney_recursion(spark):
    padded = "  abab abba cab "
    counts = {3: Counter(padded[i : i + 3] for i in range(len(padded) - 2))}
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def get_reference_probability(ngram: str) -> float:
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count
            for candidate, count in order_counts.items()
            if candidate[:-1] == ngram[:-1]
        ]
        if not context_counts:
            return get_reference_probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * get_reference_probability(ngram[1:])
        ) / sum(context_counts)

    trained_identifier = train_language_identifier(
        create_df(spark, SCHEMA, ("ABab, abba 12 cab", "aa")), order=3
    )
    ngrams = ["  a", "aba", "abb", "ab ", "cbb", "zza", "abz"]
    assert predict_probabilities(trained_identifier, ngrams) == pytest.approx(
        [get_reference_probability(ngram) for ngram in ngrams]
    )


def test_broadcast_model_respects_max_ngrams_and_stays_normalized(spark):
    trained_identifier = train_language_identifier(
        create_df(spark, SCHEMA, (generate_text(0, 3000), "aa")), max_ngrams=400
    )
    assert 0 < len(trained_identifier.models["aa"].discounted.keys) <= 400
    *known_probs, unknown_prob = predict_probabilities(
        trained_identifier, [f" ba{char}" for char in " abcdefghijklmnopqrstuvwxyz研"]
    )
    assert sum(known_probs) + unknown_prob * (
        sys.maxunicode + 1 - len(known_probs)
    ) == pytest.approx(1)


@pytest.fixture(scope="module")
def skewed(spark):
    # Two synthetic languages: a majority class, and a minority class with no frequent n-grams.
    return create_df(
        spark,
        SCHEMA,
        *((generate_text(seed, 60), "aa") for seed in range(300)),
        ("коли мануры", "cc"),
    )


@pytest.mark.parametrize("max_ngrams", [0, 60, 400])
def test_broadcast_limit_does_not_change_predictions(spark, skewed, max_ngrams):
    texts = make_corpus(
        spark, ["мануры коли", *(generate_text(seed, 60) for seed in range(1000, 1040))]
    )
    documents = (
        odd_corpus(spark)
        .select("doc_id", "text")
        .union(texts.selectExpr("doc_id + 100", "text"))
    )
    full_identifier = train_language_identifier(skewed, rejection_rate=0.1)
    bounded_identifier = train_language_identifier(
        skewed, rejection_rate=0.1, max_ngrams=max_ngrams
    )
    predictions = identify_language(documents, bounded_identifier).collect()
    assert [row.lang_pred for row in predictions if row.doc_id == 100] == ["cc"]
    assert sort_rows(predictions) == sort_rows(
        identify_language(documents, full_identifier).collect()
    )
    assert bounded_identifier.thresholds == full_identifier.thresholds != {}
    assert (
        sum(len(model.discounted.keys) for model in bounded_identifier.models.values())
        <= max_ngrams
    )
    assert identify_language(make_corpus(spark, []), bounded_identifier).collect() == []
    with pytest.raises(ValueError, match="lies in a table"):
        bounded_identifier.decision("text")


def test_identifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    unknown_syllables = "qwy xoj whe yth".split()
    texts = [
        generate_text(seed, 30, syllables)
        for syllables in (*LANGUAGES.values(), unknown_syllables)
        for seed in range(1000, 1100)
    ]
    predictions = sorted(
        identify_language(make_corpus(spark, texts), identifier).collect()
    )
    assert [row.lang_pred for row in predictions[:300]] == sorted(list(LANGUAGES) * 100)
    assert 0 < np.mean([row.rejected for row in predictions[:300]]) < 0.15
    assert all(row.rejected for row in predictions[300:])


def test_prediction_uses_full_text(spark, identifier):
    text = generate_text(1, 20_000, LANGUAGES["bb"]) + generate_text(2, 200_000)
    assert (
        identify_language(make_corpus(spark, [text]), identifier).first().lang_pred
        == "aa"
    )


def test_handles_edge_case_rows(spark, identifier):
    documents = odd_corpus(spark)
    partly_labelled_df = documents.withColumn(
        "lang", expr("IF(doc_id < 9, 'aa', NULL)")
    )
    for trained_identifier in (
        identifier,
        train_language_identifier(partly_labelled_df),
    ):
        predictions = identify_language(documents, trained_identifier).collect()
        assert sort_rows(
            (row.doc_id, row.lang_pred == "und") for row in predictions
        ) == sort_rows(
            (doc_id, doc_id in (0, 1, 2, 3, 5)) for doc_id, _ in EDGE_CASE_ROWS
        )
        assert all(
            0 <= row.score <= 1 and row.lang_pred in ("und", *trained_identifier.models)
            for row in predictions
        )


def test_handles_ties_and_empty_input(spark):
    tied_identifier = train_language_identifier(
        create_df(spark, SCHEMA, ("same words", "zz"), ("same words", "aa"))
    )
    assert collect_sorted_rows(
        identify_language(make_corpus(spark, ["same"]), tied_identifier),
        "lang_pred",
        "score",
    ) == [("aa", 0.5)]
    empty_identifier = train_language_identifier(create_df(spark, SCHEMA))
    assert collect_sorted_rows(
        identify_language(make_corpus(spark, ["words"]), empty_identifier)
    ) == [(0, "und", 0.0, None, True)]
    assert identify_language(make_corpus(spark, []), tied_identifier).collect() == []


def test_held_out_accuracy(spark, data_dir):
    documents = queries.read_table(spark, data_dir, "documents").where(
        "lang IS NOT NULL AND text IS NOT NULL"
    )
    held_out = (
        queries.document_languages(spark, data_dir)
        .where("held_out")
        .join(documents, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
