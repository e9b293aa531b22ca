"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are lowercased unigrams, bigrams and skip-grams. They are not normalized by text length and
weights are non-negative, so benign text cannot dilute an insult, and the absence of a word never makes
a text toxic. Each feature has its own learning rate, and the L1 penalty keeps the weights sparse, so the
model is cheap to broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from studyframe.llm.tasks import apply_text_udf, broadcast_model
from studyframe.llm.text_arrays import (
    RaggedArray,
    lengths_to_bounds,
    code_points,
    count_values_per_row,
    translate,
)
from studyframe.llm.training import TrainingSchedule, train_learners

SCHEDULE = TrainingSchedule(
    max_rows=60_000, rows_per_learner=10_000, passes=3, min_steps=12_000
)
THRESHOLD = 0.3


def _words(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Tokenize into lowercase alphanumeric words. Return each word's code points and each text's word offsets."""
    chars = code_points(texts, after=" ")
    normalized = translate(
        chars.values, lambda char: ord(char.lower()[0]) if char.isalnum() else 0
    )
    in_word = normalized > 0
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts, stops = boundaries[::2], boundaries[1::2]
    return RaggedArray(
        normalized[in_word], lengths_to_bounds(stops - starts)
    ), np.searchsorted(starts, chars.bounds)


@dataclass(frozen=True)
class WordNgramFeaturizer:
    """Convert text to hashed word and n-gram features.

    Unigrams and n-grams hash into separate ranges of ``buckets`` indices each, so the many n-grams cannot
    collide with the few informative words. ``phrases`` lists the word offsets of each n-gram type. Each
    occurrence, up to ``max_count``, contributes 1 for a unigram or ``phrase_value`` for an n-gram. Words
    longer than ``stem_length`` also emit a prefix of that length, so inflected forms share a weight.
    """

    buckets: int = 2**22
    phrases: tuple[tuple[int, ...], ...] = ((0, 1), (0, 2))
    phrase_value: float = 0.25
    stem_length: int = 5
    max_count: int = 3

    def features(self, texts: pa.Array) -> list[RaggedArray]:
        """Return each text's feature indices, including duplicates, as one array per feature type."""
        word_chars, bounds = _words(texts)
        words = RaggedArray(word_chars.row_hashes(), bounds)
        stems = words.holding(word_chars.heads(self.stem_length).row_hashes()).where(
            word_chars.lengths > self.stem_length
        )
        num_buckets = np.uint64(self.buckets)
        unigrams = [
            hashes.holding(hashes.values % num_buckets) for hashes in (words, stems)
        ]
        return unigrams + [
            hashes.holding(num_buckets + hashes.values % num_buckets)
            for hashes in map(words.gram_hashes, self.phrases)
        ]

    def values(self, indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute feature values from feature indices and their occurrence counts."""
        base_values = np.where(
            indices < self.buckets, np.float32(1), np.float32(self.phrase_value)
        )
        return base_values * np.minimum(counts, self.max_count).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model with at most ``2 * grams.buckets`` nonzero weights and their sorted feature indices."""

    grams: WordNgramFeaturizer
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of label 1 for a batch of texts."""
        has_weight = np.zeros(2 * self.grams.buckets, bool)
        has_weight[self.coordinates] = True
        indices, counts = count_values_per_row(
            *(
                features.where(has_weight[features.values])
                for features in self.grams.features(texts)
            )
        )
        terms = self.weights[
            np.searchsorted(self.coordinates, indices.values)
        ] * self.grams.values(indices.values, counts)
        return indices.holding(terms).reduce(dtype=float) + self.bias

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Texts that are null or have no words use only the bias."""
        model = broadcast_model(self)
        return apply_text_udf(
            lambda texts: np.exp(-np.logaddexp(0, -model.value.log_odds(texts))),
            "DOUBLE",
            text,
        )


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters: L1 and L2 penalties and the per-feature learning rate ``alpha / (beta + sqrt(sum(grad**2)))``.

    Learners prune weights below ``min_weight``. These are mostly noise and would accumulate over a very
    long text.
    """

    alpha: float = 4.0
    beta: float = 4.0
    l1: float = 8.0
    l2: float = 0.1
    min_weight: float = 0.5


class _FtrlLearner:
    """FTRL learner with per-feature accumulators z (``pull``) and n (``squares``). The last index is the bias."""

    def __init__(self, grams: WordNgramFeaturizer, settings: FtrlSettings):
        self.grams, self.settings = grams, settings
        self.bias = 2 * grams.buckets
        self.pull = np.zeros(self.bias + 1, np.float32)
        self.squares = np.zeros(self.bias + 1, np.float32)

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute weights from the accumulators. The last is the bias, which has no L1 penalty and may be negative."""
        ftrl = self.settings
        numerator = np.maximum(-z - ftrl.l1, 0)
        numerator[-1] = -z[-1]
        return numerator / ((ftrl.beta + sqrt_n) / ftrl.alpha + ftrl.l2)

    def learn(self, texts: pa.Array, labels: np.ndarray, progress: float) -> None:
        bias = RaggedArray(np.full(len(texts), self.bias), np.arange(len(texts) + 1))
        indices, counts = count_values_per_row(*self.grams.features(texts), bias)
        feature_values = indices.holding(self.grams.values(indices.values, counts))
        feature_values.values[indices.bounds[1:] - 1] = 1
        for row, label in enumerate(labels.tolist()):
            active = indices[row].astype(np.intp)
            x = feature_values[row]
            z, n = self.pull[active], self.squares[active]
            sqrt_n = np.sqrt(n)
            weights = self._weights(z, sqrt_n)
            gradient = (np.exp(-np.logaddexp(0, -(weights @ x))) - label) * x
            n += gradient * gradient
            self.pull[active] = (
                z + gradient - (np.sqrt(n) - sqrt_n) / self.settings.alpha * weights
            )
            self.squares[active] = n

    def parameters(self) -> dict[str, np.ndarray]:
        active = np.append(
            np.flatnonzero(self.pull[:-1] < -self.settings.l1), self.bias
        )
        weights = self._weights(self.pull[active], np.sqrt(self.squares[active]))
        keep_mask = (weights >= self.settings.min_weight) | (active == self.bias)
        return {"coordinates": active[keep_mask], "weights": weights[keep_mask]}


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    grams: WordNgramFeaturizer = WordNgramFeaturizer(),
    ftrl: FtrlSettings = FtrlSettings(),
    schedule: TrainingSchedule = SCHEDULE,
) -> ToxicityModel:
    """Train on the full text of at most ``schedule.max_rows`` documents labelled 0 or 1.

    If there are no such documents, the returned model scores every text as 0.
    """
    column_args = {"id_col": id_col, "text_col": text_col, "label_col": label_col}
    learner_params = train_learners(
        documents, labels, lambda: _FtrlLearner(grams, ftrl), schedule, **column_args
    )
    if not learner_params:
        return ToxicityModel(grams, np.empty(0, np.int64), np.empty(0), -np.inf)
    indices, inverse = np.unique(
        np.concatenate([params["coordinates"] for params in learner_params]),
        return_inverse=True,
    )
    weights = np.bincount(
        inverse, np.concatenate([params["weights"] for params in learner_params])
    ) / len(learner_params)
    is_bias = indices == 2 * grams.buckets
    return ToxicityModel(
        grams, indices[~is_bias], weights[~is_bias], float(weights[is_bias].sum())
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) columns without a shuffle.

    Duplicate rows are preserved, and existing columns with those names are replaced.
    """
    scored_df = documents.withColumn("score", model.probability(text_col))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    *,
    text_col: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter to rows that score below ``threshold``. Preserves all columns and needs no shuffle."""
    return documents.where(model.probability(text_col) < threshold)
