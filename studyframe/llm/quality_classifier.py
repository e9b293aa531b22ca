"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and the character n-grams of words are hashed to rows of an embedding table. A
document is represented by the mean of its embeddings, and a softmax layer turns that into class
probabilities. Case and punctuation are preserved because they help distinguish prose from low-quality text.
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
    code_points,
    split_words,
    count_values_per_row,
)
from studyframe.llm.training import TrainingSchedule, train_learners

SCHEDULE = TrainingSchedule(
    max_rows=24_000, rows_per_learner=3_000, passes=3, min_steps=3_000
)

_CLASSES = 2
_EMBEDDING_LR_MULTIPLIER = 2_000


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes text features to indices of an embedding table with ``buckets`` rows."""

    buckets: int = 2**17
    char_ngrams: tuple[int, ...] = (2, 4)

    def _rows(self, hashes: RaggedArray) -> RaggedArray:
        return hashes.holding(
            (hashes.values % np.uint64(self.buckets)).astype(np.int32)
        )

    def split(
        self, texts: pa.Array
    ) -> tuple[RaggedArray, list[RaggedArray], RaggedArray]:
        """Return the word ids per text, the feature buckets per distinct word, and the bigram buckets per text."""
        words, vocabulary = split_words(texts)
        chars = code_points(vocabulary, " ", " ")
        word_hashes = RaggedArray(chars.row_hashes(), np.arange(len(vocabulary) + 1))
        feature_hashes = [
            word_hashes,
            *(chars.gram_hashes(range(width)) for width in self.char_ngrams),
        ]
        bigrams = words.holding(word_hashes.values[words.values]).gram_hashes((0, 1))
        # Map all doubled words to one bigram feature, so that repetition is also detected for unseen words.
        starts = np.flatnonzero(words.opens_window(2))
        bigrams.values[words.values[starts] == words.values[starts + 1]] = 0
        return (
            words,
            [self._rows(hashes) for hashes in feature_hashes],
            self._rows(bigrams),
        )

    def average(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Average the per-bucket ``weights`` over each text's features. A text without words gets 0."""
        words, word_features, bigrams = self.split(texts)
        word_sums = sum(
            features.holding(weights[features.values]).reduce(dtype=float)
            for features in word_features
        )
        feature_counts = sum(features.lengths for features in word_features)
        sums = words.holding(word_sums[words.values]).reduce(dtype=float)
        sums += bigrams.holding(weights[bigrams.values]).reduce(dtype=float)
        return sums / np.maximum(
            words.holding(feature_counts[words.values]).reduce() + bigrams.lengths, 1
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A trained model. Its size depends on its hyperparameters, not on the training data."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probability(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null, empty and blank texts use only the bias."""
        # The model is linear up to the softmax, so tasks only need each bucket's contribution to the log-odds.
        weights = broadcast_model(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        )
        subwords = self.subwords
        intercept = float(self.bias[1] - self.bias[0])

        def score(texts: pa.Array) -> np.ndarray:
            return np.exp(
                -np.logaddexp(0, -(subwords.average(texts, weights.value) + intercept))
            )

        return apply_text_udf(score, "DOUBLE", text)


class _GradientDescent:
    """Stochastic gradient descent on cross-entropy loss, with one document per step and linear learning rate decay.

    Each embedding contributes little to the mean, so its gradient is small and it needs a much higher learning rate.
    """

    def __init__(
        self, subwords: SubwordFeaturizer, dimensions: int, rate: float, seed: int
    ):
        self.subwords, self.rate = subwords, rate
        self.embeddings = np.zeros((subwords.buckets, dimensions), np.float32)
        # All learners share the same initialization so that their parameters can be averaged.
        initial_weights = np.random.default_rng(seed).normal(
            size=(dimensions, _CLASSES)
        )
        self.output = (
            initial_weights / np.linalg.norm(initial_weights, axis=0)
        ).astype(np.float32)
        self.bias = np.zeros(_CLASSES, np.float32)

    def learn(self, texts: pa.Array, labels: np.ndarray, progress: float) -> None:
        words, word_features, bigrams = self.subwords.split(texts)
        buckets, counts = count_values_per_row(
            bigrams, *(words.spelled_out(features) for features in word_features)
        )
        counts = buckets.holding(counts.astype(np.float32))
        lr = self.rate * (1 - progress)
        for doc_idx, label in enumerate(labels):
            indices = buckets[doc_idx]
            weights = counts[doc_idx] / max(counts[doc_idx].sum(), 1)
            vectors = self.embeddings.take(indices, axis=0)
            hidden = weights @ vectors
            logits = hidden @ self.output + self.bias
            error = np.exp(logits - np.logaddexp.reduce(logits))
            error[label] -= 1
            self.embeddings[indices] = vectors - np.outer(
                _EMBEDDING_LR_MULTIPLIER * lr * weights, self.output @ error
            )
            self.output -= lr * np.outer(hidden, error)
            self.bias -= lr * error

    def parameters(self) -> dict[str, np.ndarray]:
        return {"embeddings": self.embeddings, "output": self.output, "bias": self.bias}


def train_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    subwords: SubwordFeaturizer = SubwordFeaturizer(),
    dimensions: int = 8,
    rate: float = 0.05,
    schedule: TrainingSchedule = SCHEDULE,
) -> QualityClassifier:
    """Train on at most ``schedule.max_rows`` full documents labelled 0 or 1.

    If there are no such documents, the model scores every text as 0.5.
    """

    def create_learner() -> _GradientDescent:
        return _GradientDescent(subwords, dimensions, rate, schedule.seed)

    columns = {"id_col": id_col, "text_col": text_col, "label_col": label_col}
    trained = train_learners(
        documents, labels, create_learner, schedule, **columns
    ) or [create_learner().parameters()]
    averaged_params = {
        name: sum(params[name] for params in trained) / len(trained)
        for name in trained[0]
    }
    return QualityClassifier(subwords, **averaged_params)


def score_quality(
    documents: DataFrame,
    model: QualityClassifier,
    *,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if ``score >= threshold``) to every row, without a shuffle.

    Duplicate rows are preserved, and existing columns with those two names are replaced.
    """
    scored = documents.withColumn("score", model.probability(text_col))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
