"""Quality rules: two fixed base rules, then an isolation forest over the rule statistics.

The forest detects anomalous documents without supervision. Labels are only used to calibrate the rejection
threshold. The texts are scanned once; all later steps work on a narrow table of counts.
"""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, floor, lit, when

from studyframe.llm.isolation_forest import IsolationForest
from studyframe.llm.tasks import apply_text_udf, broadcast_model
from studyframe.llm.text_arrays import (
    RaggedArray,
    lengths_to_bounds,
    code_points,
    factorize,
    split_words,
    count_values_per_row,
    translate,
    window_ids,
)
from studyframe.llm.training import uniform_sample
from studyframe.workspace import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_punctuation",
    "n_symbol_words",
    "n_letterless_words",
    "n_doubled_words",
)

# Isolation forest features. All are ratios, so they are independent of document length.
RATIOS = (
    "word_chars / n_words",
    "n_symbols / word_chars",
    "n_symbol_words / n_words",
    "n_punctuation / word_chars",
    "n_letters / word_chars",
    "n_letterless_words / n_words",
    "n_capitals / word_chars",
    "n_doubled_words / n_words",
    "n_dup_lines / n_lines",
)

_SCORE_STEPS = 1_000


def _count_repeated_words(words: RaggedArray) -> np.ndarray:
    doc_word_ids = words.holding(factorize(words.owners() << 32 | words.values))
    windows = window_ids(doc_word_ids, REPEAT_WINDOW).values
    starts = np.flatnonzero(words.opens_window(REPEAT_WINDOW))[
        np.bincount(windows)[windows] > 1
    ]
    is_repeated = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return words.holding(is_repeated).reduce()


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    raw_lines = pc.split_pattern(texts, "\n")
    encoded = raw_lines.flatten().dictionary_encode()
    lines = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_bounds(pc.list_value_length(raw_lines).to_numpy()),
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    lines = lines.where(has_word[lines.values])
    return {
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - count_values_per_row(lines)[0].lengths,
    }


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)
    chars = code_points(vocabulary)
    letters, capitals, symbols, punctuation = (
        chars.holding(translate(chars.values, predicate, bool)).reduce()
        for predicate in (
            str.isalpha,
            str.isupper,
            SYMBOLS.__contains__,
            lambda c: unicodedata.category(c)[0] in "PS",
        )
    )
    word_stats = {
        "word_chars": chars.lengths,
        "n_symbols": symbols,
        "n_letters": letters,
        "n_capitals": capitals,
        "n_punctuation": punctuation,
        "n_symbol_words": symbols > 0,
        "n_letterless_words": letters == 0,
    }
    is_doubled = (words.values == np.roll(words.values, -1)) & words.opens_window(2)
    return {
        "n_words": words.lengths,
        "n_repeat_words": _count_repeated_words(words),
        "n_doubled_words": words.holding(is_doubled).reduce(),
        **{
            name: words.holding(values[words.values]).reduce()
            for name, values in word_stats.items()
        },
        **_count_lines(texts),
    }


def rule_statistics(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the id, the ``STATISTICS`` and ``base_failed`` for every row. A null text is treated as empty.

    Words are delimited by ASCII whitespace, and characters are code points. Blank lines are ignored.
    ``n_dup_lines`` counts duplicates of an earlier line, ``n_repeat_words`` counts words in a 5-gram that occurs
    more than once in the text, and ``n_doubled_words`` counts words that are immediately repeated. A document
    fails the base rules if it has fewer than 10 words or more than 20 percent of them are in repeated 5-grams.
    """
    counts = apply_text_udf(
        _count, ", ".join(f"{name} BIGINT" for name in STATISTICS), text_col
    )
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    statistics = documents.select(col(id_col).alias("id"), counts.alias("counts"))
    return statistics.select(col("id").alias(id_col), "counts.*").withColumn(
        "base_failed", expr(failed_expr)
    )


@dataclass(frozen=True)
class ForestSettings:
    """Settings for isolation forest training and threshold calibration.

    The forest is fitted on a uniform sample of ``trees * rows_per_tree`` documents that pass the base rules.
    Small trees prevent clusters of similar low-quality documents from scoring as normal. The threshold may reject
    at most a ``max_good_loss`` fraction of the documents labelled good; if there are none, it is ``default_threshold``.
    """

    trees: int = 300
    rows_per_tree: int = 64
    max_good_loss: float = 0.01
    default_threshold: float = 0.65
    seed: int = 0


def _anomaly_score(passing: DataFrame, settings: ForestSettings) -> Column:
    rows = (
        uniform_sample(passing, settings.trees * settings.rows_per_tree, settings.seed)
        .selectExpr(*RATIOS)
        .collect()
    )
    sample = np.array(rows, float).reshape(-1, len(RATIOS))
    forest = broadcast_model(
        IsolationForest.grow(
            sample, settings.trees, settings.rows_per_tree, settings.seed
        )
    )

    def score(*ratios: pa.Array) -> pa.Array:
        return pa.array(
            forest.value.scores(
                np.column_stack([ratio.fill_null(0) for ratio in ratios])
            )
        )

    ratios = [when(~col("base_failed"), expr(ratio)) for ratio in RATIOS]
    return when(
        ~col("base_failed"), arrow_udf(score, "DOUBLE").asNondeterministic()(*ratios)
    )


def calibrate_threshold(labelled: DataFrame, settings: ForestSettings) -> float:
    """Return the ``anomaly_score`` threshold that misclassifies the fewest rows against the boolean ``good`` label.

    The search uses a score histogram of all rows and respects ``settings.max_good_loss``. Ties are broken by
    taking the middle threshold.
    """
    counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for bucket, good, count in (
        labelled.groupBy(floor(col("anomaly_score") * _SCORE_STEPS), "good")
        .count()
        .collect()
    ):
        counts[int(good), bucket] = count
    bad_rejected, good_rejected = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    if not good_rejected[0]:
        return settings.default_threshold
    gain = np.where(
        good_rejected <= settings.max_good_loss * good_rejected[0],
        bad_rejected - good_rejected,
        -1,
    )
    best_buckets = np.flatnonzero(gain == gain.max())
    return int(best_buckets[len(best_buckets) // 2]) / _SCORE_STEPS


def assess_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return the ``rule_statistics`` columns for every row, plus ``anomaly_score``, ``threshold`` and ``kept``.

    A document is kept if it passes the base rules and scores below the threshold; one that fails them has a
    null score. Label 1 marks a good document and 0 a bad one; other labels are ignored. Duplicate rows are
    preserved and identical texts get the same decision. Empty input returns no rows.
    """
    texts = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    statistics = materialize(rule_statistics(texts, id_col="id"), "rule-statistics")
    passing = statistics.where("NOT base_failed")
    score = _anomaly_score(passing, settings)
    int_labels = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("int").alias("label")
    )
    labelled = passing.join(
        int_labels.where("label IN (0, 1)").selectExpr("id", "label = 1 AS good"), "id"
    )
    threshold = calibrate_threshold(
        labelled.withColumn("anomaly_score", score), settings
    )
    return (
        statistics.withColumns({"anomaly_score": score, "threshold": lit(threshold)})
        .withColumn("kept", expr("coalesce(anomaly_score < threshold, FALSE)"))
        .withColumnRenamed("id", id_col)
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Filter ``documents`` to the ids that ``assess_quality`` keeps, preserving all columns."""
    kept_ids = (
        assess_quality(documents, labels, id_col=id_col, **options)
        .where("kept")
        .select(id_col)
    )
    return documents.join(
        kept_ids.hint("shuffle_hash"),
        documents[id_col].eqNullSafe(kept_ids[id_col]),
        "left_semi",
    )
