"""Suggest dictionary codes for reported terms, based on past manual coding of similar terms.

The model is a table of rules mapping each feature (``cue``) to its most frequent code and a
reliability score. Features are the full term, unordered bigrams of word stems, and character n-grams,
which tolerate typos. Predictions are a weighted vote of the matching rules. A dictionary can have a
hundred thousand codes, so the model is a distributed table rather than a dense matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studyframe.operators.coding import normalize_term
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    with_column_once,
    lookup_join,
)
from studyframe.sinks.files import write_parquet

# Key on a hash of the term to avoid repeating a long term on each of its many feature rows.
_TERM_KEY = ["dictionary_name", "term_digest"]
_FEATURE_KEY = ["scope", "kind", "cue"]
_STEM_LENGTH = 4
_CHAR_NGRAM_LENGTH = 6

# A rule's vote is the weight of its kind times a power of its reliability, so that one reliable rule
# outweighs many weak ones. The last two kinds match every term and serve only as fallbacks.
_KIND_WEIGHTS = {
    "term": 4.0,
    "stems": 4.0,
    "letters": 1.0,
    "dictionary": 1e-6,
    "anything": 1e-30,
}
_RELIABILITY_POWER = 4


def _extract_features(terms: DataFrame) -> DataFrame:
    """Return one row per distinct feature of each term. The feature count is linear in the term's length."""
    words = r"array_remove(split(term, r'[^\p{L}\p{N}]+'), '')"
    stems = f"transform(filter({words}, word -> length(word) > 2), word -> left(word, {_STEM_LENGTH}))"
    stem_bigrams = "transform(stems, (stem, at) -> array_join(sort_array(array(stem, get(stems, at + 1))), ' '))"
    char_ngrams = f"regexp_extract_all(concat(' ', term, ' '), '(?s)(?=(.{{{_CHAR_NGRAM_LENGTH}}}))', 1)"
    features_by_kind = (
        f"map('term', array(term), 'stems', {stem_bigrams}, 'letters', {char_ngrams},"
        " 'dictionary', array(''), 'anything', array(''))"
    )
    return (
        with_column_once(terms, "stems", stems)
        .selectExpr(*terms.columns, f"explode({features_by_kind}) AS (kind, cues)")
        .selectExpr(
            *terms.columns,
            "IF(kind = 'anything', '', dictionary_name) AS scope",
            "kind",
            "explode(array_distinct(cues)) AS cue",
        )
    )


def _with_term(reports: DataFrame) -> DataFrame:
    return with_columns(
        with_columns(reports, term=normalize_term("coalesce(value, '')")),
        term_digest="unhex(sha2(term, 256))",
    )


@dataclass(frozen=True)
class CodeModel:
    """Code suggestion model backed by a Parquet table of learned ``rules``."""

    rules: DataFrame

    @classmethod
    def train(cls, codings: DataFrame, path: str) -> CodeModel:
        """Train on rows of ``dictionary_name``, ``value`` and ``code``, and save the model at ``path``."""
        examples = aggregate(
            _with_term(codings), ["dictionary_name", "term", "code"], uses="count(*)"
        )
        code_counts = aggregate(
            _extract_features(examples), [*_FEATURE_KEY, "code"], uses="sum(uses)"
        )
        rules = aggregate(
            code_counts,
            _FEATURE_KEY,
            code="min_by(code, struct(-uses, code))",
            reliability="max(uses) / (sum(uses) + 1)",
        )
        return cls(write_parquet(rules, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CodeModel:
        """Load the model saved at ``path``."""
        return cls(spark.read.parquet(path))

    def suggest(self, reports: DataFrame) -> DataFrame:
        """Add ``suggested_code`` and a ``confidence`` from 0 to 1. Each distinct term is scored once."""
        terms = _with_term(reports)
        matches = lookup_join(
            _extract_features(terms.select(*_TERM_KEY, "term").distinct()),
            self.rules,
            _FEATURE_KEY,
            "inner",
        )
        weight_cases = " ".join(
            f"WHEN '{kind}' THEN {weight}D" for kind, weight in _KIND_WEIGHTS.items()
        )
        votes = aggregate(
            matches,
            [*_TERM_KEY, "code"],
            votes=f"float(sum(CASE kind {weight_cases} END * pow(reliability, {_RELIABILITY_POWER})))",
            surest="max(reliability)",
        )
        predictions = aggregate(
            votes,
            _TERM_KEY,
            winner="min(struct(-votes, code, surest))",
            share="try_divide(max(votes), sum(votes))",
        ).selectExpr(
            *_TERM_KEY,
            "winner.code AS suggested_code",
            "winner.surest * share AS confidence",
        )
        return (
            lookup_join(terms, predictions, _TERM_KEY)
            .fillna(0.0, "confidence")
            .drop("term", "term_digest")
        )
