"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), estimated on Spark and stored in sorted arrays.

    P(c | context) = discounted(context c) + backoff_weight(context) * P(c | context without its first character)

The highest order uses raw counts. Lower orders use continuation counts: the number of distinct preceding characters.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit, right

from studyframe.llm.text_arrays import (
    RaggedArray,
    code_points,
    concat_ranges,
    factorize,
    translate,
)
from studyframe.workspace import materialize

_SPACE = ord(" ")
_UNIFORM_PROBABILITY = 1 / (sys.maxunicode + 1)

ENTRY_COLUMNS = ("model", "gram", "is_context", "probability")


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def character_grams(texts: pa.Array, order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return the index of the n-gram ending at each character of each text, and the distinct n-gram matrix it indexes.

    Letters are lowercased, runs of other characters collapse to one space, and texts are left-padded with spaces.
    """
    padded = code_points(texts, " " * (order - 1), " ")
    normalized = translate(padded.values, _normalize_char)
    keep_mask = (normalized != _SPACE) | (np.roll(normalized, 1) != _SPACE)
    keep_mask[concat_ranges(padded.bounds[:-1], np.full(len(padded), order - 1))] = True
    characters = padded.holding(normalized).where(keep_mask)
    hashes = characters.gram_hashes(range(order))
    ngram_ids = factorize(hashes.values)
    offsets = np.zeros(ngram_ids.max(initial=-1) + 1, np.int64)
    offsets[ngram_ids] = np.flatnonzero(characters.opens_window(order))
    return (
        hashes.holding(ngram_ids),
        characters.values[offsets[:, None] + np.arange(order)],
    )


def decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Decode each row of an n-gram code point matrix to a string."""
    return pa.array(ngrams.view(f"<U{ngrams.shape[1]}").ravel(), pa.string())


def get_required_ngrams(texts: pa.Array, order: int, loaded_order: int) -> pa.Array:
    """Return the distinct n-grams longer than ``loaded_order`` needed to score ``texts``, and their contexts."""
    ngrams = decode_ngrams(character_grams(texts, order)[1])
    spans = [
        (start, stop)
        for start in range(order - loaded_order)
        for stop in (order - 1, order)
    ]
    return pa.chunked_array(
        [pc.unique(pc.utf8_slice_codeunits(ngrams, *span)) for span in spans]
    ).unique()


def _keys(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct row hashes of a matrix, and each row's index into them."""
    rows = RaggedArray(ngrams.ravel(), np.arange(len(ngrams) + 1) * ngrams.shape[1])
    return np.unique(rows.row_hashes(), return_inverse=True)


@dataclass(frozen=True)
class HashArray:
    """A lookup table from sorted 64-bit keys to numeric values. Missing keys fall back to ``rest``."""

    keys: np.ndarray
    values: np.ndarray
    rest: HashArray | None = None

    def extended(self, entries: pa.Table) -> HashArray:
        """Return a table that adds the ``probability`` of each ``gram``, without copying the existing values."""
        if not len(entries):
            return self
        keys, inverse = np.unique(
            code_points(entries["gram"].combine_chunks()).row_hashes(),
            return_inverse=True,
        )
        return HashArray(
            keys, np.bincount(inverse, entries["probability"].to_numpy()), self
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 if it is missing."""
        fallback = self.rest.get(keys) if self.rest else np.zeros(len(keys))
        if not len(self.keys):
            return fallback
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], fallback)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted probabilities for n-grams of every order (``discounted``), and their sum per context (``spent``)."""

    discounted: HashArray
    spent: HashArray


def with_entries(
    models: Mapping[str, CharacterModel], entries: pa.Table
) -> dict[str, CharacterModel]:
    """Return ``models``, each extended with its rows from ``entries``; see ``estimate_entries``."""

    def extend_model(name: str, model: CharacterModel) -> CharacterModel:
        model_entries = entries.filter(pc.equal(entries["model"], name))
        return CharacterModel(
            discounted=model.discounted.extended(
                model_entries.filter(pc.invert(model_entries["is_context"]))
            ),
            spent=model.spent.extended(
                model_entries.filter(model_entries["is_context"])
            ),
        )

    return {name: extend_model(name, model) for name, model in models.items()}


def log_probabilities(models: list[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return the natural log of P(last character | preceding characters) for each model and n-gram."""
    probabilities = np.full((len(models), len(ngrams)), _UNIFORM_PROBABILITY)
    for start in reversed(range(ngrams.shape[1])):
        suffix_keys, suffix_indices = _keys(ngrams[:, start:])
        context_keys, context_indices = _keys(ngrams[:, start:-1])
        for row, model in zip(probabilities, models, strict=True):
            row *= (1 - model.spent.get(context_keys))[context_indices]
            row += model.discounted.get(suffix_keys)[suffix_indices]
    return np.log(probabilities)


def _with_lower_orders(counts_df: DataFrame, order: int) -> DataFrame:
    suffixes = explode(
        array(*(right("gram", lit(width)) for width in range(2, order + 1)))
    )
    suffixes_df = counts_df.select("model", suffixes.alias("gram")).distinct()
    continuations_df = suffixes_df.groupBy(
        "model", expr("substring(gram, 2) AS gram")
    ).count()
    return counts_df.unionByName(continuations_df).selectExpr(
        "*", "length(gram) AS width", "left(gram, length(gram) - 1) AS context"
    )


def estimate_entries(counts_df: DataFrame, order: int) -> DataFrame:
    """Estimate all models from the ``count`` per ``model`` and ``gram``, where each gram has ``order`` characters.

    The result has one row per n-gram with its discounted ``probability``, and one row per context, flagged
    ``is_context``, with the sum over its n-grams. In both cases ``width`` is the n-gram length.
    """
    ngrams_df = materialize(
        _with_lower_orders(materialize(counts_df, "gram-counts"), order),
        "character-grams",
    )
    # Ney's discount estimate. Add one to both counts to keep it strictly between 0 and 1.
    n1, n2 = (count_if(col("count") == frequency) + 1 for frequency in (1, 2))
    discounts_df = ngrams_df.groupBy("model", "width").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_cols = ["model", "width", "context"]
    totals_df = ngrams_df.groupBy(context_cols).agg(
        F.sum("count").alias("total"), count("*").alias("kinds")
    )
    ngram_rows_df = ngrams_df.join(totals_df, context_cols).selectExpr(
        "model", "width", "gram", "FALSE AS is_context", "count", "1L AS kinds", "total"
    )
    context_rows_df = totals_df.selectExpr(
        "model", "width", "context", "TRUE", "total AS count", "kinds", "total"
    )
    entries_df = ngram_rows_df.union(context_rows_df).join(
        materialize(discounts_df, "discounts"), ["model", "width"]
    )
    entries_df = entries_df.withColumn(
        "probability", expr("(count - kinds * discount) / total")
    )
    return materialize(entries_df.select("width", *ENTRY_COLUMNS), "model-entries")


def load_lower_order_models(
    entries_df: DataFrame, order: int, max_ngrams: int
) -> tuple[dict[str, CharacterModel], int]:
    """Return all models up to the highest order at which their combined size fits ``max_ngrams``, and that order."""
    sizes = (
        entries_df.where("NOT is_context").groupBy("model", "width").count().collect()
    )
    max_order = sum(
        sum(size for _, width, size in sizes if width <= n) <= max_ngrams
        for n in range(1, order + 1)
    )
    empty = HashArray(np.zeros(0, np.uint64), np.zeros(0))
    models = dict.fromkeys(
        sorted({row.model for row in sizes}), CharacterModel(empty, empty)
    )
    return (
        with_entries(
            models,
            entries_df.where(col("width") <= max_order)
            .select(*ENTRY_COLUMNS)
            .toArrow(),
        ),
        max_order,
    )
