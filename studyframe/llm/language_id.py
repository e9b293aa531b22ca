"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Text in a language absent from the training data still has a best-scoring model, so a prediction is marked as
rejected when its cross-entropy exceeds that of nearly all held-out texts in the predicted language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    percentile_approx,
    pmod,
    substr,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyframe.llm.kneser_ney import (
    ENTRY_COLUMNS,
    CharacterModel,
    character_grams,
    estimate_entries,
    log_probabilities,
    load_lower_order_models,
    get_required_ngrams,
    decode_ngrams,
    with_entries,
)
from studyframe.llm.tasks import (
    apply_text_udf,
    broadcast_model,
    text_slices,
    whole_text,
)
from studyframe.workspace import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, length_class INT, rejected BOOLEAN"

# Model name prefixes: final models train on all documents; trial models exclude the calibration fold.
_FINAL, _TRIAL = "final:", "trial:"

# Cross-entropy varies more for short texts, so each length class has its own threshold.
_LENGTH_CLASS_STARTS = (64, 512)


@dataclass(frozen=True)
class LanguageIdentifier:
    """One model per language, with the maximum accepted cross-entropy per language and length class.

    Length class None covers all lengths. A language without a threshold is never rejected. If the models are
    too large to broadcast, ``models`` holds orders up to ``held_order`` and ``higher_orders`` holds the rest.
    """

    order: int
    models: Mapping[str, CharacterModel]
    thresholds: Mapping[tuple[str, int | None], float] = field(default_factory=dict)
    higher_orders: DataFrame | None = None
    held_order: int = 0

    @classmethod
    def of_entries(
        cls, entries_df: DataFrame, order: int, max_ngrams: int
    ) -> LanguageIdentifier:
        """Build an identifier with no thresholds and at most ``max_ngrams`` n-grams in memory."""
        models, held_order = load_lower_order_models(entries_df, order, max_ngrams)
        higher_df = (
            entries_df.where(col("width") > held_order).select(*ENTRY_COLUMNS)
            if held_order < order
            else None
        )
        return cls(order, models, higher_orders=higher_df, held_order=held_order)

    def _require_whole_models(self) -> None:
        if self.higher_orders is not None:
            raise ValueError(
                "part of the models lies in a table; use identify_language"
            )

    def _limit(self, language: str, length_class: int) -> float:
        return self.thresholds.get(
            (language, length_class), self.thresholds.get((language, None), np.inf)
        )

    def decide(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        """Predict languages for a batch of texts, returning the fields of the ``decision`` struct."""
        self._require_whole_models()
        languages = list(self.models) or [UNDETERMINED]
        ngram_ids, unique_ngrams = character_grams(texts, self.order)
        log_likelihoods = np.zeros((len(languages), len(texts)))
        for i, log_probs in enumerate(
            log_probabilities(list(self.models.values()), unique_ngrams)
        ):
            log_likelihoods[i] = ngram_ids.holding(log_probs[ngram_ids.values]).reduce(
                dtype=float
            )
        best_indices = log_likelihoods.argmax(axis=0)
        max_log_likelihood = log_likelihoods.max(axis=0)
        cross_entropy = (
            -max_log_likelihood / np.log(2) / np.maximum(ngram_ids.lengths, 1)
        )
        length_classes = np.searchsorted(
            _LENGTH_CLASS_STARTS, ngram_ids.lengths, side="right"
        )
        limits = np.array(
            [
                [self._limit(name, n) for n in range(len(_LENGTH_CLASS_STARTS) + 1)]
                for name in languages
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_unknown = ~has_letter | (not self.models)
        return {
            "lang_pred": pa.array([*languages, UNDETERMINED]).take(
                np.where(is_unknown, len(languages), best_indices)
            ),
            "score": np.where(
                is_unknown,
                0,
                1 / np.exp(log_likelihoods - max_log_likelihood).sum(axis=0),
            ),
            "cross_entropy": pa.array(cross_entropy, mask=is_unknown),
            "length_class": length_classes,
            "rejected": is_unknown
            | (cross_entropy > limits[best_indices, length_classes]),
        }

    def decision(self, text: Column | str) -> Column:
        """Return a struct column with the prediction for the full text; see ``identify_language``."""
        self._require_whole_models()
        identifier_bc = broadcast_model(self)
        return apply_text_udf(
            lambda texts: identifier_bc.value.decide(texts), _PREDICTION_SCHEMA, text
        )


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Add a ``block`` id column, with one block per slice from ``text_slices``."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield block.append_column("block", pa.repeat(block_id, len(block)))

    schema = StructType([*df.schema, *StructType.fromDDL("block BIGINT")])
    return materialize(df.mapInArrow(add_block_ids, schema), "text-blocks")


def _predict_by_join(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict by joining each block of texts to the entries it needs. N-gram lookups are deduplicated per block."""
    order = identifier.order
    held_order = identifier.held_order
    identifier_bc = broadcast_model(replace(identifier, higher_orders=None))
    prediction_schema = StructType.fromDDL(_PREDICTION_SCHEMA)
    arrow_schema = to_arrow_schema(prediction_schema)

    def emit_lookup_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"].unique():
                ngrams = get_required_ngrams(
                    batch["text"].filter(pc.equal(batch["block"], block)),
                    order,
                    held_order,
                )
                yield pa.record_batch(
                    {"block": pa.repeat(block, len(ngrams)), "gram": ngrams}
                )

    def predict_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        block_identifier = replace(
            identifier_bc.value,
            models=with_entries(identifier_bc.value.models, entries),
        )
        predictions = pa.table(
            block_identifier.decide(block["text"].combine_chunks())
        ).cast(arrow_schema)
        return predictions.add_column(0, "id", block["id"])

    blocks_df = _assign_blocks(df.select("id", whole_text("text").alias("text")))
    # Deduplicate because a block can be read back as several batches that emit the same n-grams.
    keys_df = (
        blocks_df.drop("id")
        .mapInArrow(emit_lookup_keys, "block BIGINT, gram STRING")
        .repartition("gram")
        .distinct()
    )
    entries_df = keys_df.join(identifier.higher_orders, "gram")
    cogrouped = blocks_df.groupBy("block").cogroup(entries_df.groupBy("block"))
    return cogrouped.applyInArrow(
        predict_block, StructType([blocks_df.schema["id"], *prediction_schema])
    )


def _predict_languages(df: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return each row's ``id`` with the prediction columns for its ``text``."""
    if identifier.higher_orders is not None:
        return _predict_by_join(df, identifier)
    return df.select("id", identifier.decision("text").alias("decision")).select(
        "id", "decision.*"
    )


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams in each model's training documents, pre-aggregating within each task."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in (
                pa.table(batch)
                .group_by(["language", "calibrates"], False)
                .aggregate([])
                .to_pylist()
            ):
                texts = batch["text"].filter(
                    pc.and_(
                        *(pc.equal(batch[name], value) for name, value in group.items())
                    )
                )
                for row_slice in text_slices(texts):
                    ids, ngrams = character_grams(texts[row_slice], order)
                    keys = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield pa.record_batch(
                        {
                            **keys,
                            "gram": decode_ngrams(ngrams),
                            "count": np.bincount(ids.values),
                        }
                    )

    partial_df = labelled_df.mapInArrow(
        count_batches, "language STRING, calibrates BOOLEAN, gram STRING, count BIGINT"
    )
    model_prefixes = when(col("calibrates"), lit([_FINAL])).otherwise(
        lit([_FINAL, _TRIAL])
    )
    return (
        partial_df.withColumn("use", explode(model_prefixes))
        .groupBy(concat("use", "language").alias("model"), "gram")
        .agg(F.sum("count").alias("count"))
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout_df: DataFrame, rejection_rate: float
) -> dict:
    scored_df = _predict_languages(
        holdout_df.selectExpr("language AS id", "text"), identifier
    ).withColumnRenamed("id", "language")
    quantiles_df = (
        scored_df.where("lang_pred = language AND cross_entropy IS NOT NULL")
        .groupingSets(
            [["language", "length_class"], ["language"]], "language", "length_class"
        )
        .agg(
            count("*").alias("rows"),
            percentile_approx("cross_entropy", 1 - rejection_rate).alias("limit"),
        )
    )
    # Estimating this tail quantile requires at least 1 / rejection_rate rows.
    thresholds_df = quantiles_df.where(col("rows") * rejection_rate >= 1)
    return {
        (row.language, row.length_class): row.limit for row in thresholds_df.collect()
    }


def train_language_identifier(
    documents: DataFrame,
    *,
    text_col: str = "text",
    language_col: str = "lang",
    order: int = 4,
    rejection_rate: float = 0.01,
    calibration_folds: int = 5,
    max_ngrams: int = 2_000_000,
) -> LanguageIdentifier:
    """Train an identifier on the full text of every row that has a language label and at least one letter.

    One in ``calibration_folds`` texts is held out from trial models and scored by them; duplicates share a fold.
    The thresholds reject ``rejection_rate`` of the held-out texts and require at least ``1 / rejection_rate`` of
    them. The final models train on all texts. ``max_ngrams`` limits how many n-grams are collected and broadcast
    at a time. No n-grams are pruned: orders that do not fit stay in a table and are joined to the texts.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    labelled_df = documents.where(col(language_col).isNotNull()).select(
        col(language_col).cast("string").alias("language"),
        (pmod(xxhash64(text_col), lit(calibration_folds)) == 0).alias("calibrates"),
        whole_text(text_col).alias("text"),
    )
    entries_df = estimate_entries(_count_ngrams(labelled_df, order), order)

    def build_identifier(prefix: str) -> LanguageIdentifier:
        df = entries_df.where(col("model").startswith(prefix)).withColumn(
            "model", substr("model", lit(len(prefix) + 1))
        )
        return LanguageIdentifier.of_entries(df, order, max_ngrams)

    thresholds = _calibrate(
        build_identifier(_TRIAL), labelled_df.where("calibrates"), rejection_rate
    )
    return replace(build_identifier(_FINAL), thresholds=thresholds)


def identify_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id with ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``.

    ``lang_pred`` is the language with the lowest ``cross_entropy`` (bits per character), with ties broken by name.
    ``score`` is its probability among the trained languages. Texts that are null or contain no letters are
    labelled ``und``, scored 0 and rejected, as are all texts if there are no models. Duplicate rows are
    preserved, and other columns are not read. No shuffle is needed if the models are broadcast in full.
    """
    texts_df = documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
    return (
        _predict_languages(texts_df, identifier)
        .drop("length_class")
        .withColumnRenamed("id", id_col)
    )
