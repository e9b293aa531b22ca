"""Pack documents into training sequences without splitting any that fit in one sequence (Ding et al., 2024).

``token_pieces`` tokenizes, ``place_pieces`` assigns each piece a sequence and an offset, and
``assemble_sequences`` builds the sequences. Only the length histogram is collected to the driver;
``packing_plan`` turns it into packing patterns, and each piece is mapped to a slot by its rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from studyframe.llm.packing_plan import Pattern, plan_sequences
from studyframe.llm.tasks import broadcast_model, text_slices, whole_text
from studyframe.llm.text_arrays import RaggedArray, lengths_to_bounds, concat_ranges
from studyframe.llm.vocabulary import Vocabulary
from studyframe.operators.sequences import with_offset
from studyframe.workspace import materialize

CAPACITY = 2048

_MAX_RANKING_GROUP_SIZE = 1_000_000
_MIN_RANKING_GROUPS = 1_000
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "side_by_side",
)


def token_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = CAPACITY,
    separator_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and split it into pieces of at most ``capacity`` tokens.

    Each row has the document id, a zero-based ``piece`` index, its ``start`` in the document, its ``length``,
    and ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields one piece containing
    only the separator. Duplicate rows are preserved, and other columns are not read.
    """
    vocabulary = broadcast_model(Vocabulary(tokenizer_path))

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = vocabulary.value.encode(batch["text"])
        ids = np.insert(encoded.values, encoded.bounds[1:], separator_id).astype("<u4")
        counts = encoded.lengths // capacity + 1
        doc_idx = np.repeat(np.arange(len(batch)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        lengths = np.minimum(
            encoded.lengths[doc_idx] + 1 - piece_idx * capacity, capacity
        )
        return pa.record_batch(
            {
                "id": batch["id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": RaggedArray(ids, lengths_to_bounds(lengths))
                .to_binaries()
                .cast(pa.binary()),
            }
        )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[rows])
            for batch in batches
            for rows in text_slices(batch["text"])
        )

    texts = documents.select(
        col(id_col).alias("id"), whole_text(text_col).alias("text")
    )
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece INT, start BIGINT, length BIGINT, ids BINARY"
    return texts.mapInArrow(split_batches, schema).withColumnRenamed("id", id_col)


def _build_runs(plan: Mapping[Pattern, int]) -> pa.Table:
    """Build a lookup table with the rank range, first sequence and offset of each (pattern, length) pair."""
    rows, ranks, sequence_id = [], Counter(), 0
    for pattern, copies in plan.items():
        offset = 0
        for length, run in groupby(pattern):
            run_size = len(list(run))
            rows.append(
                (
                    length,
                    ranks[length],
                    ranks[length] + copies * run_size,
                    sequence_id,
                    offset,
                    run_size,
                )
            )
            ranks[length] += copies * run_size
            offset += length * run_size
        sequence_id += copies
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_RUN_COLUMNS)).T), _RUN_COLUMNS
    )


def _rank_within_length(
    lengths: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into bounded groups to limit skew."""
    group_size = min(
        _MAX_RANKING_GROUP_SIZE, sum(histogram.values()) // _MIN_RANKING_GROUPS + 1
    )
    group_counts = [
        math.ceil(histogram.get(length, 1) / group_size)
        for length in range(capacity + 1)
    ]
    salt = f"pmod(draw, from_json('{group_counts}', 'ARRAY<INT>')[length])"
    salted = lengths.withColumn("salt", expr(salt))
    return with_offset(
        salted, "rank", keys=["length"], order=["salt", "draw", "row"], slices=["salt"]
    )


def place_pieces(
    pieces: DataFrame, *, capacity: int = CAPACITY, id_col: str = "doc_id"
) -> DataFrame:
    """Assign each ``token_pieces`` row a ``sequence_id`` and ``offset``, using the tightest packing found.

    Sequences are numbered from 0 and filled from offset 0 without gaps; shuffle them before training. Pieces
    of equal length are ordered by a hash of id and ``piece``, so the result depends only on the input rows.
    A length that is null or outside 1 to ``capacity`` raises an error. Other columns are passed through and
    shuffled once; existing ``sequence_id`` and ``offset`` columns are replaced. Empty input returns no rows.
    """
    # The row ids are nondeterministic, but stable once materialized.
    materialized = materialize(
        pieces.select(
            monotonically_increasing_id().alias("row"),
            xxhash64(id_col, "piece").alias("draw"),
            col("length").cast("bigint").alias("length"),
            struct("*").alias("record"),
        ),
        "token-pieces",
    )
    clamped_length = least(greatest("length", lit(0)), lit(capacity + 1))
    histogram = dict(materialized.groupBy(clamped_length).count().collect())
    # Safe to broadcast: the number of patterns is bounded by the capacity and the number of solver rounds.
    runs = broadcast(
        pieces.sparkSession.createDataFrame(
            _build_runs(plan_sequences(histogram, capacity))
        )
    )
    placements = (
        _rank_within_length(materialized.drop("record"), histogram, capacity)
        .join(runs, "length")
        .where("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) DIV side_by_side AS sequence_id",
            "first_offset + (rank - first_rank) % side_by_side * length AS offset",
        )
    )
    new_cols = ("sequence_id", "offset")
    input_cols = [
        col("record")[name].alias(name)
        for name in pieces.columns
        if name.lower() not in new_cols
    ]
    return (
        materialized.select("row", "record")
        .join(placements.hint("shuffle_hash"), "row")
        .select(*input_cols, *new_cols)
    )


def assemble_sequences(
    placed_pieces: DataFrame, *, id_col: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence with its ``length``, its ``ids``, and the position of each document piece."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", id_col, "piece", "ids"))
    )
    grouped = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("parts")
    )
    return grouped.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )
