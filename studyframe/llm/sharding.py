"""Split a corpus into shards of nearly equal byte size using sampled range partitioning.

A record's sort key is a hash of its text followed by a hash of its id, so sorting by key randomizes the
corpus while keeping duplicate texts adjacent. Splitters are sampled from the keys, weighted by record
size, and exact statistics are computed for the resulting ranges. Oversized ranges that span a partition
boundary are subdivided by sampling again. Only keys and sizes are read until the boundaries are final;
the full records are then shuffled once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from studyframe.workspace import materialize

# A 53-bit key is exactly representable as a double, the type Bucketizer operates on.
_TEXT_BITS, _ID_BITS = 31, 22
_SAMPLES_PER_LIMIT = 8


@dataclass(frozen=True)
class ShardSettings:
    """Sharding options. Each shard consists of partitions of about ``part_bytes``, one per task and file.

    A shard deviates from the mean size by at most ``tolerance`` times the partition size or by the largest
    record, whichever is greater. Duplicate texts are separated only if their total size exceeds that margin.
    Each round samples up to about ``sample_size`` keys, or two per partition if that is greater.
    """

    shards: int = 16
    part_bytes: int = 2**29
    tolerance: float = 0.01
    sample_size: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class _KeyRanges:
    """Statistics for the non-empty key ranges, in key order."""

    lowest: np.ndarray
    highest: np.ndarray
    bytes: np.ndarray
    rows: np.ndarray
    largest: np.ndarray

    def part_at(self, fraction: float, num_partitions: int) -> np.ndarray:
        """Return the index of the equal-sized partition at ``fraction`` of the way through each range's bytes."""
        byte_offsets = np.cumsum(self.bytes) - self.bytes + fraction * (self.bytes - 1)
        return (byte_offsets / self.bytes.sum() * num_partitions).astype(np.int64)


def record_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a text (0 for null) plus one byte for the trailing separator."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


def _key(id_col: str, text_col: str, seed: int) -> Column:
    text_hash = shiftrightunsigned(xxhash64(text_col, lit(seed)), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64(id_col), 64 - _ID_BITS
    )


def _with_range(keyed_df: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add a ``range`` column: the number of splitters less than or equal to the key."""
    if not len(splitters):
        return keyed_df.withColumn("range", lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *splitters.tolist(), math.inf],
        inputCol="key",
        outputCol="range",
    )
    return bucketizer.transform(keyed_df).withColumn("range", col("range").cast("int"))


def _compute_range_stats(sizes_df: DataFrame) -> _KeyRanges:
    aggregations = [
        F.min("key"),
        F.max("key"),
        F.sum("size"),
        F.count("*"),
        F.max("size"),
    ]
    stats = sizes_df.groupBy("range").agg(*aggregations).toArrow().sort_by("range")
    return _KeyRanges(*(column.to_numpy() for column in stats.columns[1:]))


def _sample_splitters(
    sizes_df: DataFrame,
    ranges: _KeyRanges,
    oversized: np.ndarray,
    sample_size: float,
    seed: int,
) -> np.ndarray:
    """Return new splitters from a size-weighted sample of about ``sample_size`` keys in the oversized ranges."""
    oversized_df = _with_range(sizes_df, ranges.lowest[1:]).where(
        f"range IN ({', '.join(map(str, np.flatnonzero(oversized)))})"
    )
    uniform_hash = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2.0**53
    rate = float(sample_size / ranges.bytes[oversized].sum())
    keys = (
        oversized_df.where(uniform_hash < col("size") * rate)
        .select("key")
        .distinct()
        .toArrow()["key"]
        .to_numpy()
    )
    # Give each sampled text its own range. Split duplicates only when their range has a single text hash.
    range_indices = np.searchsorted(ranges.lowest, keys, side="right") - 1
    is_single_text = (ranges.lowest >> _ID_BITS == ranges.highest >> _ID_BITS)[
        range_indices
    ]
    text_hashes = keys[~is_single_text] >> _ID_BITS
    return np.concatenate(
        [
            keys[is_single_text],
            keys[is_single_text] + 1,
            text_hashes << _ID_BITS,
            text_hashes + 1 << _ID_BITS,
        ]
    )


def _plan_parts(sizes_df: DataFrame, settings: ShardSettings) -> pa.Table:
    """Return the non-empty partitions in key order, with ``range``, ``lowest`` key, ``shard`` and ``first_slot``."""
    ranges = _compute_range_stats(_with_range(sizes_df, np.empty(0)))
    total_bytes = int(ranges.bytes.sum())
    partitions_per_shard = max(
        1, math.ceil(total_bytes / (settings.shards * settings.part_bytes))
    )
    num_partitions = settings.shards * partitions_per_shard
    byte_limit = max(
        settings.tolerance * total_bytes / num_partitions, ranges.largest.max(initial=1)
    )
    for seed in count(settings.seed):
        spans_boundary = ranges.part_at(0, num_partitions) < ranges.part_at(
            1, num_partitions
        )
        oversized = (
            spans_boundary
            & (ranges.bytes > byte_limit)
            & (ranges.lowest < ranges.highest)
        )
        if not oversized.any():
            break
        sample_size = min(
            _SAMPLES_PER_LIMIT * ranges.bytes[oversized].sum() / byte_limit,
            max(settings.sample_size, 2 * num_partitions),
        )
        # Splitters that are not next to a partition boundary are no longer needed.
        keep_splitter = spans_boundary | (
            np.diff(ranges.part_at(0, num_partitions), prepend=-1) > 0
        )
        new_splitters = _sample_splitters(
            sizes_df, ranges, oversized, sample_size, seed
        )
        ranges = _compute_range_stats(
            _with_range(
                sizes_df, np.union1d(ranges.lowest[keep_splitter], new_splitters)
            )
        )
    partition_ids, first_indices = np.unique(
        ranges.part_at(0.5, num_partitions), return_index=True
    )
    shard_ids = partition_ids // partitions_per_shard
    row_offsets = (np.cumsum(ranges.rows) - ranges.rows)[first_indices]
    return pa.table(
        {
            "range": np.arange(len(partition_ids), dtype=np.int32),
            "lowest": ranges.lowest[first_indices],
            "shard": shard_ids.astype(np.int32),
            "first_slot": row_offsets
            - row_offsets[np.searchsorted(shard_ids, shard_ids)],
        }
    )


def assign_shards(
    documents: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, its consecutive zero-based index within that shard.

    The result is range-partitioned and sorted by both columns, and depends only on the input rows. Null texts
    and ids are valid keys. Rows with the same id and text stay together and get consecutive slots. If there are
    fewer rows than shards, some shards are empty. Existing ``shard`` and ``slot`` columns are replaced.
    """
    key = _key(id_col, text_col, settings.seed).alias("key")
    sizes_df = materialize(
        documents.select(key, record_size(text_col).alias("size")), "shard-keys"
    )
    partitions = _plan_parts(sizes_df, settings)
    keyed_df = _with_range(
        documents.select(struct("*").alias("record"), key),
        partitions["lowest"].to_numpy()[1:],
    )
    # The lookup table is small enough to broadcast: one narrow row per output file.
    lookup_df = broadcast(
        documents.sparkSession.createDataFrame(partitions.drop_columns("lowest"))
    )
    partitioned_df = keyed_df.join(lookup_df, "range").repartitionById(
        max(1, len(partitions)), "range"
    )
    slot = (
        col("first_slot")
        + row_number().over(Window.partitionBy("shard", "range").orderBy("key", "tie"))
        - 1
    )
    passthrough_cols = [
        col("record")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ("shard", "slot")
    ]
    return partitioned_df.withColumn("tie", col("record")[id_col]).select(
        *passthrough_cols, "shard", slot.alias("slot")
    )


def write_shards(documents: DataFrame, path: str, **options) -> DataFrame:
    """Shard the documents, write them as Parquet to ``<path>/shard=<n>`` and read them back. ``path`` must not exist."""
    sharded_df = assign_shards(documents, **options)
    sharded_df.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded_df.schema).parquet(path)
