"""Approximate nearest neighbours: multiprobe cross-polytope LSH, then exact Euclidean reranking.

The index is hash-partitioned by id into shards, and the queries into blocks. For each shard-block pair, a task
builds the shard's hash tables, probes them, and keeps the top k rows per query. This spreads skewed buckets
across all shards, keeps candidates local to their task, and requires no broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, percentile, row_number, xxhash64

from studyframe.llm.cross_polytope import CrossPolytopeHash
from studyframe.llm.text_arrays import RaggedArray, lengths_to_bounds
from studyframe.workspace import materialize

# Maximum number of vector components per shard or block (32 MB).
_VALUES_PER_TASK = 2**22
_QUERIES_PER_BLOCK = 20_000
_MIN_SHARDS = 8


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``size`` rows with ``id``, ``vector`` and ``buckets``, and its hash functions."""

    rows: DataFrame
    size: int
    hashing: CrossPolytopeHash


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    df = vectors.select(
        col(id_col).alias("id"), col(vector_col).cast("array<double>").alias("vector")
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('infinity'), FALSE))"
    return df.where(f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)")


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 32,
    seed: int = 0,
) -> VectorIndex:
    """Build an LSH index over all valid rows.

    Rows are skipped if their id is null, or if their vector is null, all zeros, contains a null or non-finite
    component, or does not have the most common length. Rows are not deduplicated.
    """
    valid_df = _filter_valid_vectors(vectors, id_col, vector_col)
    mode_row = (
        valid_df.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions, size = mode_row or (1, 0)
    hasher = CrossPolytopeHash(dimensions, tables, seed)

    def compute_buckets(batch: pa.Array) -> pa.Array:
        return RaggedArray(
            hasher.buckets(_to_matrix(batch)).ravel(),
            np.arange(len(batch) + 1) * tables,
        ).to_lists()

    hashed_df = valid_df.where(F.size("vector") == dimensions).withColumn(
        "buckets", arrow_udf(compute_buckets, "ARRAY<INT>")("vector")
    )
    return VectorIndex(materialize(hashed_df, "vector-index"), size, hasher)


class _Shard:
    """A shard's rows sorted by id, with an inverted index from bucket to rows."""

    def __init__(self, rows: pa.Table, hasher: CrossPolytopeHash):
        rows = rows.sort_by("id")
        self.hashing = hasher
        self.ids = rows["id"].combine_chunks()
        self.keys = self.ids.to_numpy(zero_copy_only=False)
        self.vectors = _to_matrix(rows["vector"])
        self.buckets = _to_matrix(rows["buckets"])
        bucket_ids = self.buckets.ravel()
        bucket_sizes = np.bincount(bucket_ids, minlength=hasher.bucket_count)
        self.tables = RaggedArray(
            np.argsort(bucket_ids) // hasher.tables, lengths_to_bounds(bucket_sizes)
        )

    def _probe(
        self, costs: np.ndarray, eligible_mask: np.ndarray, radius: float, k: int
    ) -> np.ndarray:
        """Return a mask of eligible rows in buckets within ``radius``, expanding it until at least ``k`` match."""
        while radius < costs.max():
            candidate_mask = np.zeros(len(eligible_mask), bool)
            candidate_mask[self.tables.joined(np.flatnonzero(costs <= radius))] = True
            candidate_mask &= eligible_mask
            if candidate_mask.sum() >= k:
                return candidate_mask
            radius = 1.25 * radius + 0.01
        return eligible_mask

    def nearest(
        self, key: object, vector: np.ndarray, radius: float, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the positions, distances and minimum probe radii of the ``k`` nearest candidates."""
        costs = self.hashing.probe_costs(vector)
        candidates = np.flatnonzero(self._probe(costs, self.keys != key, radius, k))
        distances = np.sqrt(np.square(self.vectors[candidates] - vector).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        return (
            candidates[top_k],
            distances[top_k],
            costs[self.buckets[candidates[top_k]]].min(axis=1).astype(float),
        )


def _search(
    index: VectorIndex, queries: DataFrame, query_count: int, radius: float, k: int
) -> DataFrame:
    hasher = index.hashing
    rows_per_task = max(1, _VALUES_PER_TASK // max(hasher.dimensions, hasher.tables))
    num_shards = max(_MIN_SHARDS, math.ceil(index.size / rows_per_task))
    num_blocks = max(1, math.ceil(query_count / min(rows_per_task, _QUERIES_PER_BLOCK)))

    def partition(count: int) -> str:
        return f"CAST(pmod(xxhash64(id), {count}) AS INT)"

    def replicate(count: int) -> str:
        return f"explode(sequence(0, {count - 1}))"

    def search_shard(rows: pa.Table, block: pa.Table) -> pa.Table:
        if not len(rows) or not len(block):
            empty = pa.array([], pa.float64())
            return pa.table(
                {
                    "query_id": block["id"][:0],
                    "id": rows["id"][:0],
                    "distance": empty,
                    "radius": empty,
                }
            )
        shard = _Shard(rows, hasher)
        hits = [
            shard.nearest(*query, radius, k)
            for query in zip(block["id"].to_numpy(), _to_matrix(block["vector"]))
        ]
        indices, distances, radii = map(np.concatenate, zip(*hits, strict=True))
        query_ids = block["id"].take(
            np.repeat(
                np.arange(len(block)), [len(query_hits[0]) for query_hits in hits]
            )
        )
        return pa.table(
            {
                "query_id": query_ids,
                "id": shard.ids.take(indices),
                "distance": distances,
                "radius": radii,
            }
        )

    id_type = index.rows.schema["id"].dataType.simpleString()
    shards_df = index.rows.selectExpr(
        f"{partition(num_shards)} AS shard", f"{replicate(num_blocks)} AS block", "*"
    )
    blocks_df = queries.selectExpr(
        f"{replicate(num_shards)} AS shard",
        f"{partition(num_blocks)} AS block",
        f"CAST(id AS {id_type}) AS id",
        "vector AS vector",
    )
    neighbours_df = (
        shards_df.groupBy("shard", "block")
        .cogroup(blocks_df.groupBy("shard", "block"))
        .applyInArrow(
            search_shard,
            f"query_id {id_type}, id {id_type}, distance DOUBLE, radius DOUBLE",
        )
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return neighbours_df.withColumn("rank", rank).where(col("rank") <= k)


def _calibrate_radius(
    index: VectorIndex, queries: DataFrame, k: int, recall: float, sample_size: int
) -> float:
    """Return the probe radius that achieves ``recall`` on a query sample, using brute force as ground truth."""
    sample_df = queries.orderBy(xxhash64("id")).limit(sample_size)
    radius = (
        _search(index, sample_df, sample_size, math.inf, k)
        .agg(percentile("radius", recall))
        .first()[0]
    )
    return radius or 0.0


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    *,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.97,
    calibration_queries: int = 200,
) -> DataFrame:
    """Return the ``k`` nearest rows found per query: ``query_id``, 1-based ``rank``, ``neighbour_id``, ``distance``.

    The probe radius is calibrated against brute force on at most ``calibration_queries`` queries, so recall
    holds for any index size or vector norm. A ``target_recall`` of 1 uses brute force for every query.
    Distances are exact, ties are broken by smallest id, and rows with the query's own id are excluded. A query
    returns fewer than ``k`` rows only if the index has too few, and none if it is not valid for indexing.
    Queries are deduplicated by id.
    """
    valid_df = _filter_valid_vectors(queries, id_col, vector_col).where(
        F.size("vector") == index.hashing.dimensions
    )
    deduped_df = materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector")), "vector-queries"
    )
    radius = (
        math.inf
        if target_recall >= 1
        else _calibrate_radius(index, deduped_df, k, target_recall, calibration_queries)
    )
    neighbours_df = _search(index, deduped_df, deduped_df.count(), radius, k)
    return neighbours_df.select(
        "query_id", "rank", col("id").alias("neighbour_id"), "distance"
    )


def measure_recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of neighbours in ``exact_df`` also in ``approximate_df``, or 1 if ``exact_df`` is empty."""
    hits = exact_df.join(
        approximate_df, ["query_id", "neighbour_id"], "left_semi"
    ).count()
    return hits / total if (total := exact_df.count()) else 1.0
