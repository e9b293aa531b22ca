"""Tests for cross-polytope LSH nearest-neighbour search against a brute-force NumPy reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from studyframe.llm import neighbours, queries
from studyframe.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from studyframe.llm.neighbours import build_index, measure_recall, nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def validate_and_compute_recall(
    rows: list, vectors: dict[int, np.ndarray], query_stride: int
) -> float:
    """Validate the ranks and distances of each query's top 10 results, and return recall@10."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    hits = []
    for query_id in ids[ids % query_stride == 0]:
        distances = dict(
            zip(ids, np.linalg.norm(matrix - vectors[query_id], axis=1), strict=True)
        )
        ground_truth = sorted(
            set(ids) - {query_id}, key=lambda vec_id: (distances[vec_id], vec_id)
        )[:10]
        _, ranks, neighbour_ids, scores = zip(
            *sorted(row for row in rows if row[0] == query_id), strict=True
        )
        assert (
            ranks == tuple(range(1, 11))
            and query_id not in neighbour_ids
            and len(set(neighbour_ids)) == 10
        )
        assert (
            list(scores)
            == sorted(scores)
            == pytest.approx([distances[vec_id] for vec_id in neighbour_ids], rel=1e-12)
        )
        hits += [vec_id in ground_truth for vec_id in neighbour_ids]
    assert len(hits) == len(rows)
    return np.mean(hits)


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    values = np.random.default_rng(0).normal(size=(16, 3))
    assert hadamard_transform(values) == pytest.approx(matrix @ values)


@pytest.mark.parametrize("dimensions", [20, 64, 200])
def test_similar_directions_collide_and_query_buckets_have_zero_probe_cost(dimensions):
    hasher = CrossPolytopeHash(dimensions)
    vector, noise, unrelated = np.random.default_rng(0).normal(size=(3, dimensions))
    base, scaled, near, far = hasher.buckets(
        np.array([vector, 1e200 * vector, vector + 0.1 * noise, unrelated])
    )
    assert all(base == scaled) and sum(base == near) >= 10 and sum(base == far) <= 1
    assert set(base) == set(np.flatnonzero(hasher.probe_costs(vector) == 0))


def test_meets_recall_target_for_varying_norms_across_shards_and_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 40)
    rng = np.random.default_rng(1)
    vectors = dict(
        enumerate(rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1)))
    )
    df = create_df(
        spark,
        SCHEMA,
        *((vec_id, vector.tolist()) for vec_id, vector in vectors.items()),
    )
    index = build_index(df)
    query_df = df.where("vec_id % 25 = 0")
    approx = nearest_neighbours(index, query_df, calibration_queries=30)
    exact = nearest_neighbours(index, query_df, target_recall=1)
    assert validate_and_compute_recall(exact.collect(), vectors, 25) == 1
    assert (
        0.9
        <= validate_and_compute_recall(approx.collect(), vectors, 25)
        == pytest.approx(measure_recall(approx, exact))
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_vector_rows = [
        (20, [1.0, 0.0]),
        (23, [1.0, 0.0]),
        (22, [1.0, 0.0]),
        (21, [-2.0, 4.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_conflicting_columns(
        create_df(spark, SCHEMA, *enumerate(invalid_vectors), *valid_vector_rows)
    )
    query_df = df.union(df).where("vec_id <= 20")
    assert collect_sorted_rows(nearest_neighbours(build_index(df), query_df)) == [
        (20, 1, 22, 0),
        (20, 2, 23, 0),
        (20, 3, 21, 5),
    ]


def test_returns_smallest_ids_when_all_vectors_are_identical(spark):
    df = spark.range(3000).selectExpr(
        "id AS vec_id", "array(1.0F, 2.0F, 3.0F) AS embedding"
    )
    result = nearest_neighbours(build_index(df), df.where("vec_id = 1"), k=3)
    assert collect_sorted_rows(result) == [(1, 1, 0, 0), (1, 2, 2, 0), (1, 3, 3, 0)]


@pytest.mark.parametrize("rows", [[], [(0, [3.0])], [(0, [3.0])] * 2])
def test_returns_no_neighbours_with_fewer_than_two_distinct_ids(spark, rows):
    df = create_df(spark, SCHEMA, *rows)
    assert nearest_neighbours(build_index(df), df).collect() == []


def test_embedding_neighbours_query_meets_recall_target(spark, large_data):
    rows = queries.read_table(spark, large_data, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, large_data).collect(), vectors, 100
        )
        >= 0.9
    )
