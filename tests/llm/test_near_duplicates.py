"""Tests for near-duplicate detection against brute force, using corpora with hard-to-find duplicate pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from studyframe.llm import near_duplicates, queries, tiled_links
from studyframe.llm.components import connected_components, merge_components
from studyframe.llm.minhash import CirculantMinHash, shingle_sets
from studyframe.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicate_groups,
)
from studyframe.llm.prefix_filter import possible_partners
from studyframe.llm.statements import DUPLICATE_GROUPS
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    run_duckdb_query,
    make_corpus,
    sort_rows,
    odd_corpus,
)
from tests.support import create_df, collect_sorted_rows, collect_sorted_values


def words(prefix: str, count: int, start: int = 0) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def make_near_duplicate_texts() -> list[str]:
    """Build texts that share a passage, with similarities above and below the threshold, plus a long duplicate chain."""
    rng = random.Random(0)
    variants = [
        f"{words('p', rng.randint(30, 44))} {words(f't{rng.randrange(40)}x', rng.randint(8, 30))}"
        for _ in range(150)
    ]
    texts = variants + [words("c", 44, 4 * step) for step in range(30)]
    rng.shuffle(texts)
    return texts


def test_signatures_are_minima_under_circular_shifts_and_estimate_jaccard_similarity():
    minhash = CirculantMinHash(bands=64, rows=4, universe=2**16)
    shingles = shingle_sets(pa.array([words("w", 3004), words("w", 3004, 1000)]), 5)
    initial_perm, circulant_perm = minhash.permutations()
    sig_a, sig_b = minhash.signatures(shingles)
    assert sig_a.tolist() == [
        np.roll(circulant_perm, -k)[initial_perm[shingles[0] % 2**16]].min()
        for k in range(256)
    ]
    assert np.mean(sig_a == sig_b) == pytest.approx(0.5, abs=0.1)


def test_threshold_is_exact_and_case_folding_is_ascii_only(spark):
    texts = [words("a", 7), words("a", 8), words("b", 78), words("b", 103)]
    texts += ["One  Two", "one\ttwo ", "É", "é", "one two x"]
    assert collect_sorted_rows(near_duplicate_groups(make_corpus(spark, texts))) == [
        (0, 3, 0, True),
        (1, 4, 0, False),
        (2, 74, 2, True),
        (3, 99, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        *((doc_id, 1, doc_id, True) for doc_id in (6, 7, 8)),
    ]


@pytest.mark.parametrize("crowded_bucket", [2, 32])
def test_finds_duplicates_missed_by_pivot_comparisons(spark, crowded_bucket):
    documents = make_corpus(spark, make_near_duplicate_texts())
    # A tiny hash universe forces nearly all texts into the same buckets, with the same pivot.
    similarity = SimilaritySettings(
        minhash=CirculantMinHash(universe=4 * crowded_bucket),
        crowded_bucket=crowded_bucket,
    )
    groups = near_duplicate_groups(documents, similarity=similarity)
    assert sort_rows(groups.collect()) == run_duckdb_query(DUPLICATE_GROUPS, documents)


def test_prefix_filter_prunes_candidates_without_false_negatives(spark):
    texts = make_near_duplicate_texts()
    sets = [
        set(shingles)
        for shingles in shingle_sets(pa.array(texts), 5).to_lists().to_pylist()
    ]
    cross_component_pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if a // 3 != b // 3
    ]
    matches = {
        (a, b)
        for a, b in cross_component_pairs
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    }
    df = make_corpus(spark, texts).selectExpr(
        "doc_id AS id", "doc_id DIV 3 AS component", "text"
    )
    rows = possible_partners(df, 5, 75).collect()
    candidates = {
        tuple(sorted((a.id, b.id)))
        for a in rows
        for b in rows
        if a.group == b.group and a.is_left > b.is_left
    }
    assert (
        matches
        and matches <= candidates
        and len(candidates) < len(cross_component_pairs) / 10
    )


def test_comparison_count_is_linear_for_skewed_groups(spark, monkeypatch):
    candidate_counts = []
    original_plausible = near_duplicates._plausible

    def spy_plausible(pairs, *args):
        candidate_counts.append(pairs.distinct().count())
        return original_plausible(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_plausible", spy_plausible)
    exact_dups = [words("e", 40)] * 1000
    near_dups = [f"{words('n', 60)} own{i}" for i in range(1000)]
    shared_prefix_texts = [
        f"{words('s', 40)} {words(f'o{i}x', 12)}" for i in range(1000)
    ]
    groups = near_duplicate_groups(
        make_corpus(spark, exact_dups + near_dups + shared_prefix_texts)
    )
    assert collect_sorted_values(groups, "component_id") == [0] * 1000 + [
        1000
    ] * 1000 + list(range(2000, 3000))
    assert sum(candidate_counts) < 15_000


def test_large_cluster_near_threshold_matches_sql_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiled_links, "_SHINGLES_PER_BLOCK", 5000)
    rng = random.Random(2)

    def make_variant(doc_id: int) -> str:
        edit_positions = rng.sample(range(60), rng.randint(1, 3))
        return " ".join(
            f"own{doc_id}" if position in edit_positions else f"w{position}"
            for position in range(60)
        )

    documents = make_corpus(spark, [make_variant(doc_id) for doc_id in range(400)])
    assert sort_rows(near_duplicate_groups(documents).collect()) == run_duckdb_query(
        DUPLICATE_GROUPS, documents
    )


def test_connected_components_match_label_propagation(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + list(
        zip(path, path[1:])
    )
    edges += [(5000, leaf) for leaf in range(2000, 2500)]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    initial_df, new_df = (
        create_df(spark, "a BIGINT, b BIGINT", *batch, (None, 1))
        for batch in (edges[60:], edges[:60])
    )
    components = merge_components(connected_components(initial_df), new_df)
    assert collect_sorted_rows(components) == sorted(
        entry for entry in labels.items() if entry[0] != entry[1]
    )


def test_deduplicates_edge_case_rows(spark):
    documents = odd_corpus(spark)
    assert sort_rows(
        near_duplicate_groups(documents).drop("n_shingles").collect()
    ) == sort_rows(
        (doc_id, 7 if doc_id == 8 else doc_id, doc_id != 8)
        for doc_id, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(drop_near_duplicates(documents).collect()) == sort_rows(
        documents.where("NOT doc_id <=> 8").distinct().collect()
    )


def test_duplicate_rows_are_compared_once(spark):
    documents = make_corpus(spark, [words("a", 40), words("a", 41)]).selectExpr(
        "*", "explode(sequence(1, 5000)) AS copy"
    )
    assert (
        collect_sorted_values(near_duplicate_groups(documents), "component_id")
        == [0] * 10_000
    )


def test_compares_long_texts_in_full_and_handles_empty_input(spark):
    midpoint = len(LONG_TEXT) // 2
    texts = [
        LONG_TEXT,
        f"{words('x', 5000)} {LONG_TEXT}",
        LONG_TEXT[:midpoint] + LONG_TEXT[midpoint:][::-1],
    ]
    assert collect_sorted_values(
        near_duplicate_groups(make_corpus(spark, texts)), "component_id"
    ) == [0, 0, 2]
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_duplicate_groups_query_matches_sql(spark, data_dir):
    expected = run_duckdb_query(
        DUPLICATE_GROUPS, queries.read_table(spark, data_dir, "documents")
    )
    assert sort_rows(queries.duplicate_groups(spark, data_dir).collect()) == expected
