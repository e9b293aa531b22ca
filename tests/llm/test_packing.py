"""Tests for sequence packing: plans against known optima, and packed pieces against the tokenizers library."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from studyframe.llm import queries
from studyframe.llm.packing import assemble_sequences, place_pieces, token_pieces
from studyframe.llm.packing_plan import (
    solve_bounded_knapsack,
    plan_sequences,
    solve_configurations,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORD_FILE,
    make_corpus,
    sort_rows,
    get_reference_token_ids,
    odd_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def validate_and_count_sequences(pieces: list, capacity: int) -> int:
    sequence_lengths: dict[int, int] = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for (doc_id, _), ids in zip(
        rows,
        get_reference_token_ids(WORD_FILE, [text for _, text in rows]),
        strict=True,
    ):
        doc_tokens = np.array([*ids, 0], "<u4")
        for piece_index, start in enumerate(range(0, len(doc_tokens), capacity)):
            piece_tokens = doc_tokens[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )
    return sort_rows(pieces)


@pytest.mark.parametrize("seed", range(5))
def test_bounded_knapsack_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(3, 20, 4)
    prices = rng.random(4)
    limits = np.minimum(rng.integers(1, 7, 4), 40 // sizes)
    solution = solve_bounded_knapsack(sizes, limits, prices, 40)
    feasible = (
        counts
        for counts in product(*(range(limit + 1) for limit in limits))
        if sizes @ counts <= 40
    )
    assert sizes @ solution <= 40 and all(solution <= limits)
    assert prices @ solution == pytest.approx(
        max(prices @ counts for counts in feasible)
    )


@pytest.mark.parametrize("scale", [1, 100, 10**9])
def test_finds_optimum_on_best_fit_decreasing_worst_case(scale):
    histogram = {1030: 6 * scale, 530: 6 * scale, 520: 6 * scale, 490: 12 * scale}
    assert sum(solve_configurations(histogram, 2048).values()) == pytest.approx(
        9 * scale, rel=0.002
    )
    assert sum(plan_sequences(histogram, 2048).values()) == pytest.approx(
        9 * scale, rel=0.002
    )


@pytest.mark.parametrize(
    ("capacity", "pieces"), [(1, 5), (7, 30), (100, 3), (1000, 4000), (2048, 200_000)]
)
def test_plan_covers_histogram_exactly_with_little_padding(capacity, pieces):
    lengths = (
        np.random.default_rng(0)
        .lognormal(math.log(capacity / 5), 1, pieces)
        .astype(int)
        % capacity
        + 1
    )
    plan = plan_sequences(Counter(lengths.tolist()), capacity)
    planned_counts = Counter()
    for pattern, copies in plan.items():
        planned_counts.update(
            {length: count * copies for length, count in Counter(pattern).items()}
        )
    assert planned_counts == Counter(lengths.tolist()) and all(
        0 < sum(pattern) <= capacity for pattern in plan
    )
    assert sum(plan.values()) <= math.ceil(1.001 * lengths.sum() / capacity)


def test_splits_and_packs_edge_case_rows(spark):
    pieces = token_pieces(odd_corpus(spark), WORD_FILE).collect()
    assert sort_rows(pieces) == expected_pieces(EDGE_CASE_ROWS, 2048)
    extra_cols = (
        with_conflicting_columns(spark.range(1))
        .drop(*pieces[0].asDict())
        .first()
        .asDict()
    )
    df = token_pieces(odd_corpus(spark), WORD_FILE).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_cols)
    )
    packed = place_pieces(df).collect()
    assert sort_rows(row[:5] for row in packed) == sort_rows(pieces) and {
        row.row for row in packed
    } == {"extra"}
    assert validate_and_count_sequences(packed, 2048) == math.ceil(
        sum(row.length for row in packed) / 2048
    )


def test_splits_only_documents_exceeding_sequence_capacity(spark):
    pieces = token_pieces(
        make_corpus(spark, ["a " * 7, "a " * 8]), WORD_FILE, capacity=8
    )
    assert collect_sorted_rows(pieces, "doc_id", "start", "length") == [
        (0, 0, 8),
        (1, 0, 8),
        (1, 8, 1),
    ]


def test_packing_round_trips_regardless_of_input_partitioning(spark):
    texts = [generate_text(seed % 9, 5 * (seed % 9)) for seed in range(60)]
    single_partition_df, multi_partition_df = (
        place_pieces(
            token_pieces(
                make_corpus(spark, texts).repartition(count), WORD_FILE, capacity=64
            ),
            capacity=64,
        )
        for count in (1, 4)
    )
    assert sort_rows(single_partition_df.collect()) == sort_rows(
        multi_partition_df.collect()
    )
    actual = [
        (
            piece.doc_id,
            piece.piece,
            bytes(sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]),
        )
        for sequence in assemble_sequences(single_partition_df).collect()
        for piece in sequence.pieces
    ]
    assert sorted(actual) == [
        (*piece[:2], piece[4]) for piece in expected_pieces(list(enumerate(texts)), 64)
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert place_pieces(token_pieces(make_corpus(spark, []), WORD_FILE)).collect() == []
    for length in (None, 0, 2049):
        with pytest.raises(ValueError, match="between 1 and 2048"):
            place_pieces(
                create_df(
                    spark, "doc_id BIGINT, piece INT, length BIGINT", (1, 0, length)
                )
            )


def test_packed_pieces_query_uses_near_minimal_sequence_count(spark, data_dir):
    rows = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected_pieces(rows, 2048)
    ]
    assert sort_rows(row[:5] for row in packed) == expected
    assert (
        validate_and_count_sequences(packed, 2048)
        <= math.ceil(sum(row.length for row in packed) / 2048) + 1
    )
