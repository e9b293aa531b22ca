"""Exact prefix filtering for texts that may match across components (Xiao, Wang, Lin and Yu, 2008).

Shingles are ordered by document frequency. The overlap of two texts is at most the number of shingles
from their rarest shared shingle onward, so only a text's rare shingles (its prefix) can generate candidates.
Texts that only share a common passage have disjoint prefixes, no matter how many such texts there are.

Shingles are pre-aggregated within blocks of texts and shuffled as sorted arrays, so a frequent shingle is
shuffled once per block, and only the few prefix shingles are exploded into rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from studyframe.llm.minhash import shingle_sets
from studyframe.llm.tasks import text_slices, whole_text
from studyframe.llm.text_arrays import RaggedArray, lengths_to_bounds, concat_ranges
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.workspace import materialize

_BLOCK_BYTES = 2**23
_MIN_BLOCKS = 16

# A shingle's owner is the hash of its component, or this sentinel if it occurs in multiple components.
_MULTIPLE_OWNERS = 0


def _build_shingle_sets(texts: pa.Table, width: int) -> RaggedArray:
    column = texts["text"].combine_chunks()
    chunks = [shingle_sets(column[rows], width) for rows in text_slices(column)]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    return RaggedArray(
        np.concatenate([chunk.values for chunk in chunks]).view(np.int64),
        lengths_to_bounds(lengths),
    )


def _flatten_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def _merge_shingle_counts(
    shingles: np.ndarray, counts: np.ndarray, owners: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the sorted distinct shingles, each with its total count and owner."""
    distinct, inverse = np.unique(shingles, return_inverse=True)
    merged_owners = np.empty(len(distinct), np.int64)
    merged_owners[inverse] = owners
    merged_owners[inverse[merged_owners[inverse] != owners]] = _MULTIPLE_OWNERS
    return {
        "shingles": distinct,
        "counts": np.bincount(inverse, counts).astype(np.int64),
        "owners": merged_owners,
    }


def _count_block_shingles(texts: pa.Table, width: int, lanes: int) -> pa.Table:
    """Count a block's shingles and partition them into ``lanes`` equal hash ranges."""
    sets = _build_shingle_sets(texts, width)
    merged = _merge_shingle_counts(
        sets.values, np.ones(len(sets.values)), texts["owner"].to_numpy()[sets.owners()]
    )
    partition_ids, sizes = np.unique(
        (merged["shingles"] >> 32) * lanes >> 32, return_counts=True
    )
    list_cols = {
        name: RaggedArray(values, lengths_to_bounds(sizes)).to_lists()
        for name, values in merged.items()
    }
    return pa.table(
        {
            "lane": partition_ids,
            "block": pa.repeat(texts["block"][0], len(partition_ids)),
            **list_cols,
        }
    )


def _aggregate_hash_partition(parts: pa.Table) -> pa.Table:
    """Return each block's cross-component shingles in this hash partition, with their global counts."""
    merged = _merge_shingle_counts(
        *_flatten_columns(parts, "shingles", "counts", "owners")
    )
    block_shingles = RaggedArray.of_lists(parts["shingles"].combine_chunks())
    indices = block_shingles.holding(
        np.searchsorted(merged["shingles"], block_shingles.values)
    )
    shared = indices.where(merged["owners"][indices.values] == _MULTIPLE_OWNERS)
    list_cols = {
        name: shared.holding(merged[name][shared.values]).to_lists()
        for name in ("shingles", "counts")
    }
    return pa.table({"block": parts["block"], **list_cols}).filter(shared.lengths > 0)


def _compute_block_prefixes(
    texts: pa.Table, totals: pa.Table, width: int, threshold_percent: int
) -> pa.Table:
    """Return each text's prefix shingles. ``reach`` is the largest set size it could match through that shingle."""
    shingles, counts = _flatten_columns(totals, "shingles", "counts")
    by_frequency_desc = shingles[np.lexsort((shingles, -counts))]
    sets = _build_shingle_sets(texts, width)
    ranks = (
        pc.index_in(sets.values, pa.array(by_frequency_desc)).fill_null(-1).to_numpy()
    )
    shared = sets.holding(ranks).where(ranks >= 0)
    doc_idx = shared.owners()
    sizes = sets.lengths[doc_idx]
    max_overlap = concat_ranges(np.ones(len(shared), np.int64), shared.lengths)
    max_match_size = (
        max_overlap * (100 + threshold_percent) // threshold_percent - sizes
    )
    prefix_idx = np.flatnonzero(100 * max_match_size >= threshold_percent * sizes)
    ordered = by_frequency_desc[shared.values[np.lexsort((shared.values, doc_idx))]]
    prefix_cols = {
        "size": sizes[prefix_idx],
        "shingle": ordered[prefix_idx],
        "reach": max_match_size[prefix_idx],
    }
    return pa.table(
        {name: texts[name].take(doc_idx[prefix_idx]) for name in ("id", "component")}
        | prefix_cols
    )


def _compute_prefixes(
    texts: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_blocks = max(_MIN_BLOCKS, math.ceil(total_bytes / _BLOCK_BYTES))

    def count_block_shingles(block: pa.Table) -> pa.Table:
        return _count_block_shingles(block, width, lanes=num_blocks)

    def compute_block_prefixes(block: pa.Table, totals: pa.Table) -> pa.Table:
        return _compute_block_prefixes(block, totals, width, threshold_percent)

    blocks = texts.select(
        "id",
        "component",
        xxhash64("component").alias("owner"),
        pmod(xxhash64("id"), lit(num_blocks)).alias("block"),
        whole_text("text").alias("text"),
    ).groupBy("block")
    counts_schema = "block BIGINT, shingles ARRAY<BIGINT>, counts ARRAY<BIGINT>"
    partial_counts = blocks.applyInArrow(
        count_block_shingles, f"lane BIGINT, {counts_schema}, owners ARRAY<BIGINT>"
    )
    totals = partial_counts.groupBy("lane").applyInArrow(
        _aggregate_hash_partition, counts_schema
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return blocks.cogroup(totals.groupBy("block")).applyInArrow(
        compute_block_prefixes,
        f"id {id_type}, component {id_type}, size BIGINT, shingle BIGINT, reach BIGINT",
    )


def _summarize_shared_shingles(prefixes: DataFrame) -> DataFrame:
    """For each cross-component shingle, summarize its ``largest`` component and the ``rest`` separately.

    A summary has the minimum ``size``, the maximum ``reach``, and ``first``, the lowest id that can be
    the smaller text of a matching pair.
    """
    component_stats = aggregate(
        prefixes,
        ["shingle", "component"],
        texts="count(*)",
        size="min(size)",
        reach="max(reach)",
        first="min(IF(reach >= size, id, NULL))",
    )
    largest = aggregate(
        component_stats,
        ["shingle"],
        largest="max(struct(texts, component, size, reach, first))",
    )
    others = lookup_join(component_stats, largest, ["shingle"], "inner").where(
        "component <> largest.component"
    )
    summary_expr = "struct(min(size) AS size, max(reach) AS reach, min(first) AS first)"
    return aggregate(others, ["shingle", "largest"], rest=summary_expr)


def _join_side_exprs(left: str, right: str) -> list[str]:
    """Build SQL assigning a text to each side of a join between two subsets of a shingle; null if it cannot match."""

    def build_side_expr(subset: str, other: str, is_left: bool, condition: str) -> str:
        eligible = f"camp = '{subset}' AND {other}.size <= reach AND size <= {other}.reach AND {condition}"
        # Shingles from the same passage yield the same candidates, so groups are keyed by first text to merge them.
        return f"IF({eligible}, struct(xxhash64({left}.first, '{left}', '{right}') AS group, {is_left} AS is_left), NULL)"

    return [
        build_side_expr(left, right, True, "reach >= size"),
        build_side_expr(right, left, False, f"{left}.first IS NOT NULL"),
    ]


def possible_partners(
    texts: DataFrame, width: int, threshold_percent: int
) -> DataFrame:
    """Return two-sided candidate groups such that every cross-component match is a left-right pair in some group.

    ``texts`` has ``id``, ``component`` and ``text``. A match requires a Jaccard similarity of at least
    ``threshold_percent`` on shingles of ``width`` words. The result has ``group``, ``is_left``, ``id``,
    ``component`` and the shingle set's ``size``. It grows linearly with the input because pairs are never
    enumerated. A shingle's largest component is never joined with itself.
    """
    prefixes = materialize(
        _compute_prefixes(texts, width, threshold_percent), "shingle-prefixes"
    )
    shared_prefixes = lookup_join(
        prefixes, _summarize_shared_shingles(prefixes), ["shingle"], "inner"
    )
    sides = (
        _join_side_exprs("largest", "rest")
        + _join_side_exprs("rest", "largest")
        + _join_side_exprs("rest", "rest")
    )
    return (
        with_columns(
            shared_prefixes, camp="IF(component = largest.component, 'largest', 'rest')"
        )
        .selectExpr(
            f"inline(array_compact(array({', '.join(sides)})))",
            "id",
            "component",
            "size",
        )
        .distinct()
    )
