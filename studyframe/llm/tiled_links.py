"""Exact similarity join between the left and right texts of each group, without materializing all pairs.

Each side is split into blocks of bounded size, and a task compares one left and one right block using their
full shingle sets. It emits only edges that merge two components, so it never outputs more rows than it reads.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studyframe.llm.minhash import exact_shingle_sets
from studyframe.llm.tasks import whole_text
from studyframe.operators.frames import aggregate, with_columns, lookup_join

# Target number of shingles per block. Each text counts as at least _MIN_WEIGHT shingles.
_SHINGLES_PER_BLOCK = 2**18
_MIN_WEIGHT = 128


def _link_tile(tile: pa.Table, width: int, threshold_pct: int) -> pa.Table:
    shingle_sets = exact_shingle_sets(tile["text"].combine_chunks(), width)
    is_left = tile["is_left"].to_numpy()
    sizes = shingle_sets.lengths
    right_sets = shingle_sets.where(~is_left[shingle_sets.owners()])
    components = np.array(
        tile["component"].combine_chunks().dictionary_encode().indices
    )
    in_left_set = np.zeros(shingle_sets.values.max(initial=0) + 1, bool)
    edges = []
    for left_row in np.flatnonzero(is_left & (sizes > 0)):
        in_left_set[shingle_sets[left_row]] = True
        overlap = right_sets.holding(in_left_set.take(right_sets.values)).reduce()
        in_left_set[shingle_sets[left_row]] = False
        matches = np.flatnonzero(
            (100 * overlap >= threshold_pct * (sizes[left_row] + sizes - overlap))
            & (components != components[left_row])
        )
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(left_row, right_row) for right_row in matches[first_indices]]
        components[np.isin(components, matched_components)] = components[left_row]
    left_rows, right_rows = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {"one": tile["id"].take(left_rows), "other": tile["id"].take(right_rows)}
    )


def spanning_links(
    candidates: DataFrame, texts: DataFrame, width: int, threshold_pct: int
) -> DataFrame:
    """Return edges (``one``, ``other``) that preserve the connectivity of all left-right matches in each group.

    ``candidates`` has ``group``, ``is_left``, ``id``, ``component`` and the shingle set ``size``; ``texts`` has ``id``
    and ``text``. A match needs a Jaccard similarity of at least ``threshold_pct`` percent on ``width``-word shingles.
    """

    def block_count_expr(side_filter: str) -> str:
        return f"ceil(sum(IF({side_filter}, greatest(size, {_MIN_WEIGHT}), 0)) / {_SHINGLES_PER_BLOCK})"

    def block_index_expr(side_filter: str, count_col: str) -> str:
        return f"explode(IF({side_filter}, array(pmod(xxhash64(id), {count_col})), sequence(0, {count_col} - 1)))"

    def find_edges(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, width, threshold_pct)

    block_counts_df = aggregate(
        candidates,
        ["group"],
        rows=block_count_expr("is_left"),
        columns=block_count_expr("NOT is_left"),
    )
    joined_df = lookup_join(
        candidates,
        block_counts_df.where("rows > 0 AND columns > 0"),
        ["group"],
        "inner",
    ).join(texts, "id")
    tiled_df = with_columns(
        with_columns(joined_df, row=block_index_expr("is_left", "rows")),
        column=block_index_expr("NOT is_left", "columns"),
    )
    id_type = candidates.schema["id"].dataType.simpleString()
    return (
        tiled_df.select(
            "group",
            "row",
            "column",
            "is_left",
            "id",
            "component",
            whole_text("text").alias("text"),
        )
        .groupBy("group", "row", "column")
        .applyInArrow(find_edges, f"one {id_type}, other {id_type}")
    )
