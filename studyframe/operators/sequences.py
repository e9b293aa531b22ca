"""Window computations over groups that may be too large for one task.

A plain window sorts a whole group in one task. Here each group is split into *slices*, the window
runs per slice, and one aggregate row per slice propagates the result across slice boundaries.

``slices`` lists SQL expressions from coarse to fine. Each must be non-null and non-decreasing in
the sort order, such as the day of a timestamp or ``id_slice`` of an id. Group keys must be
non-null too. The results are exact regardless of the choice of slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyframe.operators.frames import aggregate, with_columns

_IDS_PER_SLICE = 16_384


def id_slice(column: str) -> str:
    """Return a slice expression that buckets an integer column into ranges of 16,384 values."""
    return f"{column} DIV {_IDS_PER_SLICE}"


def id_slices(column: str, span: int) -> list[str]:
    """Return enough slice levels to limit each window to about 16,384 rows, for integers up to ``span`` apart."""
    slices = [id_slice(column)]
    while span >= _IDS_PER_SLICE ** (len(slices) + 1):
        slices.insert(0, id_slice(slices[0]))
    return slices


def _window_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order)} {frame})"


def _add_slice_columns(
    df: DataFrame, slices: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    slice_exprs = {f"_slice{level}": sql for level, sql in enumerate(slices)}
    return with_columns(df, **slice_exprs), list(slice_exprs)


def _with_prefix_sum(
    df: DataFrame, keys: Sequence[str], slice_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partition_cols = [*keys, *slice_cols]
    local_sum_sql = f"sum(_weight) {_window_clause(partition_cols, order, 'ROWS UNBOUNDED PRECEDING')} - _weight"
    local_sums = with_columns(df, _before=local_sum_sql)
    if not slice_cols:
        return local_sums
    slice_totals = aggregate(df, partition_cols, _weight="sum(_weight)")
    slice_offsets = _with_prefix_sum(
        slice_totals, keys, slice_cols[:-1], slice_cols[-1:]
    ).where("_before <> 0")
    joined = local_sums.join(
        slice_offsets.selectExpr(*partition_cols, "_before AS _carried"),
        partition_cols,
        "left",
    )
    return with_columns(joined, _before="_before + coalesce(_carried, 0)").drop(
        "_carried"
    )


def with_offset(
    df: DataFrame,
    name: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Add the sum of ``weight`` over the preceding rows of each group: by default, a zero-based row number."""
    sliced, slice_cols = _add_slice_columns(
        with_columns(df, _weight=f"CAST({weight} AS BIGINT)"), slices
    )
    return (
        _with_prefix_sum(sliced, keys, slice_cols, order)
        .withColumnRenamed("_before", name)
        .drop("_weight", *slice_cols)
    )


def _fill_neighbours(
    df: DataFrame, keys: Sequence[str], slice_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    partition_cols = [*keys, *slice_cols]
    local_neighbours = with_columns(
        df,
        previous=f"lag(_last) IGNORE NULLS {_window_clause(partition_cols, order)}",
        next=f"lead(_first) IGNORE NULLS {_window_clause(partition_cols, order)}",
    )
    if not slice_cols:
        return local_neighbours
    sort_key = f"IF(_first IS NULL, NULL, struct({', '.join(order)}))"
    boundaries = aggregate(
        df,
        partition_cols,
        _first=f"min_by(_first, {sort_key})",
        _last=f"max_by(_last, {sort_key})",
    )
    slice_neighbours = (
        _fill_neighbours(boundaries, keys, slice_cols[:-1], slice_cols[-1:])
        .where("previous IS NOT NULL OR next IS NOT NULL")
        .selectExpr(*partition_cols, "previous AS _previous", "next AS _next")
    )
    joined = local_neighbours.join(slice_neighbours, partition_cols, "left")
    filled = with_columns(
        joined, previous="coalesce(previous, _previous)", next="coalesce(next, _next)"
    )
    return filled.drop("_previous", "_next")


def with_neighbours(
    df: DataFrame,
    value: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    slices: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next``: the nearest non-null ``value`` before and after each row."""
    sliced, slice_cols = _add_slice_columns(
        with_columns(df, _first=value, _last=value), slices
    )
    return _fill_neighbours(sliced, keys, slice_cols, order).drop(
        "_first", "_last", *slice_cols
    )
