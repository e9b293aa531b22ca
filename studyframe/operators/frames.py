"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from studyframe.functions.quoting import identifier

# Maximum number of column or table names that a job may derive from data.
MAX_SCHEMA_ENTRIES = 50_000


def aggregate(df: DataFrame, keys: Sequence[str], **aggregations: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregations.items())
    )


def select_columns(df: DataFrame, names: str, **expressions: str) -> DataFrame:
    """Select the space-separated ``names``, followed by the named SQL expressions."""
    return df.selectExpr(
        *map(identifier, names.split()),
        *(f"{sql} AS {name}" for name, sql in expressions.items()),
    )


def with_columns(df: DataFrame, **columns: str) -> DataFrame:
    """Add or replace columns with the named SQL expressions."""
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_column_once(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column from an expensive expression, evaluating it only once per row.

    Predicate pushdown inlines a plain projection into every predicate that references it, which
    would parse the same JSON repeatedly. Generator output is never inlined.
    """
    return df.withColumn(name, expr(f"explode(array({sql}))"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``.

    Spark plans this as a window group limit with a map-side step: each input task emits at most
    one row per key, so a skewed key does not overload a single task. Unlike ``max_by`` on a
    struct, it also allows unused columns to be pruned from the scan.
    """
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank} AS _rank").where("_rank = 1").drop("_rank")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with one or a few rows per key.

    Lookup tables grow with the number of studies, so there is no broadcast hint: Spark broadcasts
    below its size threshold and otherwise splits the skewed partitions of ``facts``. It skips that
    optimization if the join shares a shuffle with the step that built ``lookup`` or with the next
    step, so one join key is passed through a generator at both points to prevent partitioning reuse.
    """

    def with_optimizer_barrier(df: DataFrame) -> DataFrame:
        return with_column_once(df, keys[-1], keys[-1])

    return with_optimizer_barrier(
        facts.join(with_optimizer_barrier(lookup), list(keys), how)
    )


def collect_schema_rows(entries: DataFrame, description: str) -> list[Row]:
    """Collect rows that each define a column or table. Raise rather than truncate above ``MAX_SCHEMA_ENTRIES``."""
    rows = entries.orderBy(*entries.columns).limit(MAX_SCHEMA_ENTRIES + 1).collect()
    if len(rows) > MAX_SCHEMA_ENTRIES:
        raise ValueError(
            f"more than {MAX_SCHEMA_ENTRIES} {description}; narrow the input or use the long layout"
        )
    return rows
