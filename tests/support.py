"""Shared test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyframe.sources.tables import SCHEMAS

START_TIME = datetime(2025, 1, 1, 8)
START_DATE = START_TIME.date()

_DEFAULTS = {
    **dict.fromkeys(
        ["date_created", "date_modified", "fetched_at", "observed_at", "received_at"],
        START_TIME,
    ),
    **dict.fromkeys(
        [
            "form_id",
            "site_id",
            "interval_id",
            "record_id",
            "pull_id",
            "upload_id",
            "record_revision",
        ],
        1,
    ),
    "study_key": "S",
    "subject_key": "01",
    "form_key": "F",
    "variable_type": "text",
    "batch_id": "B",
    "job_id": "J",
    "kind": "new",
    "load_date": START_DATE,
    "page_no": 0,
    "http_status": 200,
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        if path.exists():
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{pattern}')")
    return connection


def _rows_match(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def difference(actual: list[tuple], expected: list[tuple]) -> str | None:
    """Compare two multisets of rows with floating-point tolerance. Return a diff message, or None if they match."""

    def get_unmatched_rows(rows: list[tuple], other_rows: list[tuple]) -> list[tuple]:
        unmatched = (Counter(rows) - Counter(other_rows)).elements()
        return sorted(
            unmatched,
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float)
            ],
        )

    unexpected = get_unmatched_rows(actual, expected)
    missing = get_unmatched_rows(expected, actual)
    if len(unexpected) == len(missing) and all(map(_rows_match, unexpected, missing)):
        return None
    return f"{len(unexpected)} unexpected rows like {unexpected[:2]}; {len(missing)} missing rows like {missing[:2]}"


def diff_against_sql(result: DataFrame, sql: str, data_dir: str) -> str | None:
    """Compare ``result`` with a DuckDB query over ``data_dir``. Return a diff message, or None if they match."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        if relation.columns != result.columns:
            return f"columns {result.columns} instead of {relation.columns}"
        expected = relation.fetchall()
    if not expected:
        return "the statement gives no rows, so the comparison would prove nothing"
    return difference([tuple(row) for row in result.collect()], expected)


def table(spark: SparkSession, name: str, *rows: dict) -> DataFrame:
    """Build a raw table from partial rows. IDs and ``ord`` auto-increment, and dict payloads are serialized to JSON."""
    schema = StructType.fromDDL(SCHEMAS[name])

    def fill_defaults(row_number: int, row: dict) -> tuple:
        assert set(row) <= set(
            schema.names
        ), f"{name} has no column {set(row) - set(schema.names)}"
        values = {**_DEFAULTS, schema.names[0]: row_number, "ord": row_number, **row}
        for column in ("record_data", "body"):
            if isinstance(values.get(column), dict):
                values[column] = json.dumps(values[column])
        return tuple(values.get(column) for column in schema.names)

    return create_df(
        spark,
        schema,
        *(
            fill_defaults(row_number, row)
            for row_number, row in enumerate(rows, start=1)
        ),
    )


def create_df(spark: SparkSession, schema: StructType | str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def page(
    endpoint: str, *items: object, total: int | None = None, **columns: object
) -> dict:
    """Build a raw API response row containing ``items``, with ``total`` as the reported page count."""
    pagination = {} if total is None else {"pagination": {"totalPages": total}}
    body = {"metadata": {"status": "OK"}, **pagination, "data": list(items)}
    return {"endpoint": endpoint, "form_id": None, "body": body, **columns}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions (all columns by default) as a sorted list of tuples."""
    selected_df = df.selectExpr(*columns) if columns else df
    aliases = [f"_{position}" for position in range(len(selected_df.columns))]
    return [
        tuple(row) for row in selected_df.toDF(*aliases).orderBy(*aliases).collect()
    ]


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect one column or expression as a sorted list."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START_TIME``."""
    return START_TIME + timedelta(**offset)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
