"""File writers. Each overwrites the previous output at its path and returns a DataFrame over the new files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from studyframe.operators.frames import MAX_SCHEMA_ENTRIES
from studyframe.workspace import list_folder, is_write_complete

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Artifacts of an incomplete write: part files, their checksums, staging folders and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"\.?part-|_temporary$|\.spark-staging-|\w+=")

# Overwrite all partitions and write the _SUCCESS marker, regardless of cluster defaults.
_STATIC_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Standard CSV quoting. Quotes, line breaks and leading or trailing whitespace round-trip unchanged.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
}

# Gzip files are not splittable, so cap the cells per file to preserve read parallelism.
_CELLS_PER_GZIP_FILE = 5_000_000


def ensure_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is new or holds complete or partial Spark output, since overwriting deletes everything."""
    if is_write_complete(spark, path):
        return
    unexpected = [
        name
        for name in list_folder(spark, path)
        if not _SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"will not replace {path}: {unexpected[0]!r} there is not from an earlier output"
        )


def _get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    ensure_safe_to_overwrite(df.sparkSession, path)
    return df.write.mode("overwrite")


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet, optionally partitioned by the ``partition_by`` columns."""
    _get_overwrite_writer(df, path).options(**_STATIC_OVERWRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header row. Columns are read back by position to support arbitrary column names."""
    _get_overwrite_writer(df, path).options(**_CSV_DIALECT).csv(path)
    positional_schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(df.schema)]
    )
    reader = df.sparkSession.read.options(
        multiLine=True, maxColumns=2 * MAX_SCHEMA_ENTRIES, **_CSV_DIALECT
    )
    return reader.csv(path, positional_schema).toDF(*df.columns)


def write_json(df: DataFrame, path: str, *, gzipped: bool = False) -> DataFrame:
    """Write one JSON object per row, including nulls, and return the written lines in a ``value`` column.

    Column names repeat on every line and dominate the output size of a sparse table. Set ``gzipped``
    to write the same lines to ``.json.gz`` files, which removes nearly all of that overhead.
    """
    writer = _get_overwrite_writer(df, path).options(
        ignoreNullFields=False, timestampNTZFormat=_TIMESTAMP_FORMAT
    )
    if gzipped:
        writer = writer.options(
            compression="gzip",
            maxRecordsPerFile=_CELLS_PER_GZIP_FILE // len(df.columns),
        )
    writer.json(path)
    return df.sparkSession.read.text(path)


def write_lines(df: DataFrame, path: str) -> DataFrame:
    """Write a single string column as text and return the written lines in a ``value`` column."""
    _get_overwrite_writer(df, path).text(path)
    return df.sparkSession.read.text(path)
