"""Shared scratch space and file system utilities for jobs."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit
from pyspark.sql.types import ArrayType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="studyframe-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _local_scratch().name


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder configured by ``spark.checkpoint.dir``.

    If no checkpoint directory is set, only local sessions fall back to a temporary folder.
    """
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder as Parquet and read it back.

    This truncates the lineage, survives executor loss, and enables column pruning in later scans.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer treats as an empty relation, so joins with it are optimized away."""
    return spark.range(1).select(inline(lit(None).cast(ArrayType(schema)))).limit(0)


def read_parquet_or_empty(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the Parquet table in ``folder``, or return an empty DataFrame if nothing has been written yet."""
    if not list_folder(spark, folder):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
