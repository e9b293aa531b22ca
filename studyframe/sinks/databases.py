"""SQL table sinks backed by the Spark catalog or a JDBC connection."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from studyframe.functions.quoting import identifier, literal
from studyframe.sinks.files import ensure_safe_to_overwrite
from studyframe.workspace import qualify_path, is_write_complete

_SAVE_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}

# SQLSTATE codes that common databases return for a missing table.
_TABLE_NOT_FOUND_SQLSTATES = (
    "42000",
    "42704",
    "42P01",
    "42S02",
    "42S03",
    "42S04",
    "42X05",
    "S0002",
)


def get_save_mode(if_exists: str) -> str:
    """Return the Spark save mode for ``replace``, ``append`` or ``fail``."""
    if if_exists not in _SAVE_MODES:
        raise ValueError(
            f"if_exists must be one of {list(_SAVE_MODES)}, not {if_exists!r}"
        )
    return _SAVE_MODES[if_exists]


class Database(Protocol):
    """Interface for sinks that store named tables."""

    def write(self, df: DataFrame, table: str, if_exists: str = "replace") -> DataFrame:
        """Write ``df`` to ``table`` and return a DataFrame that reads the table."""

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists."""

    def retire(self, table: str) -> None:
        """Drop or empty a stale table that an export no longer writes."""


class CatalogDatabase:
    """A Spark catalog database of external Parquet tables stored under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str) -> None:
        self._spark = spark
        self._name = identifier(name)
        self._location = qualify_path(spark, location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self._name} LOCATION {literal(self._location)}"
        )

    def _qualified(self, table: str) -> str:
        return f"{self._name}.{identifier(table)}"

    def _folder(self, table: str) -> str:
        return f"{self._location}/{table.lower()}"

    def exists(self, table: str) -> bool:
        """Return whether ``table`` is registered in the catalog."""
        return self._spark.catalog.tableExists(self._qualified(table))

    def write(self, df: DataFrame, table: str, if_exists: str = "replace") -> DataFrame:
        """Write ``df`` to ``table`` and return a DataFrame that reads the table."""
        name = self._qualified(table)
        folder = self._folder(table)
        mode = get_save_mode(if_exists)
        if (
            if_exists != "replace"
            and not self.exists(table)
            and is_write_complete(self._spark, folder)
        ):
            # Registrations do not persist without a metastore. Re-register so Spark does not overwrite the files.
            self._spark.catalog.createTable(name, folder, "parquet")
        ensure_safe_to_overwrite(self._spark, folder)
        df.write.saveAsTable(name, "parquet", mode, path=folder)
        return self._spark.table(name)

    def retire(self, table: str) -> None:
        """Drop an external ``table``, keeping its files. Skip other table types, which this sink does not own."""
        if self._spark.catalog.getTable(self._qualified(table)).tableType == "EXTERNAL":
            self._spark.sql(f"DROP TABLE {self._qualified(table)}")


def _is_table_not_found(exc: AnalysisException | Py4JJavaError) -> bool:
    if isinstance(exc, AnalysisException):
        return exc.getSqlState() in _TABLE_NOT_FOUND_SQLSTATES
    cause = exc.java_exception
    while cause is not None:
        if (
            "getSQLState" in dir(cause)
            and cause.getSQLState() in _TABLE_NOT_FOUND_SQLSTATES
        ):
            return True
        cause = cause.getCause()
    return False


@dataclass(frozen=True)
class JdbcDatabase:
    """A JDBC database at ``url`` that executors access over at most ``connections`` connections."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    batch_size: int = 1000
    connections: int = 16

    def _table(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=dict(self.properties))

    def exists(self, table: str) -> bool:
        """Return whether ``table`` exists. Unrelated errors, such as authentication failures, are re-raised."""
        try:
            self._table(table)
        except (AnalysisException, Py4JJavaError) as exc:
            if not _is_table_not_found(exc):
                raise
            return False
        return True

    def write(self, df: DataFrame, table: str, if_exists: str = "replace") -> DataFrame:
        """Insert ``df`` in batches of ``batch_size`` and return a DataFrame that reads the table."""
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, get_save_mode(if_exists), dict(self.properties))
        return self._table(table)

    def retire(self, table: str) -> None:
        """Remove all rows from ``table``."""
        self.write(self._table(table).limit(0), table)
