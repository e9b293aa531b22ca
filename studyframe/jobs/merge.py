"""Incrementally merge newer record versions into a stored table of current records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.entities import RECORDS, to_ddl
from studyframe.jobs.ingest import LoadResult, load_entity
from studyframe.operators.frames import with_columns, first_per_key
from studyframe.operators.versions import current_records
from studyframe.sinks.keyed_table import KeyedTable

_SCHEMA = f"{to_ddl(RECORDS.fields)}, action STRING, page_id BIGINT"


class CurrentRecords:
    """The latest known version of every record, stored at ``path``.

    Each row stores the ``action`` that wrote it and its source page, if any. Deleted records
    are kept as tombstones, so that a late-arriving older version cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _SCHEMA, ["record_id"])

    def exists(self) -> bool:
        """Return whether the table has been written yet."""
        return self._table.exists()

    def read(self) -> DataFrame:
        """Return all records, including deleted ones."""
        return self._table.read()

    def live(self) -> DataFrame:
        """Return the records that are not deleted."""
        return self.read().where("deleted IS NOT TRUE")

    def start_from(self, versions: DataFrame) -> None:
        """Overwrite the table with each record's latest version in ``versions``, setting ``action`` to ``kept``."""
        self._table.replace(
            with_columns(
                current_records(versions), action="'kept'", page_id="bigint(NULL)"
            )
        )

    def merge_versions(self, versions: DataFrame) -> DataFrame:
        """Upsert typed versions, which may be unordered or duplicated, and return the applied rows."""
        return self._apply(
            with_columns(current_records(versions), page_id="bigint(NULL)")
        )

    def merge_change_listings(self, pages: DataFrame, load_folder: str) -> LoadResult:
        """Upsert the daily change listings and return the applied rows and the rejected changes.

        The typed changes and the quarantined rows are written to ``load_folder``.
        """
        changes = load_entity(
            pages.where("form_id IS NULL"), RECORDS, load_folder, require_id=True
        )
        latest = first_per_key(
            changes.table,
            ["record_id"],
            "date_modified DESC, page_id DESC, item_pos DESC",
        )
        return LoadResult(self._apply(latest), changes.quarantine)

    def _apply(self, latest: DataFrame) -> DataFrame:
        """Upsert records that are new or strictly newer than the stored version.

        Only two columns of the stored table are read. They are filtered to the changed ids first, so
        that a small increment can be broadcast to avoid shuffling the table.
        """
        matched = self.read().join(latest.select("record_id"), "record_id", "left_semi")
        stored = matched.selectExpr("record_id", "date_modified AS stored_at")
        upserts = latest.join(stored, "record_id", "left").where(
            "stored_at IS NULL OR date_modified > stored_at"
        )
        return self._table.upsert(
            with_columns(upserts, action="IF(stored_at IS NULL, 'inserted', 'updated')")
        )
