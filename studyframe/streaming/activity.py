"""Running counts of data-entry activity from the audit-log stream."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from studyframe.operators.frames import aggregate, select_columns
from studyframe.session import pickle_module_by_value
from studyframe.sinks.keyed_table import KeyedTable
from studyframe.streaming.runner import catch_up, large_state

pickle_module_by_value(__name__)

_SITE_DAY_KEY = ["study_key", "site_id", "day"]


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to limit shuffle skew, as streaming ``dropDuplicates`` has no map-side step."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.schema.names, use_threads=False
        ).aggregate([]).to_batches()


def count_revisions(
    revisions: DataFrame,
    folder: str,
    *,
    state_stores: int | None = None,
    floods_of_copies: bool = False,
) -> DataFrame:
    """Update the daily revision counts per site in ``folder/counts`` and return that table.

    Revisions are deduplicated by id without a watermark, so each counts once however late or often it
    arrives. Changed totals are upserted as absolute values, which makes replays idempotent.
    State is partitioned across ``state_stores`` stores; size this for the log's expected growth, since
    it cannot change after the first run. Set ``floods_of_copies`` if duplicates of one revision can
    dominate a micro-batch: rows are then deduplicated in Python before the shuffle.
    """
    entries = select_columns(
        revisions,
        "record_revision_id study_key record_revision deleted date_created",
        site_id="coalesce(site_id, 0)",
        day="date(date_created)",
    )
    if floods_of_copies:
        entries = entries.mapInArrow(_deduplicate_map_side, entries.schema)
    totals = aggregate(
        entries.dropDuplicates(["record_revision_id"]),
        _SITE_DAY_KEY,
        revision_count="count(*)",
        new_count="count_if(record_revision = 1)",
        deletion_count="count_if(deleted)",
        last_revision_at="max(date_created)",
    )

    def get_counts_table(spark: SparkSession) -> KeyedTable:
        return KeyedTable(spark, f"{folder}/counts", totals.schema, _SITE_DAY_KEY)

    with large_state(revisions.sparkSession, state_stores):
        catch_up(
            totals,
            f"{folder}/checkpoint",
            lambda batch_df, _: get_counts_table(batch_df.sparkSession).upsert(
                batch_df
            ),
            "update",
        )
    return get_counts_table(revisions.sparkSession).read()
