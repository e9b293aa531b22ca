"""Streaming jobs that maintain the raw record history and the current records table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe.entities import RECORDS
from studyframe.functions import coercion, json_text
from studyframe.jobs.ingest import LoadResult
from studyframe.jobs.merge import CurrentRecords
from studyframe.operators.frames import select_columns
from studyframe.sources.pages import (
    explode_items_with_errors,
    filter_pages_by_entity,
    with_fields,
)
from studyframe.streaming.runner import catch_up, start


def append_raw_history(pages: DataFrame, folder: str) -> LoadResult:
    """Append every record delivered on new pages to ``folder/history/route=loaded``, laid out by load date.

    Unreadable pages go to ``route=quarantined`` beside it. One stream parses each page once, and the log
    of its file sink makes the page appear exactly once. Returns readers of the two.
    """
    items = explode_items_with_errors(filter_pages_by_entity(pages, RECORDS)).where(
        f"problem IS NOT NULL OR {json_text.is_object('item')}"
    )
    routed_df = select_columns(
        with_fields(items),
        "page_id item_pos pull_id study_key fetched_at problem body",
        record_id=json_text.evaluate_once(
            coercion.field_token("fields", "record_id"), coercion.integer
        ),
        field_count="bigint(size(fields))",
        raw_item="item",
        route="IF(problem IS NULL, 'loaded', 'quarantined')",
        load_date="date(fetched_at)",
    )
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route", "load_date")
        .option("path", f"{folder}/history")
    )
    start(writer, f"{folder}/checkpoint").awaitTermination()
    history_df = pages.sparkSession.read.schema(routed_df.schema).parquet(
        f"{folder}/history"
    )
    return LoadResult(
        history_df.where("route = 'loaded'").drop("route", "problem", "body"),
        history_df.where("route = 'quarantined'").drop(
            "route", "item_pos", "record_id", "field_count", "raw_item"
        ),
    )


def update_current_records(versions: DataFrame, folder: str) -> CurrentRecords:
    """Upsert a stream of record versions into ``folder/records``. Versions may arrive out of order."""
    path = f"{folder}/records"
    catch_up(
        versions,
        f"{folder}/checkpoint",
        lambda batch_df, _: CurrentRecords(batch_df.sparkSession, path).merge_versions(
            batch_df
        ),
    )
    return CurrentRecords(versions.sparkSession, path)
