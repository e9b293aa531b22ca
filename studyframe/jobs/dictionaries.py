"""Load uploaded data dictionaries into the four dictionary tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from studyframe.functions.quoting import literal
from studyframe.jobs.ingest import LoadResult
from studyframe.operators.wide import pivot_all_cells
from studyframe.session import side_by_side
from studyframe.sinks.files import write_parquet
from studyframe.sources.dictionary_files import parse_upload_rows
from studyframe.workspace import materialize


def load_dictionaries(uploads: DataFrame, destination: str) -> LoadResult:
    """Write the rows of all valid ``uploads`` and quarantine invalid uploads with their rejection reason.

    Each table is a partition at ``destination/tables/table_name=<name>``. Headers vary between
    uploads, so each row stores its values as a map from header to string.
    """
    uploads = materialize(uploads, "dictionary-uploads")
    invalid_uploads = uploads.where("problem IS NOT NULL").drop("files")
    write_tasks = [
        partial(
            write_parquet,
            parse_upload_rows(uploads),
            f"{destination}/tables",
            partition_by=["table_name"],
        ),
        partial(write_parquet, invalid_uploads, f"{destination}/quarantine"),
    ]
    return LoadResult(*side_by_side(uploads.sparkSession, write_tasks))


def dictionary_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one of the four dictionary tables, pivoted to a string column per header found in any upload."""
    return pivot_all_cells(
        df.where(f"table_name = {literal(table_name)}").drop("table_name"), "headers"
    )
