"""Persist the variable catalog and validate write requests against it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from studyframe.jobs.ingest import LoadResult
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import with_columns
from studyframe.operators.validation import check_requests
from studyframe.session import side_by_side
from studyframe.sinks.files import write_parquet


def refresh_catalog(definitions: DataFrame, folder: str) -> Catalog:
    """Rebuild the catalog from the variable ``definitions`` and overwrite the stored copy."""
    catalog = Catalog.from_definitions(definitions)
    writes = [
        partial(write_parquet, catalog.variables, f"{folder}/variables"),
        partial(write_parquet, catalog.form_keys, f"{folder}/form_keys"),
    ]
    return Catalog(*side_by_side(definitions.sparkSession, writes))


def load_catalog(spark: SparkSession, folder: str) -> Catalog:
    """Load the catalog that ``refresh_catalog`` last wrote to ``folder``."""
    return Catalog(
        spark.read.parquet(f"{folder}/variables"),
        spark.read.parquet(f"{folder}/form_keys"),
    )


def routed_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate requests and add ``route``: ``accepted`` if there are no violations, else ``quarantined``."""
    return with_columns(
        check_requests(requests, catalog),
        route="IF(size(violations) = 0, 'accepted', 'quarantined')",
    )


def validate_and_write_requests(
    requests: DataFrame, catalog: Catalog, destination: str
) -> LoadResult:
    """Write valid requests to ``route=accepted`` and invalid ones to ``route=quarantined``.

    Returns the valid requests, and one row per violation with its rule and a readable message.
    """
    written = write_parquet(
        routed_requests(requests, catalog), destination, partition_by=["route"]
    )
    violations = written.where("route = 'quarantined'").selectExpr(
        "request_id",
        "study_key",
        "batch_id",
        "resolved_form_key AS form_key",
        "inline(violations)",
    )
    return LoadResult(
        written.where("route = 'accepted'").select(*requests.columns), violations
    )
