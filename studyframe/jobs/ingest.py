"""Load landed pages into typed tables and quarantine invalid items and pages."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from studyframe.entities import USERS, Entity
from studyframe.operators.frames import with_columns
from studyframe.operators.normalize import (
    TIMESTAMP_FIELDS,
    normalize,
    reject_missing_ids,
    with_full_name,
)
from studyframe.session import side_by_side
from studyframe.sinks.files import write_parquet
from studyframe.sources.pages import (
    explode_items_with_errors,
    explode_page_items,
    filter_pages_by_entity,
)

# Identify the source of each row. Within a pull, page_no and item_pos give the listing order.
LINEAGE_COLUMNS = ["page_id", "item_pos", "pull_id", "page_no", "fetched_at"]

_QUARANTINE_DETAILS = """
    IF(rejection IS NULL, NULL, named_struct(
        'reason', coalesce(problem, rejection.reason),
        'field', rejection.field,
        'raw_text', coalesce(item, body)))"""


class RejectedItemError(ValueError):
    """Raised when a strict load encounters an invalid item or page."""


@dataclass(frozen=True)
class LoadResult:
    """The output of a load: the typed ``table`` and the ``quarantine`` of rejected items and pages."""

    table: DataFrame
    quarantine: DataFrame


def raise_if_rejected(rejected: DataFrame) -> None:
    """Raise ``RejectedItemError`` with an example row if ``rejected`` is not empty."""
    example = rejected.select("page_id", "item_pos", "reason", "field").first()
    if example:
        raise RejectedItemError(f"cannot load {example.asDict()}")


def load_entity(
    pages: DataFrame,
    entity: Entity,
    destination: str,
    *,
    include_inactive_users: bool = False,
    require_id: bool = False,
    integer_default: int = 0,
    strict: bool = False,
) -> LoadResult:
    """Load all ``entity`` items from landed pages without deduplicating, overwriting any previous load.

    The pages are parsed in one pass without a shuffle. Rows are written to the ``route=loaded`` and
    ``route=quarantined`` partitions of ``destination``, which are committed together.
    With ``require_id``, items without a valid id are also rejected. Empty or unparseable integers
    become ``integer_default``. With ``strict``, an unparseable integer or anything that would be
    quarantined raises before the previous load is modified.
    """
    items = explode_items_with_errors(filter_pages_by_entity(pages, entity))
    typed = normalize(
        items, entity.fields, integer_default=integer_default, strict_integers=strict
    )
    df = with_columns(
        reject_missing_ids(typed, entity.id_field) if require_id else typed,
        rejection=_QUARANTINE_DETAILS,
        route="IF(rejection IS NULL, 'loaded', 'quarantined')",
    ).select(*LINEAGE_COLUMNS, *entity.fields, "rejection", "route")
    if entity is USERS:
        df = with_full_name(df)
        if not include_inactive_users:
            df = df.where("rejection IS NOT NULL OR user_active_in_study")

    def get_quarantined(routed: DataFrame) -> DataFrame:
        return routed.where("route = 'quarantined'").selectExpr(
            *LINEAGE_COLUMNS, "study_key", "rejection.*"
        )

    if strict:
        raise_if_rejected(get_quarantined(df))
    written = write_parquet(df, destination, partition_by=["route"])
    return LoadResult(
        written.where("route = 'loaded'").drop("rejection", "route"),
        get_quarantined(written),
    )


def load_entities(
    pages: DataFrame, entities: Iterable[Entity], destination: str
) -> dict[str, LoadResult]:
    """Load several entities concurrently, each into ``destination/<entity name>``."""
    loads = {
        e.name: partial(load_entity, pages, e, f"{destination}/{e.name}")
        for e in entities
    }
    return dict(zip(loads, side_by_side(pages.sparkSession, loads.values())))


def quarantine_rejects(
    pages: DataFrame, destination: str, *, strict: bool = False
) -> DataFrame:
    """Validate the items of all entities and write the rejected ones with their raw text.

    With ``strict``, a rejected item raises ``RejectedItemError`` instead.
    """
    rejected = (
        normalize(explode_page_items(pages), TIMESTAMP_FIELDS)
        .where("rejection IS NOT NULL")
        .selectExpr(
            "page_id",
            "item_pos",
            "study_key",
            "endpoint",
            "rejection.*",
            "item AS raw_text",
        )
    )
    if strict:
        raise_if_rejected(rejected)
    return write_parquet(rejected, destination)
