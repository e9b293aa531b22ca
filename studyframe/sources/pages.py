"""Parse landed responses from the service's paginated listings.

A response body is an envelope with ``metadata``, ``pagination`` and the listed items in ``data``.
A page is *readable* if its status is 200 and its body is one well-formed JSON object. No items are
extracted from other pages.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame

from studyframe.entities import Entity
from studyframe.functions import coercion, json_text, timestamps
from studyframe.functions.json_text import member, members, evaluate_once
from studyframe.functions.naming import camel_case
from studyframe.functions.quoting import literal
from studyframe.operators.frames import with_columns, with_column_once

PAGE_COLUMNS = [
    "page_id",
    "pull_id",
    "study_key",
    "endpoint",
    "form_id",
    "page_no",
    "fetched_at",
]

_IS_WELL_FORMED = json_text.is_valid_object("body")
_ITEMS = json_text.elements(member("envelope", "data"))
_PAGINATION = members(member("envelope", "pagination"))
_PAGE_ERROR = "CASE WHEN NOT http_status <=> 200 THEN 'http_error' WHEN envelope IS NULL THEN 'malformed' END"


def _with_envelope(pages: DataFrame) -> DataFrame:
    return with_column_once(
        pages,
        "envelope",
        f"IF({_IS_WELL_FORMED}, {json_text.object_members('body')}, NULL)",
    )


def filter_pages_by_entity(pages: DataFrame, entity: Entity) -> DataFrame:
    """Return the pages from the endpoint of ``entity``."""
    return pages.where(f"endpoint = {literal(entity.endpoint)}")


def filter_pages_by_date(pages: DataFrame, fetch_date: date) -> DataFrame:
    """Return the pages fetched on ``fetch_date``."""
    return pages.where(timestamps.within_days("fetched_at", fetch_date, fetch_date))


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Extract each page's outcome, service status, error, pagination metadata and item count."""
    parsed = with_columns(
        _with_envelope(pages),
        metadata=members(member("envelope", "metadata")),
        paging=_PAGINATION,
    )
    column_exprs = {
        "status": evaluate_once(member("metadata", "status"), coercion.text),
        "error_code": evaluate_once(member("error", "code"), coercion.text),
        "error_message": evaluate_once(member("error", "message"), coercion.text),
        "current_page": evaluate_once(
            member("paging", "currentPage"), coercion.integer
        ),
        "total_pages": evaluate_once(member("paging", "totalPages"), coercion.integer),
        "total_elements": evaluate_once(
            member("paging", "totalElements"), coercion.integer
        ),
        "item_count": f"bigint(coalesce(json_array_length({member('envelope', 'data')}), size({_ITEMS})))",
    }
    return with_columns(parsed, error=members(member("metadata", "error"))).selectExpr(
        "page_id",
        "pull_id",
        "study_key",
        "endpoint",
        f"coalesce({_PAGE_ERROR}, 'ok') AS outcome",
        *(
            f"IF(envelope IS NULL, NULL, {expr}) AS {name}"
            for name, expr in column_exprs.items()
        ),
    )


def parse_readable_pages(pages: DataFrame) -> DataFrame:
    """Return the readable pages with their ``items`` and the listing's reported ``page_count``."""
    readable_pages = _with_envelope(pages.where("http_status = 200")).where(
        "envelope IS NOT NULL"
    )
    return with_columns(readable_pages, paging=_PAGINATION, items=_ITEMS).selectExpr(
        *PAGE_COLUMNS,
        f"greatest({evaluate_once(member('paging', 'totalPages'), coercion.integer)}, 1) AS page_count",
        "size(items) AS item_count",
        "items",
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode readable pages into one row per item, with a 0-based ``item_pos`` and the ``item`` JSON token."""
    parsed = _with_envelope(pages.where("http_status = 200"))
    items = parsed.selectExpr(
        *PAGE_COLUMNS, f"posexplode({_ITEMS}) AS (item_pos, item)"
    )
    return with_columns(items, item_pos="CAST(item_pos AS BIGINT)")


def explode_items_with_errors(pages: DataFrame) -> DataFrame:
    """Like ``explode_page_items``, but also emit ``problem`` and ``body`` per unreadable page in the same pass."""
    exploded = (
        with_columns(
            _with_envelope(pages),
            problem=_PAGE_ERROR,
            body=f"IF({_PAGE_ERROR} IS NULL, NULL, body)",
        )
        .selectExpr(
            "*",
            f"posexplode(IF(problem IS NULL, {_ITEMS}, array(NULL))) AS (item_pos, item)",
        )
        .select(*PAGE_COLUMNS, "problem", "body", "item_pos", "item")
    )
    return with_columns(
        exploded, item_pos="IF(problem IS NULL, CAST(item_pos AS BIGINT), NULL)"
    )


def with_fields(items: DataFrame) -> DataFrame:
    """Add ``fields``, a map from each item's keys to their JSON tokens. The map is empty for non-object items."""
    return with_column_once(items, "fields", members("item"))


def extract_entity_objects(pages: DataFrame, entity: Entity) -> DataFrame:
    """Extract the JSON objects and their ``fields`` from the readable pages of ``entity``."""
    return with_fields(
        explode_page_items(filter_pages_by_entity(pages, entity)).where(
            json_text.is_object("item")
        )
    )


def extract_entity_values(
    pages: DataFrame, entity: Entity, readers: Mapping[str, Callable[[str], str]]
) -> DataFrame:
    """Return each object's source position and one column per reader, parsed from the matching camelCase key."""
    exprs = (
        f"'{name}', {evaluate_once(member('fields', camel_case(name)), reader)}"
        for name, reader in readers.items()
    )
    return extract_entity_objects(pages, entity).selectExpr(
        "study_key",
        "page_id",
        "item_pos",
        f"inline(array(named_struct({', '.join(exprs)})))",
    )
