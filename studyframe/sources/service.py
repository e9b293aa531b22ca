"""Call the live service from the executors, in parallel and with retries."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timezone
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from studyframe.entities import ENTITIES, RECORDS, entity_named
from studyframe.operators.filters import Filter, merge_filters
from studyframe.operators.frames import with_columns, lookup_join
from studyframe.session import pickle_module_by_value
from studyframe.sources.http_api import build_filter_parameter
from studyframe.sources.listings import PULL_COLUMNS
from studyframe.sources.pages import parse_readable_pages
from studyframe.workspace import materialize

pickle_module_by_value(__name__)

# Takes one request row as a dict and returns the HTTP status and body, or raises OSError.
Transport = Callable[[dict[str, Any]], tuple[int, str | None]]

FILTER_COLUMNS = ("item_filter", "payload_filter")

_PAGES_PER_BLOCK = 10_000
_CALLS_PER_BATCH = 64
_REPLY_SCHEMA = (
    "attempt BIGINT, http_status BIGINT, fetched_at TIMESTAMP_NTZ, body STRING"
)
_REPLY_TYPES = {
    "attempt": pa.int64(),
    "http_status": pa.int64(),
    "fetched_at": pa.timestamp("us"),
    "body": pa.string(),
}


def _is_truncated(body: str | None) -> bool:
    """Return whether a response body starts like a JSON object but is not valid JSON."""
    try:
        if body and body.lstrip().startswith("{"):
            json.loads(body, parse_int=str)
    except json.JSONDecodeError:
        return True
    except RecursionError:
        pass
    return False


@dataclass(frozen=True)
class ServiceClient:
    """Client that sends requests through ``transport``, at most ``connections`` at a time.

    Network errors, truncated bodies and ``retry_statuses`` are retried with exponential backoff.
    """

    transport: Transport
    attempts: int = 3
    backoff_seconds: float = 1.0
    retry_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    connections: int = 20

    def call(self, requests: DataFrame, key_columns: list[str]) -> DataFrame:
        """Return one row per attempt, with the ``key_columns`` that identify the request and its response.

        Network errors have a null status. The requests are sent every time the result is evaluated, so
        materialize it before reusing it.
        """
        schema = StructType(
            [
                *(requests.schema[name] for name in key_columns),
                *StructType.fromDDL(_REPLY_SCHEMA),
            ]
        )

        def send_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in batched(enumerate(batch.to_pylist()), _CALLS_PER_BATCH):
                    row_indices, *response_columns = zip(
                        *(
                            (i, *response)
                            for i, request in chunk
                            for response in self._attempts(request)
                        )
                    )
                    output_batch = batch.select(key_columns).take(list(row_indices))
                    for (name, arrow_type), values in zip(
                        _REPLY_TYPES.items(), response_columns
                    ):
                        output_batch = output_batch.append_column(
                            name, pa.array(values, arrow_type)
                        )
                    yield output_batch

        return requests.repartition(self.connections, *key_columns).mapInArrow(
            send_requests, schema
        )

    def _attempts(self, request: dict[str, Any]) -> Iterator[tuple]:
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            try:
                status, body = self.transport({**request, "attempt": attempt})
            except OSError:
                status = body = None
            yield attempt, status, datetime.now(timezone.utc).replace(tzinfo=None), body
            if (
                status is not None
                and status not in self.retry_statuses
                and not _is_truncated(body)
            ):
                return


@dataclass(frozen=True)
class LiveService:
    """A page source backed by the live service.

    ``filters`` are keyed by entity name and pushed down to the service; ``payload_filter`` applies to record listings.
    A pull can add its own filters in ``FILTER_COLUMNS``, as strings in the service's syntax; both sets then apply.
    """

    caller: ServiceClient
    filters: Mapping[str, Filter] = field(default_factory=dict)
    payload_filter: Filter = field(default_factory=dict)

    def fetch(self, pulls: DataFrame) -> DataFrame:
        """Fetch all pages of ``pulls``, one row per attempt. ``page_id`` is the attempt number until they are landed.

        All first pages are fetched before the remaining pages, so that a long listing is distributed
        across all connections instead of being paginated sequentially by one task.
        """
        pulls = with_columns(
            pulls,
            **{name: "''" for name in FILTER_COLUMNS if name not in pulls.columns},
        )
        first_pages = materialize(
            self.fetch_pages(with_columns(pulls, page_no="0L")), "first-pages"
        )
        # Generate page numbers in blocks to keep the arrays small, even for very long listings.
        block_size = _PAGES_PER_BLOCK
        remaining_pages = (
            parse_readable_pages(first_pages)
            .where("page_count > 1")
            .selectExpr(
                "pull_id",
                "page_count",
                f"explode(sequence(1, page_count - 1, {block_size})) AS start",
            )
            .selectExpr(
                "pull_id",
                f"explode(sequence(start, least(start + {block_size}, page_count) - 1)) AS page_no",
            )
        )
        requests = lookup_join(remaining_pages, pulls, ["pull_id"], "inner")
        return first_pages.union(materialize(self.fetch_pages(requests), "later-pages"))

    def fetch_pages(self, requests: DataFrame) -> DataFrame:
        """Request one page per row, sending the entity's page size and the serialized filters."""
        transport = self.caller.transport
        page_sizes = {entity.endpoint: entity.page_size for entity in ENTITIES}
        filters = {
            entity_named(name).endpoint: merge_filters(spec, None)
            for name, spec in self.filters.items()
        }
        payload_filters = {
            RECORDS.endpoint: build_filter_parameter(
                self.payload_filter, exact_names=True
            )
        }

        def send_with_options(request: dict[str, Any]) -> tuple[int, str | None]:
            endpoint = request["endpoint"]
            form_filter = (
                {} if request["form_id"] is None else {"form_id": request["form_id"]}
            )
            base_filters = build_filter_parameter(
                filters.get(endpoint, {}) | form_filter
            ), payload_filters.get(endpoint)
            filter_params = {
                name: ";".join(filter(None, (text, request[name])))
                for name, text in zip(FILTER_COLUMNS, base_filters)
            }
            return transport(
                {**request, "page_size": page_sizes[endpoint], **filter_params}
            )

        key_columns = [*PULL_COLUMNS, "page_no"]
        responses = replace(self.caller, transport=send_with_options).call(
            requests, key_columns
        )
        return responses.selectExpr(
            "attempt AS page_id", *key_columns, "http_status", "fetched_at", "body"
        )
