"""Senders that deliver write request messages."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studyframe.operators.frames import aggregate, with_columns
from studyframe.operators.requests import MESSAGE_KEY
from studyframe.operators.versions import BATCH_KEY
from studyframe.session import pickle_module_by_value
from studyframe.sinks.files import write_parquet
from studyframe.sinks.keyed_table import KeyedTable
from studyframe.workspace import materialize, scratch_folder

pickle_module_by_value(__name__)

_MESSAGE_SCHEMA = "study_key STRING, batch_id STRING, part BIGINT, request_count BIGINT, email_notify STRING"
RECEIPT_SCHEMA = f"{_MESSAGE_SCHEMA}, service_batch_id STRING"

Post = Callable[[dict[str, Any]], str | None]


class Sender(Protocol):
    """Delivers complete messages from the chunks produced by ``operators.requests.build_message_chunks``."""

    def send(self, chunks: DataFrame) -> Iterable[DataFrame]:
        """Send messages in waves. Each wave yields one persisted row per message: receipt columns and ``error``."""


class Outbox:
    """Writes messages to a folder that a gateway consumes. Resending a message is idempotent."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, folder, f"{_MESSAGE_SCHEMA}, chunk BIGINT, body STRING", MESSAGE_KEY
        )

    def send(self, chunks: DataFrame) -> Iterable[DataFrame]:
        """Upsert ``chunks`` atomically in a single wave."""
        written_chunks = self._table.upsert(chunks)
        messages = aggregate(
            written_chunks,
            [*MESSAGE_KEY, "email_notify"],
            request_count="sum(request_count)",
        )
        return [
            with_columns(
                messages, service_batch_id="string(NULL)", error="string(NULL)"
            )
        ]

    def messages(self) -> DataFrame:
        """Return the chunks of all messages delivered so far."""
        return self._table.read()


def _reassemble_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    rows = (row for batch in batches for row in batch.drop_columns("chunk").to_pylist())
    for _, group in groupby(rows, itemgetter(*MESSAGE_KEY)):
        chunks = list(group)
        yield chunks[0] | {
            "request_count": sum(chunk["request_count"] for chunk in chunks),
            "body": f"[{','.join(chunk['body'][1:-1] for chunk in chunks)}]",
        }


def _post_in_order(
    post: Post, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    receipts, failed_batch_key = [], None
    for message in _reassemble_messages(batches):
        batch_key = (message["study_key"], message["batch_id"])
        service_batch_id = None
        error = None
        if batch_key == failed_batch_key:
            error = "an earlier part was not delivered"
        else:
            try:
                service_batch_id = post(message)
            except OSError as exc:
                failed_batch_key, error = batch_key, repr(exc)
        receipts.append(
            message
            | {"body": None, "service_batch_id": service_batch_id, "error": error}
        )
    yield pa.RecordBatch.from_pylist(receipts, layout)


@dataclass(frozen=True)
class DirectSender:
    """Calls ``post(message)`` on the executors, with at most ``connections`` concurrent calls.

    ``post`` returns the service-assigned batch ID, or raises ``OSError`` to defer the batch to a later
    run. A single task posts the parts of each batch sequentially, because the service applies them in
    arrival order. Failed tasks are retried, so delivery is at-least-once; resuming an interrupted run
    resends at most one wave of about ``wave_size`` batches.
    """

    post: Post
    connections: int = 20
    wave_size: int = 2_000

    def send(self, chunks: DataFrame) -> Iterable[DataFrame]:
        """Post one wave per iteration. Receipts are materialized so reading them does not resend messages."""
        num_waves = math.ceil(
            chunks.select(*BATCH_KEY).distinct().count() / self.wave_size
        )
        if not num_waves:
            return
        bucketed = with_columns(
            chunks, wave=f"pmod(xxhash64({', '.join(BATCH_KEY)}), {num_waves})"
        ).hint("rebalance", "wave")
        queued = write_parquet(
            bucketed,
            scratch_folder(chunks.sparkSession, "send-queue"),
            partition_by=["wave"],
        )
        schema = StructType.fromDDL(f"{RECEIPT_SCHEMA}, error STRING")
        post_partition = partial(_post_in_order, self.post, to_arrow_schema(schema))
        for wave in range(num_waves):
            wave_chunks = (
                queued.where(f"wave = {wave}")
                .drop("wave")
                .repartition(self.connections, *BATCH_KEY)
            )
            receipts = wave_chunks.sortWithinPartitions(
                *MESSAGE_KEY, "chunk"
            ).mapInArrow(post_partition, schema)
            yield materialize(receipts, "send-answers")
