"""Run streaming queries over all available data, resuming from the last checkpoint."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BatchHandler = Callable[[DataFrame, int], object]

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Start a query that processes all available data and then stops, tracking progress in ``checkpoint``."""
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def catch_up(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each new micro-batch and its id, blocking until all available data is processed.

    An unfinished micro-batch is replayed after a restart, so ``batch_handler`` must be idempotent.
    """
    start(
        stream.writeStream.outputMode(output_mode).foreachBatch(batch_handler),
        checkpoint,
    ).awaitTermination()


@contextmanager
def large_state(spark: SparkSession, stores: int | None = None) -> Iterator[None]:
    """Temporarily default streaming state to RocksDB rather than the heap, with ``stores`` state partitions.

    A stream's partition count is fixed by its first run. ``stores`` defaults to the session's shuffle
    partition count if explicitly set, otherwise to one per core.
    """
    previous_conf = {
        name: spark.conf.get(name, None)
        for name in (_STATE_STORE_PROVIDER_SETTING, _SHUFFLE_PARTITIONS_SETTING)
    }
    spark.conf.set(
        _STATE_STORE_PROVIDER_SETTING,
        previous_conf[_STATE_STORE_PROVIDER_SETTING] or _ROCKSDB_PROVIDER,
    )
    spark.conf.set(
        _SHUFFLE_PARTITIONS_SETTING,
        stores
        or previous_conf[_SHUFFLE_PARTITIONS_SETTING]
        or spark.sparkContext.defaultParallelism,
    )
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
