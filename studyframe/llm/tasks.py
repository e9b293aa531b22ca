"""Helpers for running vectorized UDFs over text columns in bounded memory and broadcasting models to them."""

import pickle
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Vectorized code uses tens of bytes of memory per byte of text and is fastest when that fits in the CPU cache.
SLICE_BYTES = 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle so that its class definition is included."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and caches it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(model))


def whole_text(column: Column | str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. An oversized row gets its own slice."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets,
                    end_offsets[start] - sizes[start] + max_size,
                    side="right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def text_slices(*texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``max_bytes`` across the given text columns, without splitting any text."""
    return slices(
        sum(pc.binary_length(column).to_numpy().astype(np.int64) for column in texts),
        max_bytes,
    )


def apply_text_udf(
    func: Callable[..., Mapping[str, object] | np.ndarray | pa.Array],
    return_type: str,
    *columns: Column | str
) -> Column:
    """Apply ``func`` to Arrow arrays of complete texts and return a column of SQL type ``return_type``.

    ``func`` returns one array, or one array per field for a struct. Only the text columns are sent to Python.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values: object, dtype: pa.DataType) -> pa.Array:
        if isinstance(values, Mapping):
            return pa.StructArray.from_arrays(
                [to_arrow_array(values[f.name], f.type) for f in dtype],
                fields=list(dtype),
            )
        return (values if isinstance(values, pa.Array) else pa.array(values)).cast(
            dtype
        )

    def process_batch(*texts: pa.Array) -> pa.Array:
        chunks = [
            to_arrow_array(func(*(column[rows] for column in texts)), arrow_type)
            for rows in text_slices(*texts)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    return arrow_udf(process_batch, spark_type).asNondeterministic()(
        *map(whole_text, columns)
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a size. Does not affect results."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(8 * SLICE_BYTES))
