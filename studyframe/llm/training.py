"""Distributed training of text classifiers by parameter mixing.

A bounded sample of the labelled documents is partitioned across learners. Each runs an online algorithm
on its partition in a single task, and the caller averages their parameters (Zinkevich et al., 2010).
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from studyframe.llm.tasks import text_slices, whole_text
from studyframe.workspace import materialize

# Maximum bytes of text a learner buffers. Larger partitions are processed one block at a time.
_BLOCK_BYTES = 2**26


class Learner(Protocol):
    """An online learning algorithm."""

    def learn(self, texts: pa.Array, labels: np.ndarray, progress: float) -> None:
        """Run one update step per text. ``progress`` goes from 0 to 1 across all epochs."""

    def parameters(self) -> dict[str, np.ndarray]:
        """Return the learned parameters."""


@dataclass(frozen=True)
class TrainingSchedule:
    """Sample size and epoch settings for training.

    ``max_rows`` caps the sample, which consists of the labelled rows with the smallest id hashes.
    Each learner gets about ``rows_per_learner`` rows and trains for ``passes`` epochs, or up to
    ``max_passes`` if needed to reach ``min_steps`` update steps.
    """

    max_rows: int
    rows_per_learner: int
    passes: int
    min_steps: int
    max_passes: int = 50
    seed: int = 0


def uniform_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Return the ``size`` rows of a materialized table with the smallest ``id`` hashes, adding the hash as ``draw``.

    Pre-filters to about twice the sample size so that each task does not shuffle its own top ``size`` rows.
    """
    fraction = min(1, (2 * size + 100) / max(df.count(), 1))
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64("id", lit(seed)), 1))
    return (
        hashed_df.where(col("draw") <= fraction * 2.0**63)
        .orderBy("draw", *df.columns)
        .limit(size)
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        if buffer and sum(chunk.nbytes for chunk in (*buffer, batch)) > _BLOCK_BYTES:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(batch)
    if buffer:
        yield buffer[0] if len(buffer) == 1 else pa.concat_batches(buffer)


def _train_on_block(
    learner: Learner, block: pa.RecordBatch, schedule: TrainingSchedule
) -> None:
    num_rows = block.num_rows
    num_epochs = min(
        max(schedule.passes, math.ceil(schedule.min_steps / num_rows)),
        schedule.max_passes,
    )
    row_slices = list(text_slices(block["text"]))
    for epoch in range(num_epochs):
        for rows in row_slices:
            learner.learn(
                block["text"][rows],
                block["label"][rows].to_numpy(),
                (epoch + rows.start / num_rows) / num_epochs,
            )


def train_learners(
    documents: DataFrame,
    labels: DataFrame,
    learner_factory: Callable[[], Learner],
    schedule: TrainingSchedule,
    *,
    id_col: str,
    text_col: str,
    label_col: str,
) -> list[dict[str, np.ndarray]]:
    """Train learners in parallel and return their parameters, or an empty list if no document is labelled.

    Null labels, labels other than 0 and 1, and labels without a matching document are ignored. If an id has
    multiple labels, the maximum is used. The result does not depend on how the inputs are partitioned.
    """
    labelled_df = materialize(
        labels.select(
            col(id_col).alias("id"), col(label_col).try_cast("int").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(documents.select(col(id_col).alias("id")), "id", "left_semi"),
        "labelled-ids",
    )
    sample_df = materialize(
        uniform_sample(labelled_df, schedule.max_rows, schedule.seed), "training-sample"
    )
    num_learners = math.ceil(sample_df.count() / schedule.rows_per_learner)
    if not num_learners:
        return []

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = None
        for block in _coalesce_batches(batches):
            learner = learner or learner_factory()
            _train_on_block(learner, block, schedule)
        if learner:
            yield pa.record_batch({"parameters": [pickle.dumps(learner.parameters())]})

    # Broadcast the sample (at most max_rows narrow rows) so that only the sampled texts are shuffled.
    training_df = (
        documents.select(col(id_col).alias("id"), col(text_col).alias("text"))
        .join(broadcast(sample_df), "id")
        .repartitionById(num_learners, pmod("draw", lit(num_learners)).cast("int"))
        .sortWithinPartitions("draw")
        .select(whole_text("text").alias("text"), "label")
    )
    return [
        pickle.loads(row.parameters)
        for row in training_df.mapInArrow(
            train_partition, "parameters BINARY"
        ).collect()
    ]
