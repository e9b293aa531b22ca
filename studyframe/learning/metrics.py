"""Evaluation metrics for predictions. Each function returns a single-row DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe.operators.frames import aggregate
from studyframe.operators.sequences import with_offset


def compute_accuracy(predictions: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Compute the row count and the fraction of correct predictions."""
    return aggregate(
        predictions,
        [],
        row_count="count(*)",
        accuracy=f"avg(int({actual} <=> {predicted}))",
    )


def compute_auc_and_brier(
    predictions: DataFrame, label: str, probability: str
) -> DataFrame:
    """Compute the exact ROC AUC, with ties counting half, and the Brier score."""
    counts = aggregate(
        predictions,
        [probability],
        hits=f"count_if({label})",
        misses=f"count_if(NOT {label})",
    )
    ranked = with_offset(
        counts,
        "misses_below",
        keys=[],
        order=[probability],
        slices=[f"floor({probability} * 65536)"],
        weight="misses",
    )
    squared_error = f"hits * pow(1 - {probability}, 2) + misses * pow({probability}, 2)"
    return aggregate(
        ranked,
        [],
        positives="sum(hits)",
        negatives="sum(misses)",
        roc_area="try_divide(sum(hits * (misses_below + misses / 2)), double(sum(hits)) * sum(misses))",
        brier_score=f"sum({squared_error}) / sum(hits + misses)",
    )
