"""Robust summary statistics for payload values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from studyframe.operators.frames import aggregate

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# A number further than this many robust standard deviations from the median is an outlier.
OUTLIER_DISTANCE = 4


def compute_robust_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the non-null fraction, median (``centre``) and normalized IQR (``scale``) of ``number`` per key.

    Quartiles are used because entry errors such as a misplaced decimal point would distort a mean. The
    scale is null when the IQR is zero, i.e. the middle half of the values are equal.
    """
    summary = aggregate(
        values,
        keys,
        number_share="count(number) / count(*)",
        quartiles="percentile_approx(number, array(0.25, 0.5, 0.75), 200)",
    )
    return summary.where("number_share > 0").selectExpr(
        *keys,
        "number_share",
        "quartiles[1] AS centre",
        f"nullif(quartiles[2] - quartiles[0], 0) / {_NORMAL_IQR} AS scale",
    )
