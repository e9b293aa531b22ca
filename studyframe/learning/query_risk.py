"""Predict which records will receive a data query, so that monitors can prioritize them.

The model is multiplicative: a base query rate times relative risks for the record's form, its data
quality features and its site. Each factor is the ratio of observed to expected queries given the
preceding factors, shrunk towards 1 where data is sparse. Fitting takes one aggregation of the
records, and unseen levels default to a factor of 1.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from studyframe.functions import json_text
from studyframe.learning.norms import OUTLIER_DISTANCE, compute_robust_stats
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.payloads import explode_payload, with_payload
from studyframe.operators.versions import FORM_KEY, RECORD_KEY
from studyframe.sinks.files import write_parquet
from studyframe.workspace import materialize

_FACTORS = {
    "form": ["form_key"],
    "looks": ["finding", "unfinished", "edited"],
    "site": ["study_key", "site"],
}
_VARIABLE_KEY = ["form_key", "variable_name"]
# Smoothing pseudocount added to both the observed and expected queries of every factor.
_PRIOR_QUERIES = 3

# Anomaly code for a single value, ordered by severity so that max() gives a record's most severe finding.
_FINDING = f"""
    CASE WHEN token IS NULL THEN 1
         WHEN token = 'null' THEN 2
         WHEN {json_text.is_blank('token')} THEN 5
         WHEN number IS NULL AND number_share > 0.8 OR number IS NOT NULL AND number_share < 0.2 THEN 4
         WHEN abs(number - centre) > {OUTLIER_DISTANCE} * scale THEN 3 ELSE 0 END"""


def with_label(records: DataFrame, queries: DataFrame) -> DataFrame:
    """Add ``was_queried``: whether any data query was raised on the record."""
    queried = (
        queries.where("record_id IS NOT NULL")
        .selectExpr(*RECORD_KEY, "TRUE AS was_queried")
        .distinct()
    )
    return records.join(queried, RECORD_KEY, "left").fillna(False, "was_queried")


def _build_features(records: DataFrame, value_stats: DataFrame) -> DataFrame:
    enriched = with_columns(
        with_payload(records),
        site="coalesce(site_id, 0)",
        unfinished="lower(record_status) <=> 'record incomplete'",
        edited="date_modified > date_created",
    )
    record_columns = ["record_id", *FORM_KEY, "site", "unfinished", "edited"]
    values = enriched.selectExpr(
        *record_columns, "explode_outer(payload) AS (variable_name, token)"
    )
    values_with_stats = lookup_join(
        with_columns(values, number=json_text.number("token")),
        value_stats,
        _VARIABLE_KEY,
    )
    return aggregate(values_with_stats, record_columns, finding=f"max({_FINDING})")


def _apply_risk_factor(df: DataFrame, name: str, factor: DataFrame) -> DataFrame:
    joined = lookup_join(df, factor, _FACTORS[name])
    return with_columns(joined, expected="expected * coalesce(relative_risk, 1)").drop(
        "relative_risk"
    )


@dataclass(frozen=True)
class RiskModel:
    """Query risk model: a base rate, payload value statistics and one lookup table per risk factor."""

    base_rate: float
    norms: DataFrame
    factors: Mapping[str, DataFrame]

    @classmethod
    def train(cls, records: DataFrame, queries: DataFrame, folder: str) -> RiskModel:
        """Train on ``records`` and only the queries raised on them, and save the model in ``folder``."""
        values = with_columns(
            explode_payload(records), number=json_text.number("token")
        )
        value_stats = write_parquet(
            compute_robust_stats(values, _VARIABLE_KEY), f"{folder}/norms"
        )
        factor_columns = [column for columns in _FACTORS.values() for column in columns]
        labelled = with_label(_build_features(records, value_stats), queries)
        counts = aggregate(
            labelled, factor_columns, size="count(*)", observed="count_if(was_queried)"
        )
        strata = materialize(counts, "risk-cells")
        overall = aggregate(
            strata,
            [],
            base_rate="(coalesce(sum(observed), 0) + 1) / (coalesce(sum(size), 0) + 2)",
        )
        base_rate = write_parquet(overall, f"{folder}/overall").first().base_rate
        fitted = with_columns(strata, expected=f"size * {base_rate}D")
        factors = {}
        for name, columns in _FACTORS.items():
            ratio = f"(sum(observed) + {_PRIOR_QUERIES}) / (sum(expected) + {_PRIOR_QUERIES})"
            factors[name] = write_parquet(
                aggregate(fitted, columns, relative_risk=ratio), f"{folder}/{name}"
            )
            fitted = _apply_risk_factor(fitted, name, factors[name])
        return cls(base_rate, value_stats, factors)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        """Load the model saved in ``folder``."""
        tables = {
            name: spark.read.parquet(f"{folder}/{name}")
            for name in ("overall", "norms", *_FACTORS)
        }
        return cls(tables.pop("overall").first().base_rate, tables.pop("norms"), tables)

    def score(self, records: DataFrame) -> DataFrame:
        """Return each record's ``risk``: the probability that it receives at least one query."""
        scored = with_columns(
            _build_features(records, self.norms), expected=f"{self.base_rate}D"
        )
        for name, factor in self.factors.items():
            scored = _apply_risk_factor(scored, name, factor)
        return scored.selectExpr("record_id", *FORM_KEY, "-expm1(-expected) AS risk")
