"""Model training with holdout evaluation, and site monitoring."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studyframe.functions.quoting import literal
from studyframe.learning import metrics
from studyframe.learning.code_suggestions import CodeModel
from studyframe.learning.query_risk import RiskModel, with_label
from studyframe.learning.site_monitoring import (
    compute_site_tests_from_records,
    compute_site_tests,
    flag_outlier_sites,
)
from studyframe.operators.coding import get_current_codings
from studyframe.operators.frames import select_columns
from studyframe.operators.versions import live_records
from studyframe.sinks.files import write_parquet
from studyframe.sources.tables import StudyTables
from studyframe.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

# Hold out 20% of records from training to evaluate the code suggestions.
IS_HELD_OUT = "record_id % 5 = 0"
RISK_TRAINING_END = datetime(2024, 10, 1)


def _report_model_quality(metrics_df: DataFrame, output_dir: str) -> None:
    logger.info(
        "Model saved in %s; held-out quality: %s",
        output_dir,
        write_parquet(metrics_df, f"{output_dir}/quality").first(),
    )


def suggest_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the manual codings and suggest codes for the held-out 20%."""
    output_dir = scratch_folder(spark, "code-suggestions")
    codings = materialize(
        get_current_codings(StudyTables(spark, data_dir).pages()), "codings"
    )
    model = CodeModel.train(codings.where(f"NOT {IS_HELD_OUT}"), f"{output_dir}/model")
    holdout_df = codings.where(IS_HELD_OUT).withColumnRenamed("code", "actual_code")
    suggestions = write_parquet(model.suggest(holdout_df), f"{output_dir}/suggestions")
    _report_model_quality(
        metrics.compute_accuracy(suggestions, "actual_code", "suggested_code"),
        output_dir,
    )
    return select_columns(
        suggestions,
        "study_key record_id variable value actual_code suggested_code confidence",
    )


def predict_query_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on records created before October 2024 and predict which later records will receive a data query."""
    tables = StudyTables(spark, data_dir)
    output_dir = scratch_folder(spark, "query-risk")
    train_filter = f"date_created < {literal(RISK_TRAINING_END)}"
    queries = tables.raw("data_queries")
    model = RiskModel.train(
        tables.live_records(train_filter), queries, f"{output_dir}/model"
    )
    scores = with_label(
        model.score(tables.live_records(f"NOT {train_filter}")), queries
    )
    written_df = write_parquet(scores, f"{output_dir}/scores")
    _report_model_quality(
        metrics.compute_auc_and_brier(written_df, "was_queried", "risk"), output_dir
    )
    return select_columns(written_df, "record_id study_key form_key was_queried risk")


def detect_unusual_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sites, flagging within-study outliers in values, variance, missing data, entry timing or queries."""
    tables = StudyTables(spark, data_dir)
    return flag_outlier_sites(
        compute_site_tests(
            tables.live_records(), tables.visits(), tables.raw("data_queries")
        )
    )


def monitor_trial_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sites in the centrally monitored trials, flagging outliers in measurements or timing."""
    return flag_outlier_sites(
        compute_site_tests_from_records(
            live_records(StudyTables(spark, data_dir).raw("trial_records"))
        )
    )
