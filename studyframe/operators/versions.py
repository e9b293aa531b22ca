"""Deduplicate the raw tables, which contain old versions and redelivered rows, to their current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from studyframe.operators.frames import aggregate, first_per_key

SUBJECT_KEY = ["study_key", "subject_key"]
FORM_KEY = ["study_key", "form_key"]
VARIABLE_KEY = [*FORM_KEY, "variable_name"]
RECORD_KEY = ["study_key", "record_id"]
VISIT_KEY = ["study_key", "visit_id"]
BATCH_KEY = ["study_key", "batch_id"]


def current_records(versions: DataFrame, predicate: str | None = None) -> DataFrame:
    """Return the latest version of each record, including deleted ones, optionally filtered by ``predicate``.

    ``predicate`` is pushed down to the scan, so only matching payloads are read and shuffled. An older
    version is never returned when the latest one does not match: a second scan, of only ids and
    timestamps, identifies the matches that have been superseded.
    """
    if predicate in (None, "TRUE"):
        return first_per_key(versions, ["record_id"], "date_modified DESC")
    version_timestamps = versions.selectExpr("record_id AS _id", "date_modified")
    latest_timestamps = aggregate(
        version_timestamps, ["_id"], _latest="max(date_modified)"
    )
    is_latest = expr("record_id = _id AND date_modified >= _latest")
    return current_records(versions.where(predicate)).join(
        latest_timestamps, is_latest, "left_semi"
    )


def get_current_records_by_ids(versions: DataFrame, record_ids: DataFrame) -> DataFrame:
    """Return ``current_records`` for the ``record_id`` values in ``record_ids``, filtering before ranking."""
    return current_records(
        versions.join(
            record_ids.select("record_id").distinct(), "record_id", "left_semi"
        )
    )


def live_records(versions: DataFrame, predicate: str | None = None) -> DataFrame:
    """Return ``current_records``, excluding those whose latest version is deleted."""
    return current_records(versions, predicate).where("deleted IS NOT TRUE")


def deduplicate_subjects(subjects: DataFrame) -> DataFrame:
    """Keep the first registration of each subject key in a study."""
    return first_per_key(subjects, SUBJECT_KEY, "ord, subject_id")


def deduplicate_variables(variables: DataFrame) -> DataFrame:
    """Keep the last definition of each variable name on a form."""
    return first_per_key(variables, VARIABLE_KEY, "ord DESC, variable_id DESC")
