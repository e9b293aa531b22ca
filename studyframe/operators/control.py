"""Control table for the daily extraction: one row per form and load date, with its extraction status."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from studyframe import entities
from studyframe.functions import coercion, json_text
from studyframe.functions.quoting import literal
from studyframe.operators.frames import aggregate, with_columns, first_per_key
from studyframe.operators.sequences import id_slice, id_slices, with_offset
from studyframe.sources.pages import filter_pages_by_date, extract_entity_values

FORM_ID = ["study_key", "form_id"]
FORM_DAY_KEY = [*FORM_ID, "load_date"]
IS_PENDING = "NOT disabled AND NOT extraction_status <=> 'SUCCESS'"

_DEFINITION_COLUMNS = ["form_key", "form_name", "form_type", "revision", "disabled"]

# Only used on inputs with one row per form and day, so partition size is bounded by the number of days.
_FORM_DATE_WINDOW = "OVER (PARTITION BY study_key, form_id ORDER BY load_date)"


def get_listed_forms(pages: DataFrame, load_date: date) -> DataFrame:
    """Return the last received version of each form listed by the service on ``load_date``."""
    parsers = {
        "form_id": lambda token: f"IF({json_text.is_integer(token)}, try_cast({token} AS BIGINT), NULL)",
        "form_key": json_text.text,
        "form_name": lambda token: f"IF({token} IS NULL, '', {json_text.text(token)})",
        "form_type": json_text.text,
        "revision": coercion.optional_integer,
        "disabled": lambda token: f"IF({token} = 'null', NULL, {coercion.flag(token)})",
        "date_created": coercion.optional_timestamp,
        "date_modified": coercion.optional_timestamp,
    }
    forms = extract_entity_values(
        filter_pages_by_date(pages, load_date), entities.FORMS, parsers
    ).where("form_id IS NOT NULL")
    return first_per_key(forms, FORM_ID, "page_id DESC, item_pos DESC").drop(
        "page_id", "item_pos"
    )


def get_pending_forms(control: DataFrame, load_date: date) -> DataFrame:
    """Return the rows for ``load_date`` that are explicitly enabled and not yet successfully extracted."""
    return control.where(f"load_date = {literal(load_date)} AND {IS_PENDING}")


def batch_pending_forms(
    control: DataFrame, load_date: date, batch_size: int = 20
) -> DataFrame:
    """Number pending rows across all studies in form ID order and assign them to batches."""
    pending = get_pending_forms(control, load_date)
    pending_count, min_id, max_id = aggregate(
        pending, [], n="count(*)", lowest="min(form_id)", highest="max(form_id)"
    ).first()
    slices = [
        *id_slices("form_id", max_id - min_id if pending_count else 0),
        f"struct(form_id, {id_slice('ord')})",
    ]
    return with_columns(
        with_offset(pending, "ahead", keys=[], order=["form_id", "ord"], slices=slices),
        position="ahead + 1",
        batch_num=f"ahead DIV {batch_size:d} + 1",
        pending_total=f"bigint({pending_count})",
    ).drop("ahead")


def _get_daily_snapshots(control: DataFrame) -> DataFrame:
    return first_per_key(control, FORM_DAY_KEY, "ord DESC")


def form_summary(control: DataFrame) -> DataFrame:
    """Count total, enabled and disabled forms, and enabled forms by type, per study and load date."""
    measures = _get_daily_snapshots(control).selectExpr(
        "study_key",
        "load_date",
        """stack(4, 'all', '', TRUE,
                    'enabled', '', NOT disabled,
                    'disabled', '', disabled,
                    'enabled_by_type', IF(NOT disabled, form_type, NULL), TRUE) AS (measure, form_type, counts)""",
    )
    return aggregate(
        measures.where("form_type IS NOT NULL"),
        ["study_key", "load_date", "measure", "form_type"],
        form_count="count_if(counts)",
    )


def build_definition_history(control: DataFrame) -> DataFrame:
    """Collapse daily snapshots into an SCD Type 2 history of each form's definition."""
    definition_sql = f"struct({', '.join(_DEFINITION_COLUMNS)})"
    flagged = with_columns(
        _get_daily_snapshots(control),
        changed=f"NOT {definition_sql} <=> lag({definition_sql}) {_FORM_DATE_WINDOW}",
    )
    versioned = with_columns(
        flagged,
        valid_from=f"max(IF(changed, load_date, NULL)) {_FORM_DATE_WINDOW}",
        next_snapshot=f"lead(load_date) {_FORM_DATE_WINDOW}",
    )
    return aggregate(
        versioned,
        [*FORM_ID, "valid_from", *_DEFINITION_COLUMNS],
        valid_to="max_by(next_snapshot, load_date)",
        snapshot_count="count(*)",
    ).select(*FORM_ID, "valid_from", "valid_to", *_DEFINITION_COLUMNS, "snapshot_count")


def find_failure_streaks(control: DataFrame) -> DataFrame:
    """Return each form's streaks of failed days with no success in between, and their recovery dates."""
    daily_status = aggregate(
        control.where("extraction_status IN ('SUCCESS', 'FAILED')"),
        FORM_DAY_KEY,
        succeeded="bool_or(extraction_status = 'SUCCESS')",
        error="max_by(error_message, ord)",
    )
    # Failed days that share the same next successful day belong to the same streak.
    with_recovery = with_columns(
        daily_status,
        recovered_on=f"lead(IF(succeeded, load_date, NULL)) IGNORE NULLS {_FORM_DATE_WINDOW}",
    )
    return aggregate(
        with_recovery.where("NOT succeeded"),
        [*FORM_ID, "recovered_on"],
        first_failed="min(load_date)",
        last_failed="max(load_date)",
        failed_days="count(*)",
        last_error="max_by(error, load_date)",
    ).select(
        *FORM_ID,
        "first_failed",
        "last_failed",
        "failed_days",
        "recovered_on",
        "last_error",
    )


def find_count_mismatches(control: DataFrame, records: DataFrame) -> DataFrame:
    """Return forms whose count in ``records`` differs from that reported by their latest successful extraction."""
    latest_successes = first_per_key(
        control.where("extraction_status = 'SUCCESS'"),
        FORM_ID,
        "load_date DESC, ord DESC",
    )
    actual_counts = aggregate(records, FORM_ID, held_count="count(*)")
    return (
        latest_successes.selectExpr(*FORM_DAY_KEY, "record_count AS reported_count")
        .join(actual_counts, FORM_ID, "full")
        .fillna(0, "held_count")
        .selectExpr("*", "held_count - coalesce(reported_count, 0) AS difference")
        .where("difference <> 0")
    )
