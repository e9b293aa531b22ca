"""Daily load: list the forms, extract the pending ones, stage their records and update the control table.

Each step is a single atomic upsert, and records are staged before their form is marked successful,
so an interrupted run can be restarted safely.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studyframe import entities
from studyframe.functions import coercion, json_text
from studyframe.functions.quoting import literal
from studyframe.operators.control import (
    FORM_DAY_KEY,
    FORM_ID,
    IS_PENDING,
    get_listed_forms,
    get_pending_forms,
)
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    with_column_once,
    first_per_key,
    lookup_join,
)
from studyframe.sinks.keyed_table import KeyedTable
from studyframe.sources.listings import LandedPages, Listings, read_listings
from studyframe.sources.pages import filter_pages_by_date, filter_pages_by_entity
from studyframe.sources.tables import SCHEMAS
from studyframe.workspace import materialize

_STAGING_SCHEMA = """
    load_date DATE, study_key STRING, form_id BIGINT, pull_id BIGINT, page_no BIGINT,
    raw_records ARRAY<STRING>, record_count BIGINT, extraction_timestamp TIMESTAMP_NTZ"""

_DELETED_TOKEN = json_text.member(json_text.members("item"), "deleted")
_IS_DELETED = json_text.evaluate_once(_DELETED_TOKEN, coercion.flag)
# Prefilter: only parse items that have a "deleted" value other than false, or a Unicode-escaped letter.
_MAY_BE_DELETED = (
    r"""item RLIKE r'"deleted"\s*+:\s*+(?!false)' OR item RLIKE r'\\u00[67]'"""
)
_IS_LIVE = (
    f"{json_text.is_object('item')} AND NOT (({_MAY_BE_DELETED}) AND {_IS_DELETED})"
)


def _filter_form_pages(pages: DataFrame) -> DataFrame:
    return filter_pages_by_entity(pages, entities.RECORDS).where("form_id IS NOT NULL")


class Warehouse:
    """The ``control`` and ``staging`` tables under ``folder``, both partitioned by load date.

    Staging has one row per listing page, with that page's non-deleted records as raw JSON in
    listing order. A large form is therefore split into many small rows, and an empty form has one row.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        date_key = ["load_date"]
        self.control = KeyedTable(
            spark,
            f"{folder}/control",
            SCHEMAS["forms_control"],
            [*date_key, "ord"],
            date_key,
        )
        self.staging = KeyedTable(
            spark,
            f"{folder}/staging",
            _STAGING_SCHEMA,
            [*date_key, *FORM_ID],
            date_key,
            present="raw_records IS NOT NULL",
        )

    def control_rows(self, day: date) -> DataFrame:
        """Return the control rows for one load date."""
        return self.control.read().where(f"load_date = {literal(day)}")

    def add_listed_forms(self, pages: DataFrame, day: date) -> DataFrame:
        """Insert a pending control row for each form listed on ``day`` that has none, and return the new rows.

        Their ``ord`` values are greater than all existing ones, but not necessarily consecutive.
        """
        new_forms = get_listed_forms(pages, day).join(
            self.control_rows(day).select(*FORM_ID).distinct(), FORM_ID, "left_anti"
        )
        max_ord = self.control.greatest("ord") or 0
        new_rows = with_columns(
            new_forms.sortWithinPartitions(*FORM_ID),
            ord=f"{max_ord + 1} + monotonically_increasing_id()",
            load_date=literal(day),
            extraction_status="'PENDING'",
            record_count="bigint(NULL)",
            last_extracted="CAST(NULL AS TIMESTAMP_NTZ)",
            error_message="string(NULL)",
        )
        return self.control.upsert(new_rows)

    def stage_all(self, pages: DataFrame) -> DataFrame:
        """Stage the latest pull for each form and day in ``pages``, replacing previously staged pulls.

        A form whose latest pull is incomplete is left with no rows for that day.
        """
        source = LandedPages(_filter_form_pages(pages))
        pulls = with_columns(source.pulls(), load_date="date(started_at)")
        listings = read_listings(
            source,
            materialize(first_per_key(pulls, FORM_DAY_KEY, "pull_id DESC"), "pulls"),
        )
        return self._stage(listings, listings.pulls()).where(self.staging.present)

    def extract_pending(self, pages: DataFrame, day: date) -> DataFrame:
        """Extract the pending forms that were pulled on ``day`` and return the updated control rows.

        A form whose pull is incomplete is marked ``FAILED`` and does not block the others.
        """
        return self._extract(get_pending_forms(self.control.read(), day), pages, day)

    def run_day(
        self,
        pages: DataFrame,
        day: date,
        pull_forms: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Run or resume the load for ``day``. Return per-study counts of this run's work and what remains.

        Pass ``pull_forms`` if the forms' records have not been landed yet. It is called with the
        pending forms and returns the pages that it landed for them.
        """
        existing = with_columns(self.control_rows(day), step="'earlier'")
        control_rows = existing.unionByName(
            with_columns(self.add_listed_forms(pages, day), step="'added'")
        )
        pending = get_pending_forms(control_rows, day).drop("step")
        attempted = self._extract(
            pending, pull_forms(pending) if pull_forms else pages, day
        )
        is_control_row = "step IN ('earlier', 'added')"
        per_form = aggregate(
            control_rows.unionByName(with_columns(attempted, step="extraction_status")),
            FORM_ID,
            control_rows=f"count_if({is_control_row})",
            added_rows="count_if(step = 'added')",
            extracted_rows="count_if(step = 'SUCCESS')",
            failed_rows="count_if(step = 'FAILED')",
            remaining_rows=f"count_if({is_control_row} AND {IS_PENDING}) - count_if(step = 'SUCCESS')",
            staged_records="max(IF(step = 'SUCCESS', record_count, 0))",
        )
        return aggregate(
            per_form,
            ["study_key"],
            **{name: f"sum({name})" for name in per_form.columns[len(FORM_ID) :]},
        )

    def _extract(self, pending: DataFrame, pages: DataFrame, day: date) -> DataFrame:
        if pending.isEmpty():
            return pending
        form_pages = _filter_form_pages(pages)
        pending_pages = filter_pages_by_date(form_pages, day).join(
            pending, FORM_ID, "left_semi"
        )
        latest_pulls = materialize(
            aggregate(pending_pages, FORM_ID, pull_id="max(pull_id)"), "pulls"
        )
        listings = LandedPages(LandedPages(form_pages).fetch(latest_pulls)).read_all()
        pulls = materialize(
            with_columns(listings.pulls(), load_date=literal(day)), "pull-outcomes"
        )
        counts = aggregate(
            self._stage(listings, pulls), FORM_ID, record_count="sum(record_count)"
        )
        outcomes = pulls.join(counts, FORM_ID).selectExpr(
            *FORM_ID,
            "record_count",
            "IF(complete, 'SUCCESS', 'FAILED') AS extraction_status",
            "ended_at AS last_extracted",
            """IF(complete, NULL, format_string('Pull %s is incomplete: %s of %s pages are readable',
                                                pull_id, pages_received, pages_needed)) AS error_message""",
        )
        base_rows = pending.drop(*outcomes.columns[len(FORM_ID) :])
        return self.control.upsert(lookup_join(base_rows, outcomes, FORM_ID, "inner"))

    def _stage(self, listings: Listings, pulls: DataFrame) -> DataFrame:
        """Replace the staged rows for the forms in ``pulls``. An incomplete pull produces one row without records."""
        metadata = pulls.selectExpr(
            "pull_id",
            "load_date",
            "ended_at AS extraction_timestamp",
            "complete",
            *FORM_ID,
        )
        pages = lookup_join(
            listings.received_pages(),
            metadata.where("complete").drop(*FORM_ID),
            ["pull_id"],
            "inner",
        )
        filtered = with_column_once(
            pages, "raw_records", f"filter(items, item -> {_IS_LIVE})"
        )
        df = with_columns(
            filtered, record_count="bigint(size(raw_records))"
        ).unionByName(metadata.where("NOT complete"), True)
        return self.staging.upsert(
            df.sortWithinPartitions("load_date", "form_id", "page_no")
        )
