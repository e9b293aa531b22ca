"""Select records and entities: cohorts, lookups by id, previews and write targets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Row

from studyframe import entities
from studyframe.functions import coercion, json_text
from studyframe.operators.filters import Filter, filter_table, build_predicate
from studyframe.operators.frames import aggregate, with_columns, lookup_join
from studyframe.operators.versions import (
    SUBJECT_KEY,
    VISIT_KEY,
    current_records,
    deduplicate_subjects,
)
from studyframe.sources.pages import extract_entity_objects

WRITE_TARGET_COLUMNS = ("form_key", "site_name", "subject_key", "interval_name")


class NotFoundError(LookupError):
    """Raised when a lookup for a single row or value finds no match."""


def filter_to_cohort(
    records: DataFrame, subjects: DataFrame | None, visits: DataFrame | None
) -> DataFrame:
    """Filter records to ``subjects`` and to the ``visits`` that belong to them. Pass None to skip either filter."""
    if subjects is not None:
        subject_keys = subjects.select(*SUBJECT_KEY).distinct()
        records = lookup_join(records, subject_keys, SUBJECT_KEY, "left_semi")
        visits = (
            None
            if visits is None
            else lookup_join(visits, subject_keys, SUBJECT_KEY, "left_semi")
        )
    if visits is not None:
        records = lookup_join(
            records, visits.select(*VISIT_KEY).distinct(), VISIT_KEY, "left_semi"
        )
    return records


def cohort_records(
    record_versions: DataFrame,
    subjects: DataFrame,
    visits: DataFrame,
    *,
    subject_filter: Filter | None = None,
    visit_filter: Filter | None = None,
    record_filter: Filter | None = None,
) -> DataFrame:
    """Return the current records that match ``record_filter`` and belong to a matching subject and visit.

    Missing or empty filters are skipped. A visit matches only if its own subject does, but a
    record's subject and visit are checked independently.
    """
    return filter_to_cohort(
        current_records(
            record_versions, build_predicate(record_versions, record_filter)
        ),
        filter_table(subjects, subject_filter) if subject_filter else None,
        filter_table(visits, visit_filter) if visit_filter else None,
    )


def look_up_keys(
    requested_keys: DataFrame, table: DataFrame, flag_column: str = "found"
) -> DataFrame:
    """Left join the distinct ``requested_keys`` to ``table``, marking matches in the boolean ``flag_column``.

    All columns of ``requested_keys`` form the join key. ``table`` must have at most one row per key.
    """
    joined = requested_keys.distinct().join(
        with_columns(table, **{flag_column: "TRUE"}), requested_keys.columns, "left"
    )
    return with_columns(joined, **{flag_column: f"{flag_column} IS NOT NULL"})


def look_up_subjects(
    requested_keys: DataFrame, subjects: DataFrame, studies: DataFrame
) -> DataFrame:
    """Look up the subject's first registration and its study for each distinct (study key, subject key) pair.

    Keys are matched as exact strings. ``subject_found`` and ``study_found`` are independent of each other.
    """
    keys = requested_keys.where("subject_key <> ''").select(*SUBJECT_KEY)
    subject_details = look_up_keys(
        keys, deduplicate_subjects(subjects), "subject_found"
    )
    study_details = studies.selectExpr(
        "study_key", "study_id", "study_name", "TRUE AS study_found"
    )
    return with_columns(
        lookup_join(subject_details, study_details, ["study_key"]),
        study_found="study_found IS NOT NULL",
    )


def get_one(table: DataFrame, spec: Filter, order: Sequence[str] = ()) -> Row:
    """Return the first row matching ``spec``, sorted by ``order``, or raise ``NotFoundError``."""
    matches = filter_table(table, spec)
    row = (matches.orderBy(*order) if order else matches).first()
    if row is None:
        raise NotFoundError(f"nothing found for {dict(spec)}")
    return row


def get_by_id(
    table: DataFrame, entity: entities.Entity, study_key: str, entity_id: int | str
) -> Row:
    """Return the first listed row with ``entity_id`` in the given study, or raise ``NotFoundError``.

    Subjects and studies are looked up by key, which is always compared as a string.
    """
    spec = (
        {entity.key_field: str(entity_id)}
        if entity.key_field
        else {entity.id_field: entity_id}
    )
    order = [
        name
        for name in ("ord", "page_id", "item_pos", "item_no", entity.id_field)
        if name in table.columns
    ]
    return get_one(table, {"study_key": study_key} | spec, order)


def preview_records(records: DataFrame, rows_per_study: int = 5) -> DataFrame:
    """Return each study's first ``rows_per_study`` records by id, with ``position`` and ``total_records``.

    The rank filter runs map-side first, so each task emits at most ``rows_per_study`` rows per study.
    """
    ranked = with_columns(
        records,
        position="row_number() OVER (PARTITION BY study_key ORDER BY record_id)",
    )
    preview = with_columns(
        ranked.where(f"position <= {rows_per_study:d}"), position="bigint(position)"
    )
    return preview.join(
        aggregate(records, ["study_key"], total_records="count(*)"), "study_key"
    )


def find_write_targets(
    pages: DataFrame, subjects: DataFrame, intervals: DataFrame
) -> DataFrame:
    """Return the first eligible form, site, subject and interval for each ingested study, in listing order.

    Eligible targets for a test write are an enabled subject-record form, an active site, an active
    subject and an enabled interval. ``is_first_study`` marks the study listed first.
    """

    def field_token(name: str) -> str:
        return coercion.field_token("fields", name)

    def get_first_eligible(
        entity: entities.Entity, name: str, predicate: str
    ) -> DataFrame:
        candidates = extract_entity_objects(pages, entity).where(
            f"{json_text.is_string(field_token(name))} AND {predicate}"
        )
        first_value = (
            f"min_by({json_text.text(field_token(name))}, struct(page_id, item_pos))"
        )
        return aggregate(candidates, ["study_key"], **{name: first_value})

    is_eligible_form = f"{field_token('subject_record_report')} = 'true' AND NOT {field_token('disabled')} <=> 'true'"
    is_active_site = (
        f"lower({json_text.string(field_token('site_enrollment_status'))}) = 'active'"
    )
    active_subjects = subjects.where("lower(subject_status) = 'active'")
    enabled_intervals = intervals.where("disabled IS NOT TRUE")
    first_study = (
        pages.where("endpoint = 'studies'")
        .select("study_key", "page_id")
        .orderBy("page_id")
        .limit(1)
    )
    lookups = [
        first_study.selectExpr("study_key", "TRUE AS is_first_study"),
        get_first_eligible(entities.FORMS, "form_key", is_eligible_form),
        get_first_eligible(entities.SITES, "site_name", is_active_site),
        aggregate(
            active_subjects,
            ["study_key"],
            subject_key="min_by(subject_key, struct(ord, subject_id))",
        ),
        aggregate(
            enabled_intervals,
            ["study_key"],
            interval_name="min_by(interval_name, struct(ord, interval_id))",
        ),
    ]
    studies = pages.select("study_key").distinct()
    joined = reduce(
        lambda left, right: left.join(right, "study_key", "left"), lookups, studies
    )
    return with_columns(joined, is_first_study="is_first_study IS NOT NULL")


def get_write_target(targets: DataFrame, study_key: str, column: str) -> str:
    """Return a study's ``column`` value from ``find_write_targets``, or raise ``NotFoundError`` if there is none."""
    if column not in WRITE_TARGET_COLUMNS:
        raise ValueError(
            f"unknown starting point {column!r}; choose from {WRITE_TARGET_COLUMNS}"
        )
    value = get_one(targets, {"study_key": study_key})[column]
    if value is None:
        raise NotFoundError(f"study {study_key!r} has no usable {column}")
    return value
