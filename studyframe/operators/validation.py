"""Validate records and write requests against the dictionary and the study's sites and subjects.

Checks add ``violations``: an array of ``rule``, ``variable_name`` and ``message`` structs, with the
most fundamental violation first. The array is empty for a valid row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from studyframe import entities
from studyframe.functions import coercion, json_text
from studyframe.functions.quoting import literal
from studyframe.functions.variable_types import is_valid_for_type
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    with_column_once,
    lookup_join,
)
from studyframe.operators.payloads import with_payload
from studyframe.operators.versions import FORM_KEY, SUBJECT_KEY, VARIABLE_KEY
from studyframe.sources.pages import extract_entity_objects

VIOLATIONS_TYPE = "ARRAY<STRUCT<rule STRING, variable_name STRING, message STRING>>"


def _violation_struct(
    rule: str, variable_name: str, template: str, *format_args: str
) -> str:
    message = f"format_string({literal(template)}, {', '.join(format_args)})"
    return f"named_struct('rule', '{rule}', 'variable_name', {variable_name}, 'message', {message})"


def _dictionary_violations_sql() -> str:
    unknown_form = _violation_struct(
        "unknown_form", "''", "Form %s has no variables in the dictionary", "form_key"
    )
    unknown_variable = _violation_struct(
        "unknown_variable",
        "name",
        "Variable '%s' is not on form %s",
        "name",
        "form_key",
    )
    missing_required = _violation_struct(
        "missing_required", "name", "Required variable '%s' is missing", "name"
    )
    wrong_type = _violation_struct(
        "wrong_type", "v.name", "Variable '%s' must be of type %s", "v.name", "v.type"
    )
    unknown_type = _violation_struct(
        "unknown_type",
        "v.name",
        "Variable '%s' has uncheckable type %s",
        "v.name",
        "v.type",
    )
    values = "transform(map_entries(payload), e -> struct(e.key AS name, e.value AS token, types[e.key] AS type))"
    checkable = f"filter({values}, v -> v.type IS NOT NULL AND v.token <> 'null')"
    type_checks = f"transform({checkable}, v -> struct(v.name, v.type, {is_valid_for_type('v.type', 'v.token')} AS accepted))"
    return f"""
        IF(types IS NULL, array({unknown_form}), concat(
            transform(array_except(map_keys(payload), map_keys(types)), name -> {unknown_variable}),
            transform(array_except(required, map_keys(payload)), name -> {missing_required}),
            transform(filter({type_checks}, v -> v.accepted IS NOT TRUE),
                      v -> IF(v.accepted IS NULL, {unknown_type}, {wrong_type}))))"""


def check_records(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Validate each payload against its form: known form and keys, required keys, then value types."""
    parsed = with_payload(lookup_join(records, catalog.forms(), FORM_KEY))
    return with_column_once(parsed, "violations", _dictionary_violations_sql()).select(
        *records.columns, "violations"
    )


def check_requests(requests: DataFrame, catalog: Catalog) -> DataFrame:
    """Apply ``check_records`` to requests, which may reference their form by id, and add ``resolved_form_key``."""
    form_key_lookup = catalog.form_keys.withColumnRenamed("form_key", "key_of_id")
    resolved = with_columns(
        lookup_join(requests, form_key_lookup, ["study_key", "form_id"]),
        given_form_key="form_key",
        form_key="coalesce(nullif(form_key, ''), key_of_id)",
    )
    checked = with_columns(
        check_records(resolved, catalog),
        resolved_form_key="form_key",
        form_key="given_form_key",
    )
    return checked.select(*requests.columns, "resolved_form_key", "violations")


def count_violations(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the number of violating records and their lowest record id per form, variable and rule.

    Violations depend only on a payload's shape: its keys and value types. Records are pre-aggregated
    by shape, so that each shape is shuffled and validated once however many records share it.
    """
    shape_sql = f"map_entries(transform_values(payload, (name, token) -> {json_text.type_placeholder('token')}))"
    shape_counts = aggregate(
        with_columns(with_payload(records), shape=shape_sql),
        [*FORM_KEY, "shape"],
        alike="count(*)",
        first_id="min(record_id)",
    )
    shape_payloads = with_columns(
        lookup_join(shape_counts, catalog.forms(), FORM_KEY),
        payload="map_from_entries(shape)",
    )
    violations = shape_payloads.selectExpr(
        *FORM_KEY, "alike", "first_id", f"inline({_dictionary_violations_sql()})"
    )
    return aggregate(
        violations,
        [*VARIABLE_KEY, "rule"],
        record_count="sum(alike)",
        first_record_id="min(first_id)",
    )


def get_listed_site_names(pages: DataFrame) -> DataFrame:
    """Extract the site names from each study's landed pages."""
    site_name_sql = json_text.string(coercion.field_token("fields", "site_name"))
    return extract_entity_objects(pages, entities.SITES).selectExpr(
        "study_key", f"{site_name_sql} AS site_name"
    )


def check_registrations(
    requests: DataFrame, sites: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Check that each registration references a known site and an existing subject.

    Messages refer to a request by its ``position`` in the batch.
    """
    known_sites = sites.selectExpr(
        "study_key", "site_name", "TRUE AS site_known"
    ).distinct()
    known_subjects = subjects.selectExpr(
        *SUBJECT_KEY, "TRUE AS subject_known"
    ).distinct()
    joined = lookup_join(
        lookup_join(requests, known_sites, ["study_key", "site_name"]),
        known_subjects,
        SUBJECT_KEY,
    )

    def build_reference_check(
        entity: str, column: str, field: str, not_found_template: str
    ) -> str:
        missing = _violation_struct(
            f"missing_{entity}", "''", f"Index %s: {field} is required", "position"
        )
        unknown = _violation_struct(
            f"unknown_{entity}",
            "''",
            f"Index %s: {not_found_template}",
            "position",
            column,
        )
        return f"CASE WHEN coalesce({column}, '') = '' THEN {missing} WHEN {entity}_known IS NULL THEN {unknown} END"

    site_check = build_reference_check(
        "site", "site_name", "siteName", "site '%s' not found"
    )
    subject_check = build_reference_check(
        "subject", "subject_key", "subjectKey", "subject with subjectKey %s not found"
    )
    return joined.selectExpr(
        *requests.columns,
        f"array_compact(array({site_check}, {subject_check})) AS violations",
    )
