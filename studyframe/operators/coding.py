"""Medical coding: dictionary codes manually assigned to reported events and medications."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from studyframe import entities
from studyframe.functions import coercion, json_text
from studyframe.functions.quoting import is_in, literal, literals
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.payloads import with_payload
from studyframe.operators.versions import RECORD_KEY, SUBJECT_KEY
from studyframe.sources.pages import extract_entity_values

CODING_KEY = [*RECORD_KEY, "variable"]

# Forms that report terms, mapped to the variable that holds the term.
EVENT_FORM = "AE"
TERM_VARIABLES = {EVENT_FORM: "event_term", "MEDS": "drug_name"}


def normalize_term(term_sql: str) -> str:
    """Return SQL that lowercases a reported term, trims it and collapses repeated spaces."""
    return f"trim(regexp_replace(lower({term_sql}), ' +', ' '))"


def get_current_codings(pages: DataFrame) -> DataFrame:
    """Return the latest coding for each record and variable, ignoring incomplete codings."""
    parsers = {
        **dict.fromkeys(["coding_id", "record_id"], coercion.optional_integer),
        **dict.fromkeys(
            ["variable", "value", "code", "dictionary_name"], json_text.text
        ),
    }
    codings = extract_entity_values(pages, entities.CODINGS, parsers).dropna()
    return first_per_key(
        codings, CODING_KEY, "coding_id DESC, page_id DESC, item_pos DESC"
    ).drop("page_id", "item_pos")


def build_coding_worklist(
    records: DataFrame,
    codings: DataFrame,
    term_variables: Mapping[str, str] = TERM_VARIABLES,
) -> DataFrame:
    """Return reported terms that are ``uncoded``, or ``stale`` because they changed after coding."""
    variable_map_sql = f"map_from_arrays(array({literals(term_variables)}), array({literals(term_variables.values())}))"
    term_records = with_columns(
        records.where(is_in("form_key", term_variables)),
        variable=f"{variable_map_sql}[form_key]",
    )
    terms = (
        with_payload(term_records)
        .selectExpr(*CODING_KEY, f"{json_text.string('payload[variable]')} AS term")
        .where("trim(term) <> ''")
    )
    return (
        terms.join(codings, CODING_KEY, "left")
        .where("NOT term <=> value")
        .selectExpr(
            "record_id",
            "study_key",
            "variable",
            "term",
            "IF(value IS NULL, 'uncoded', 'stale') AS problem",
            "value AS coded_value",
            "code",
        )
    )


def find_coding_conflicts(codings: DataFrame) -> DataFrame:
    """Return terms assigned multiple codes from the same dictionary, across all studies and versions."""
    term_key = ["dictionary_name", "term"]
    # Unpivot each coding so that counts by code and by study are computed in a single pass.
    counts = aggregate(
        with_columns(codings, term=normalize_term("value"))
        .where("term <> ''")
        .selectExpr(
            *term_key, "stack(2, TRUE, code, FALSE, study_key) AS (is_code, name)"
        ),
        [*term_key, "is_code", "name"],
        uses="count(*)",
    )
    return aggregate(
        counts,
        term_key,
        coding_count="sum(uses) FILTER (WHERE is_code)",
        code_count="count_if(is_code)",
        study_count="count_if(NOT is_code)",
        main_code="min_by(name, struct(-uses, name)) FILTER (WHERE is_code)",
        other_count="sum(uses) FILTER (WHERE is_code) - max(uses) FILTER (WHERE is_code)",
    ).where("code_count > 1")


def compute_event_incidence(
    records: DataFrame, codings: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Compute adverse event counts and the proportion of subjects affected, per study and code.

    Uncoded events are grouped under an empty-string code.
    """
    population = subjects.select(*SUBJECT_KEY).distinct()
    events = lookup_join(
        records.where(f"form_key = {literal(EVENT_FORM)}"),
        population,
        SUBJECT_KEY,
        "left_semi",
    )
    flagged_events = with_payload(events).selectExpr(
        *SUBJECT_KEY, "record_id", "payload['serious'] = 'true' AS serious"
    )
    codes = codings.where(f"variable = {literal(TERM_VARIABLES[EVENT_FORM])}").select(
        *RECORD_KEY, "code"
    )
    event_counts = aggregate(
        flagged_events.join(codes, RECORD_KEY, "left").fillna("", "code"),
        ["study_key", "code"],
        event_count="count(*)",
        serious_count="count_if(serious)",
        subject_count="count(DISTINCT subject_key)",
    )
    with_at_risk = lookup_join(
        event_counts,
        aggregate(population, ["study_key"], at_risk="count(*)"),
        ["study_key"],
        "inner",
    )
    return with_columns(with_at_risk, incidence="subject_count / at_risk").drop(
        "at_risk"
    )
