"""Run the range checks that studies upload with their data dictionary, such as ``pulse > 120``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.operators.filters import OPERATORS
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    lookup_join,
    select_columns,
)
from studyframe.operators.payloads import explode_payload
from studyframe.operators.versions import FORM_KEY, VARIABLE_KEY
from studyframe.sinks.files import write_parquet
from studyframe.sources.dictionary_files import read_latest_upload_rows
from studyframe.workspace import materialize

_RULE_KEY = ["study_key", "rule_no"]
_COMPARISON = rf"^ ({'|'.join(OPERATORS)}) (-?[0-9]+(?:\.[0-9]+)?)\z"


@dataclass(frozen=True)
class EditCheckRun:
    """Edit check results: the written ``findings`` (one per record and triggered rule) and per-rule ``outcomes``."""

    findings: DataFrame
    outcomes: DataFrame


def parse_uploaded_rules(files: DataFrame) -> DataFrame:
    """Parse the business rules in each study's latest usable dictionary, with ``rule_no`` starting at 1.

    A rule is ``usable`` if it consists of its variable name, an ``operator`` and a ``bound``,
    separated by single spaces.
    """
    headers = {
        "form_key": "Form Key",
        "variable_name": "Variable Name",
        "rule": "Rule",
        "message": "Message",
    }
    rules = read_latest_upload_rows(
        files, "BUSINESS_LOGIC.csv", **headers
    ).withColumnRenamed("row_no", "rule_no")
    starts_with_variable = "variable_name <> '' AND startswith(rule, variable_name)"
    comparison = (
        f"IF({starts_with_variable}, substring(rule, length(variable_name) + 1), '')"
    )
    return with_columns(
        rules,
        usable=f"{comparison} RLIKE r'{_COMPARISON}'",
        operator=f"regexp_extract({comparison}, r'{_COMPARISON}', 1)",
        bound=f"regexp_extract({comparison}, r'{_COMPARISON}', 2)",
    )


def _trigger_condition() -> str:
    """Build the SQL predicate for a triggered rule. Compare as doubles, or as decimals if the doubles are equal."""

    def build_when_clause(operator: str) -> str:
        approx, exact = (
            f"try_cast(token AS {t}) {operator} try_cast(bound AS {t})"
            for t in ("DOUBLE", "DEC(38, 19)")
        )
        return f"WHEN '{operator}' THEN coalesce(IF(double(token) = double(bound), {exact}, NULL), {approx})"

    return f"CASE operator {' '.join(map(build_when_clause, OPERATORS))} END"


def run_edit_checks(
    records: DataFrame, rules: DataFrame, destination: str
) -> EditCheckRun:
    """Evaluate the usable ``rules`` against ``records`` and write the findings, overwriting previous ones.

    A record is checked only if the rule's variable is a JSON number; numeric strings and booleans are skipped.
    Payloads are parsed once, and only for forms that have rules. Only the checked values are materialized.
    """
    rules = materialize(rules, "edit-checks")
    usable_rules = rules.where("usable")
    rule_variables = aggregate(
        usable_rules, FORM_KEY, watched="collect_set(variable_name)"
    )
    values = explode_payload(lookup_join(records, rule_variables, FORM_KEY, "inner"))
    numeric_values = values.where(
        f"{json_text.is_number('token')} AND array_contains(watched, variable_name)"
    )
    checked = materialize(
        numeric_values.select(*VARIABLE_KEY, "record_id", "subject_key", "token"),
        "checked-values",
    )
    triggered = lookup_join(checked, usable_rules, VARIABLE_KEY, "inner").where(
        _trigger_condition()
    )
    columns = (
        "study_key rule_no record_id subject_key form_key variable_name rule message"
    )
    findings = write_parquet(
        select_columns(triggered, columns, value="token"), destination
    )
    checked_counts = with_columns(
        aggregate(checked, VARIABLE_KEY, checked_count="count(*)"), usable="TRUE"
    )
    triggered_counts = aggregate(
        findings,
        _RULE_KEY,
        triggered_count="count(*)",
        first_record_id="min(record_id)",
    )
    outcomes = lookup_join(rules, checked_counts, ["usable", *VARIABLE_KEY]).join(
        triggered_counts, _RULE_KEY, "left"
    )
    return EditCheckRun(
        findings, outcomes.fillna(0, ["checked_count", "triggered_count"])
    )
