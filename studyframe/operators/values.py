"""Analysis views of payload values: typed, decoded, compared with baseline, and profiled."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from studyframe.functions import json_text
from studyframe.functions.variable_types import storage_kind
from studyframe.operators.catalog import Catalog
from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.payloads import explode_payload, with_payload
from studyframe.operators.versions import FORM_KEY, SUBJECT_KEY, VARIABLE_KEY
from studyframe.sources.dictionary_files import read_latest_file_rows
from studyframe.workspace import materialize

# A HyperLogLog sketch with 2**15 buckets has a standard error of 0.6 percent.
_DISTINCT_SKETCH_BITS = 15
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


class PayloadField(NamedTuple):
    """The path of a payload value, and the ``json_text`` reader that converts it to its type."""

    path: Sequence[str]
    read: Callable[[str], str]


def with_typed_fields(
    records: DataFrame, fields: Mapping[str, PayloadField]
) -> DataFrame:
    """Add a typed column per field. Values that are missing or of another JSON type become null."""

    def build_token_sql(path: Sequence[str]) -> str:
        parent = (
            json_text.evaluate_once(build_token_sql(path[:-1]), json_text.members)
            if len(path) > 1
            else "payload"
        )
        return json_text.member(parent, path[-1])

    typed_exprs = {
        name: json_text.evaluate_once(build_token_sql(field.path), field.read)
        for name, field in fields.items()
    }
    return with_columns(with_payload(records), **typed_exprs).drop("payload")


def extract_typed_values(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per declared, non-null payload value, stored in the column for its dictionary type.

    A value that does not match its type is never coerced or parsed; its ``converted`` flag is false.
    """
    values = with_columns(
        explode_payload(lookup_join(records, catalog.forms(), FORM_KEY, "inner")),
        declared_type="types[variable_name]",
    )
    declared_values = with_columns(
        values.where("declared_type IS NOT NULL AND token <> 'null'"),
        kind=storage_kind("declared_type"),
        number=json_text.number("token"),
    )
    typed_exprs = {
        "number_value": "IF(kind = 'number' OR kind = 'integer' AND number = rint(number), number, NULL)",
        "boolean_value": f"IF(kind = 'boolean', {json_text.boolean('token')}, NULL)",
        "date_value": f"IF(kind = 'date', {json_text.calendar_date('token')}, NULL)",
        "text_value": f"IF(kind = 'text', {json_text.text('token')}, NULL)",
    }
    is_converted = " OR ".join(f"{name} IS NOT NULL" for name in typed_exprs)
    return with_columns(declared_values, **typed_exprs).selectExpr(
        "record_id",
        "variable_name",
        *FORM_KEY,
        *typed_exprs,
        f"{is_converted} AS converted",
    )


def get_uploaded_choices(files: DataFrame) -> DataFrame:
    """Return the options in each study's latest uploaded choice list, keeping the last of any duplicates."""
    choices = read_latest_file_rows(
        files,
        "CHOICES.csv",
        form_key="Form Key",
        variable_name="Variable Name",
        choice_value="Choice Value",
        choice_text="Choice Text",
    )
    return aggregate(
        choices,
        [*VARIABLE_KEY, "choice_value"],
        choice_text="max_by(choice_text, row_no)",
    )


def decode_choices(records: DataFrame, choices: DataFrame) -> DataFrame:
    """Return every non-null answer to a variable with choices, with the matching ``choice_text`` if any."""
    coded_variables = aggregate(choices, FORM_KEY, coded="collect_set(variable_name)")
    answers = (
        explode_payload(lookup_join(records, coded_variables, FORM_KEY, "inner"))
        .where("array_contains(coded, variable_name) AND token <> 'null'")
        .selectExpr(
            "record_id", *VARIABLE_KEY, f"{json_text.text('token')} AS choice_value"
        )
    )
    return lookup_join(answers, choices, [*VARIABLE_KEY, "choice_value"])


def compute_changes_from_baseline(
    records: DataFrame, visits: DataFrame, baseline_interval: str = "Baseline"
) -> DataFrame:
    """Return each subject's post-baseline numeric measurements, with the baseline value and the change.

    If a form and variable have several baselines, use the latest visit, breaking ties by highest record id.
    """
    visit_key = [*SUBJECT_KEY, "visit_id"]
    series_key = [*SUBJECT_KEY, "form_key", "variable_name"]
    dated_visits = visits.where("visit_date IS NOT NULL").select(
        *visit_key, "interval_name", "visit_date"
    )
    measurements = materialize(
        explode_payload(lookup_join(records, dated_visits, visit_key, "inner"))
        .where(json_text.is_number("token"))
        .selectExpr(
            "record_id",
            *series_key,
            "interval_name",
            "visit_date",
            "double(token) AS value",
        ),
        "measurements",
    )
    baseline_measurements = measurements.where(
        measurements.interval_name == baseline_interval
    )
    baselines = first_per_key(
        baseline_measurements, series_key, "visit_date DESC, record_id DESC"
    ).selectExpr(*series_key, "visit_date AS baseline_date", "value AS baseline_value")
    return with_columns(
        lookup_join(measurements, baselines, series_key, "inner").where(
            "visit_date > baseline_date"
        ),
        days_since="bigint(datediff(visit_date, baseline_date))",
        change="value - baseline_value",
    )


def profile_variables(records: DataFrame) -> DataFrame:
    """Compute exact counts and approximate cardinality and quantiles per form key and payload key, across studies.

    Both sketches are mergeable, so even a variable present on most records needs only one small buffer per task.
    """
    # Plain integers, booleans and strings without escapes are already in canonical form.
    is_canonical = rf"""token RLIKE r'^(?:"[^\\]*"|[1-9][0-9]*|true|false)$'"""
    values = with_columns(
        explode_payload(records).where("token <> 'null'"),
        number=json_text.number("token"),
        identity=f"IF({is_canonical}, token, {json_text.canonical('token')})",
    )
    return aggregate(
        values,
        ["form_key", "variable_name"],
        value_count="count(*)",
        number_count="count(number)",
        distinct_estimate=f"hll_sketch_estimate(hll_sketch_agg(xxhash64(identity), {_DISTINCT_SKETCH_BITS}))",
        quantiles=f"percentile_approx(number, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY})",
    ).selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p05",
        "quantiles[1] AS p50",
        "quantiles[2] AS p95",
    )
