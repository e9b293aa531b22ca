"""Tests that compare each predefined query with its DuckDB reference SQL and run it on empty tables."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pytest

from studyframe.plans import discover_plans
from studyframe.plans.statements import build_statement, list_statement_names
from studyframe.sources.tables import SCHEMAS
from tests.support import diff_against_sql, settings, table
from tests.tangled_tables import write_random_tables

PLANS = discover_plans()


def compare(spark, data_dir: str, name: str) -> str | None:
    return diff_against_sql(
        PLANS[name](spark, data_dir), build_statement(name), data_dir
    )


def submit_plan_checks(request, check: Callable[[str], object]) -> dict[str, Future]:
    """Run ``check`` in a thread pool for the plans of all selected tests that use the fixture.

    On tables this small, Spark planning and scheduling dominate the runtime, so concurrency saves minutes.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    plan_names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in plan_names}


@pytest.fixture(scope="module")
def differences(request, spark, data_dir):
    return submit_plan_checks(request, partial(compare, spark, data_dir))


@pytest.fixture(scope="module")
def tangled_differences(request, spark, tmp_path_factory):
    random_data_dir = write_random_tables(
        spark, tmp_path_factory.mktemp("tangled"), seed=1
    )
    return submit_plan_checks(request, partial(compare, spark, random_data_dir))


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    empty_data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        table(spark, name).write.parquet(str(empty_data_dir / f"{name}.parquet"))
    return submit_plan_checks(
        request, lambda name: PLANS[name](spark, str(empty_data_dir)).collect()
    )


@pytest.mark.parametrize("name", list_statement_names())
def test_plan_matches_reference_sql(differences, name):
    assert differences[name].result() is None


@pytest.mark.parametrize("name", list_statement_names())
def test_plan_matches_reference_sql_on_random_tables(tangled_differences, name):
    assert tangled_differences[name].result() is None


@pytest.mark.parametrize("name", PLANS)
def test_plan_runs_on_empty_tables(results_without_input, name):
    # Schema reports list the record columns even when the input is empty.
    expected = 7 if name in ("export_split_tables", "export_typed_parquet") else 0
    assert len(results_without_input[name].result()) == expected


@pytest.mark.parametrize(
    "name",
    [
        "ingest_records",
        "export_wide_json",
        "export_raw_records",
        "user_edit_sessions",
        "enrollment_curve",
    ],
)
def test_results_do_not_depend_on_time_zone_or_ansi_mode(spark, small_data, name):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert compare(spark, small_data, name) is None
