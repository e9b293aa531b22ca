"""Tests for the physical plan properties that jobs rely on for large tables and skewed keys."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from studyframe.operators.frames import (
    aggregate,
    with_columns,
    first_per_key,
    lookup_join,
)
from studyframe.operators.quality import find_duplicate_entries
from studyframe.operators.sequences import id_slice, with_offset
from studyframe.plans import discover_plans
from studyframe.workspace import CHECKPOINT_SETTING, materialize, scratch_folder
from tests.support import settings, table, collect_sorted_values

ROWS = 300_000
PARSING_PLANS = [
    "filter_by_payload",
    "cohort_wide_dataset",
    "audit_stored_records",
    "coding_conflicts",
]

# Thresholds scaled down so that the small test tables are treated as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key_expr = "IF(id % 3 = 0, 0, 1 + id % 1000) AS k"
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", key_expr, "md5(string(id)) AS v"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_skew_join_optimization_applies_between_aggregations(spark, skewed, plan_of):
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = lookup_join(
            skewed, aggregate(skewed, ["k"], lowest="min(v)"), ["k"]
        )
        result_df = aggregate(joined_df, ["k"], above="count_if(v > lowest)")
        assert sum(row.above for row in result_df.collect()) == ROWS - 1001
        assert "skew=true" in plan_of(result_df)


def test_row_numbering_distributes_hot_key_across_tasks(spark, skewed):
    with settings(spark, LARGE_TABLE_CONF):
        numbered_df = with_offset(
            skewed, "place", keys=["k"], order=["id"], slices=[id_slice("id")]
        )
        hot_key_df = numbered_df.selectExpr("*", "spark_partition_id() AS task").where(
            "k = 0"
        )
        task_stats_df = aggregate(
            hot_key_df, ["task"], size="count(*)", misplaced="count_if(place <> id / 3)"
        )
        assert max(collect_sorted_values(task_stats_df, "size")) < ROWS / 9 and not any(
            collect_sorted_values(task_stats_df, "misplaced")
        )


def test_partial_deduplication_runs_before_shuffle(skewed, plan_of):
    plan = plan_of(first_per_key(skewed, ["k"], "id DESC"))
    assert re.search(r"WindowGroupLimit.*?Partial.*?\) Exchange", plan, re.DOTALL)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_data, plan_of):
    def get_scan_metadata(plan_name: str, field: str) -> str:
        return " ".join(
            re.findall(
                rf"{field}: (.*)",
                plan_of(discover_plans()[plan_name](spark, small_data)),
            )
        )

    assert "record_data" not in get_scan_metadata("site_scorecard", "ReadSchema")
    assert "body" not in get_scan_metadata("query_state_counts", "ReadSchema")
    assert "EqualTo(endpoint,codings)" in get_scan_metadata(
        "coding_conflicts", "PushedFilters"
    )
    assert re.search(
        r"GreaterThanOrEqual\(date_created.*In\(role",
        get_scan_metadata("audit_trail", "PushedFilters"),
    )


@pytest.fixture
def plans_run_by(spark, small_data, plan_of, monkeypatch):
    """Return a function that lists the physical plans of a built-in query's writes, followed by its result's plan."""
    get_writer = type(spark.range(0)).write.fget

    def capture_plans(name: str) -> list[str]:
        written_dfs = []
        monkeypatch.setattr(
            type(spark.range(0)),
            "write",
            property(lambda df: written_dfs.append(df) or get_writer(df)),
        )
        result_df = discover_plans()[name](spark, small_data)
        return [plan_of(df) for df in (*written_dfs, result_df)]

    return capture_plans


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("export_wide_table", "In(form_key"),
        ("export_entity_snapshot", "GreaterThanOrEqual(date_modified"),
        ("cohort_wide_dataset", "EqualTo(form_key,VITALS)"),
        ("cohort_records", "EqualTo(record_status,Record Complete)"),
        ("filter_records", "In(form_key"),
        ("coding_worklist", "In(form_key"),
        ("coded_event_incidence", "EqualTo(form_key,AE)"),
    ],
)
def test_filters_are_pushed_down_to_every_payload_scan(plans_run_by, name, pushed):
    scans = [
        node
        for plan in plans_run_by(name)
        for node in plan.split("\n\n")
        if "form_records.parquet" in node
    ]
    payload_scan_filters = [
        re.search("PushedFilters: (.*)", scan)[1]
        for scan in scans
        if "record_data" in scan
    ]
    assert payload_scan_filters and all(
        pushed in filters for filters in payload_scan_filters
    )


def test_id_lookup_applies_semi_join_before_ranking(plans_run_by):
    plan_tree = plans_run_by("lookup_records_by_id")[-1].split("\n\n")[0]
    assert plan_tree.rindex("WindowGroupLimit") < plan_tree.index("LeftSemi")


@pytest.mark.parametrize(
    "name", ["orphan_references", "change_from_baseline", "subject_bundles"]
)
def test_records_are_scanned_once(plans_run_by, name):
    assert sum(plan.count("form_records.parquet") for plan in plans_run_by(name)) == 1


def test_each_form_table_reads_one_partition(plans_run_by):
    _, *form_table_plans, _ = plans_run_by("export_form_tables")
    assert form_table_plans and all(
        re.search(r"PartitionFilters: .*form_folder#\d+L = \d+", plan)
        for plan in form_table_plans
    )


def test_duplicate_detection_distributes_large_group_across_tasks(spark):
    record_df = table(spark, "form_records", {"record_data": {"pain": 0}})
    replicated_df = with_columns(record_df, record_id="explode(sequence(1L, 30000L))")
    with settings(
        spark,
        LARGE_TABLE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        duplicates_df = find_duplicate_entries(replicated_df).where(
            "original_record_id = 1 AND group_size = 30000"
        )
        rows_per_task = collect_sorted_values(
            duplicates_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count(),
            "count",
        )
    assert sum(rows_per_task) == 29_999 and max(rows_per_task) < 7_500


@pytest.mark.parametrize("name", PARSING_PLANS)
def test_json_is_validated_once_without_python_udfs(spark, small_data, plan_of, name):
    plan = plan_of(discover_plans()[name](spark, small_data))
    assert plan.count("try_variant_get(") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "anything")
