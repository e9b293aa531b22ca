"""Tests comparing sliced windows, hierarchy traversal and nesting with brute-force results."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import explode, lit, sequence

from studyframe.operators import nesting
from studyframe.operators.chains import resolve_roots
from studyframe.operators.control import batch_pending_forms
from studyframe.operators.sequences import id_slices, with_neighbours, with_offset
from tests.support import START_DATE, create_df, collect_sorted_rows, table

SLICE_EXPRESSIONS = [["0"], ["t DIV 7"], ["t"], ["t DIV 50", "t DIV 5"]]


@pytest.fixture(scope="module")
def series():
    rng = random.Random(3)
    times = rng.sample(range(-200, 200), 150)
    return sorted(
        (rng.choice("aab"), t, rng.choice([None, None, None, 0, t])) for t in times
    )


@pytest.mark.parametrize("slices", SLICE_EXPRESSIONS)
def test_offsets_are_independent_of_slicing(spark, series, slices):
    df = create_df(spark, "k STRING, t BIGINT, v BIGINT", *series)
    offsets = with_offset(
        df, "before", keys=["k"], order=["t"], slices=slices, weight="coalesce(v, 0)"
    )
    expected = [
        (k, t, v, sum(w or 0 for key, s, w in series if key == k and s < t))
        for k, t, v in series
    ]
    assert collect_sorted_rows(offsets) == expected


@pytest.mark.parametrize("slices", SLICE_EXPRESSIONS)
def test_neighbours_are_independent_of_slicing(spark, series, slices):
    def find_first_non_null(key, candidates):
        return next((v for k, _, v in candidates if k == key and v is not None), None)

    df = create_df(spark, "k STRING, t BIGINT, v BIGINT", *series)
    expected = [
        (
            *row,
            find_first_non_null(row[0], reversed(series[:i])),
            find_first_non_null(row[0], series[i + 1 :]),
        )
        for i, row in enumerate(series)
    ]
    assert (
        collect_sorted_rows(
            with_neighbours(df, "v", keys=["k"], order=["t"], slices=slices)
        )
        == expected
    )


def test_pending_forms_are_numbered_across_slices(spark):
    forms = [{"form_id": i * 9_000, "disabled": False} for i in range(41)]
    batches = batch_pending_forms(
        table(spark, "forms_control", *reversed(forms)), START_DATE
    )
    expected = [(i * 9_000, i + 1, i // 20 + 1, 41) for i in range(41)]
    assert (
        collect_sorted_rows(
            batches, "form_id", "position", "batch_num", "pending_total"
        )
        == expected
    )


def test_resolve_roots_handles_arbitrary_depth(spark):
    parents = {0: None} | {node: node - 1 for node in range(1, 300)}
    parents |= {1000: 9999} | {node: node - 1 for node in range(1001, 1070)}
    parents |= (
        {2000: 2063} | {node: node - 1 for node in range(2001, 2100)} | {3000: 3000}
    )

    def traverse_to_root(node):
        depth, distance, visited = 0, 0, set()
        while parents[node] in parents:
            if node in visited:
                return "cyclic", None, None, None
            visited.add(node)
            depth = depth + 1
            distance = distance + node % 7
            node = parents[node]
        return "rooted" if parents[node] is None else "orphaned", node, depth, distance

    edges = [("S", node, parent, node % 7) for node, parent in parents.items()] + [
        ("T", 4000, 0, 1)
    ]
    resolved_roots = resolve_roots(
        create_df(
            spark, "study_key STRING, node BIGINT, parent BIGINT, weight BIGINT", *edges
        )
    )
    assert collect_sorted_rows(resolved_roots) == [
        ("S", node, *traverse_to_root(node)) for node in parents
    ] + [("T", 4000, "orphaned", 4000, 0, 0)]


def test_sparse_form_ids_are_numbered_with_additional_slice_levels(spark):
    ids = [-(2**62), -5, 0, 2**20, 2**40, 2**40 + 1, 2**62]
    control = table(
        spark,
        "forms_control",
        *({"form_id": form_id, "disabled": False} for form_id in reversed(ids)),
    )
    assert collect_sorted_rows(
        batch_pending_forms(control, START_DATE), "position", "form_id"
    ) == list(enumerate(ids, start=1))
    assert [len(id_slices("id", span)) for span in (0, 2**27, 2**28, 2**63)] == [
        1,
        1,
        2,
        4,
    ]


def test_large_subject_bundle_and_study_tree_default_to_one_row_each(spark):
    def generate_table(table_name: str, id_column: str, row_count: int):
        return table(spark, table_name, {}).withColumn(
            id_column, explode(sequence(lit(1).cast("long"), lit(row_count)))
        )

    subjects, visits, queries = (
        table(spark, name)
        for name in ("study_subjects", "subject_visits", "data_queries")
    )
    bundles = nesting.subject_bundles(
        subjects, visits, generate_table("form_records", "record_id", 6000), queries
    )
    assert collect_sorted_rows(bundles, "records.record_id") == [
        (list(range(1, 6001)),)
    ]
    intervals = generate_table("study_intervals", "interval_id", 600)
    trees = nesting.study_trees(
        intervals, table(spark, "forms_control"), table(spark, "form_variables")
    )
    assert collect_sorted_rows(trees, "intervals.interval_id") == [
        (list(range(1, 601)),)
    ]


def test_subject_bundle_is_split_by_part_size_in_id_order(spark):
    records = table(
        spark,
        "form_records",
        *[{"record_data": {"n": 1}}] * 60,
        {"subject_key": "stranger"},
    )
    bundles = nesting.subject_bundles(
        table(spark, "study_subjects", {}),
        table(spark, "subject_visits"),
        records,
        table(spark, "data_queries"),
        10,
    ).collect()
    parts = sorted(
        (bundle for bundle in bundles if bundle.subject_key == "01"),
        key=lambda bundle: bundle.part,
    )
    assert [record.record_id for part in parts for record in part.records] == list(
        range(1, 61)
    )
    assert max(len(part.records) for part in parts) == 10
    assert [part.part for part in parts if part.details] == [0]
    (unmatched,) = [bundle for bundle in bundles if bundle.subject_key == "stranger"]
    assert (
        unmatched.details,
        unmatched.visits,
        len(unmatched.records),
        unmatched.queries,
    ) == (None, [], 1, [])


def test_study_tree_preserves_interval_order_across_parts(spark):
    intervals = table(
        spark, "study_intervals", *({"ord": -10_000 * i} for i in range(5))
    )
    trees = nesting.study_trees(
        intervals,
        table(spark, "forms_control"),
        table(spark, "form_variables"),
        part_size=2,
    )
    assert collect_sorted_rows(trees, "part", "intervals.interval_id") == [
        (0, [5, 4]),
        (1, [3, 2]),
        (2, [1]),
    ]
