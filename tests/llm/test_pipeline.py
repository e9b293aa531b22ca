"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import pytest

import corpus_pipeline
from studyframe.llm.queries import read_table
from studyframe.llm.statements import DUPLICATE_GROUPS
from studyframe.workspace import materialize
from tests.llm.support import run_duckdb_query, make_corpus, odd_corpus
from tests.support import create_df, collect_sorted_values


def test_each_stage_filters_expected_documents(spark, large_data):
    documents = read_table(spark, large_data, "documents")
    stage_dfs = [documents]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], large_data), name))
    all_ids, non_toxic, high_quality, deduped, packed = (
        set(collect_sorted_values(df, "doc_id")) for df in stage_dfs
    )
    assert all_ids > non_toxic > high_quality > deduped == packed
    assert (
        all(df.schema == documents.schema for df in stage_dfs[:-1])
        and stage_dfs[3].exceptAll(documents).isEmpty()
    )

    def retention_rate(condition: str, input_ids: set, output_ids: set) -> float:
        matching_ids = input_ids & set(
            collect_sorted_values(
                read_table(spark, large_data, "labels").where(condition), "doc_id"
            )
        )
        return len(matching_ids & output_ids) / len(matching_ids)

    assert (
        retention_rate("toxic = 1", all_ids, non_toxic) < 0.05
        and retention_rate("toxic = 0", all_ids, non_toxic) > 0.99
    )
    assert (
        retention_rate("quality = 0", non_toxic, high_quality) < 0.02
        and retention_rate("quality = 1", non_toxic, high_quality) > 0.96
    )
    assert deduped == {
        doc_id
        for doc_id, *_, kept in run_duckdb_query(DUPLICATE_GROUPS, stage_dfs[2])
        if kept
    }


@pytest.mark.parametrize(
    ("make", "survivors"),
    [(odd_corpus, {9}), (lambda spark: make_corpus(spark, []), set())],
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, make, survivors
):
    make(spark).write.parquet(str(tmp_path / "documents.parquet"))
    labels = create_df(
        spark,
        "doc_id BIGINT, quality INT, toxic INT",
        (None, 1, 1),
        (1, None, None),
        (4, 1, 0),
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        set(collect_sorted_values(corpus_pipeline.run(spark, str(tmp_path)), "doc_id"))
        == survivors
    )
