"""Tests for physical plan properties that affect performance on large corpora."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from studyframe.llm import queries


def harmless_documents(spark, data_dir):
    return corpus_pipeline.remove_toxic(
        spark, queries.read_table(spark, data_dir, "documents"), data_dir
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.toxicity_scores,
        queries.document_languages,
        queries.sentence_token_counts,
        harmless_documents,
    ],
)
def test_plan_has_one_python_operator_and_no_shuffle(spark, small_data, capsys, query):
    result = query(spark, small_data)
    result.dropna().explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall("ArrowEvalPython|MapInArrow", plan)) == 1
        and "Exchange" not in plan
    )


def test_only_long_texts_are_shuffled_for_encoding(spark, small_data, capsys):
    queries.encoding_digests(spark, small_data).explain()
    short_text_plan, long_text_plan, _ = capsys.readouterr().out.split("FileScan")
    assert "Exchange" not in short_text_plan and long_text_plan.count("Exchange") == 2
