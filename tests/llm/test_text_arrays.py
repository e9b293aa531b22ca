"""Tests for vectorized text operations against pure Python equivalents."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studyframe.llm.tasks import apply_text_udf, slices
from studyframe.llm.text_arrays import code_points, split_words, window_ids

TEXTS = st.lists(st.text("ab é\t\n\x0b\xa0🙂", max_size=30), min_size=1, max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_extracts_words_and_code_points_from_sliced_array(texts):
    batch = pa.array(["skipped", *texts, "skipped"])[1:-1]
    word_ids, vocabulary = split_words(batch)
    points = code_points(batch, "<", ">")
    for i, text in enumerate(texts):
        assert vocabulary.take(word_ids[i]).to_pylist() == re.findall(
            r"[^\x20\x09-\x0D]+", text
        )
        assert "".join(map(chr, points[i])) == f"<{text}>"


@HYPOTHESIS_SETTINGS
@given(TEXTS, st.integers(1, 7))
def test_ngrams_have_collision_free_ids_and_never_span_texts(texts, width):
    characters = code_points(pa.array(texts))
    ngrams = [
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    ]
    ngram_ids = window_ids(
        characters.holding(characters.values.astype(np.int64)), width
    )
    for actual in (ngram_ids, characters.gram_hashes(range(width))):
        assert (
            len(set(zip(ngrams, actual.values, strict=True)))
            == len(set(ngrams))
            == len(set(actual.values))
        )


def test_slices_respect_size_limit_and_isolate_oversized_rows():
    batches = slices(np.array([4, 6, 1, 50, 0, 0]), 10)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]


def test_invalid_utf8_is_sanitized_before_reaching_udf(spark):
    # The 0xFF byte deliberately makes this invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("CAST(X'61FF62' AS STRING) AS text")
    assert (
        invalid_df.select(
            apply_text_udf(lambda texts: code_points(texts).lengths, "BIGINT", "text")
        ).first()[0]
        == 3
    )
