"""Tests for encoding, decoding and token attribution against the tokenizers library."""

from __future__ import annotations

import hashlib
import json
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from studyframe.llm import queries, vocabulary
from studyframe.llm.bpe import decode, encode_documents, split_into_leaves, merge_leaves
from studyframe.llm.token_counts import (
    attribute_tokens,
    field_sections,
    sentence_sections,
)
from studyframe.llm.vocabulary import Vocabulary
from tests.llm.support import (
    BYTE_FILE,
    EDGE_CASE_ROWS,
    WORD_FILE,
    make_corpus,
    sort_rows,
    get_reference_token_ids,
    odd_corpus,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows

# Unusual whitespace, a control character and a combining accent.
RARE_CHARACTERS = map(chr, [0x85, 0xA0, 0x180E, 0x2003, 0x2028, 0x3000, 0x1C, 0x301])
TEXT_FRAGMENTS = [
    *" \n\t\r.,!#'s0aAΣé研🙂",
    *RARE_CHARACTERS,
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
SECTIONS_SCHEMA = (
    "doc_id BIGINT, text STRING, parts ARRAY<STRUCT<name: STRING, length: INT>>"
)


@pytest.fixture(scope="module", params=[BYTE_FILE, WORD_FILE], ids=["bytes", "words"])
def encoders(request):
    return Vocabulary(request.param), Tokenizer.from_file(request.param)


@pytest.fixture(scope="module")
def byte_level():
    return Vocabulary.byte_level(BYTE_FILE)


def encode_texts(encoder: Vocabulary, texts: list[str]) -> list[list[int]]:
    return encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()


def encode_by_split_and_merge(
    encoder: Vocabulary, text: str, leaf_chars: int
) -> list[int]:
    return merge_leaves(
        encoder,
        [encoder.encode_one(leaf) for leaf in split_into_leaves(text, leaf_chars)],
    ).tolist()


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    assert encode_texts(encoder, texts) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(vocabulary, "_REMEMBERED_WORDS", 50)
    encoder = Vocabulary(BYTE_FILE)
    texts = [generate_text(seed) for seed in range(9)]
    assert [
        encode_texts(encoder, [text])[0] for text in texts
    ] == get_reference_token_ids(BYTE_FILE, texts)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(BYTE_FILE).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixing.json"
    path.write_text(json.dumps(config))
    assert encode_texts(
        Vocabulary(str(path)), ["a.b\nc", ""]
    ) == get_reference_token_ids(str(path), ["a.b\nc", ""])
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.byte_level(WORD_FILE)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(TEXTS, st.integers(1, 40)), max_size=4), st.integers(5, 300))
def test_split_and_merge_matches_full_text_encoding(byte_level, runs, leaf_chars):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert (
        encode_by_split_and_merge(byte_level, text, leaf_chars)
        == byte_level.encode_one(text).tolist()
    )


@pytest.mark.parametrize(
    "unit", ["a", " ", "\n", "-", "7", "ab", "🙂", "'s", "<|endoftext|>"]
)
def test_merge_windows_expand_over_long_repeated_runs(byte_level, unit):
    text = "x" + unit * 3001
    assert (
        encode_by_split_and_merge(byte_level, text, 500)
        == byte_level.encode_one(text).tolist()
    )


@pytest.mark.parametrize("leaf_chars", [3, 2**15])
def test_edge_case_rows_round_trip_exactly(spark, leaf_chars):
    rows = [row for row in EDGE_CASE_ROWS if leaf_chars > 3 or row[0] != 9]
    documents = odd_corpus(spark).where(f"{leaf_chars} > 3 OR NOT doc_id <=> 9")
    result = encode_documents(documents, BYTE_FILE, leaf_chars=leaf_chars).withColumn(
        "text", decode("ids", BYTE_FILE)
    )
    expected = zip(
        rows,
        get_reference_token_ids(BYTE_FILE, [text for _, text in rows]),
        strict=True,
    )
    assert sort_rows(result.collect()) == sort_rows(
        (doc_id, ids, text or "") for (doc_id, text), ids in expected
    )


def test_decoding_invalid_ids_matches_reference_tokenizer(spark):
    id_lists = [
        get_reference_token_ids(BYTE_FILE, ["研🙂"])[0][1:-1],
        [50256, 64, 99_999],
        [],
    ]
    df = create_df(
        spark, "at INT, ids ARRAY<INT>", *enumerate([*id_lists, None, [None, -1, 64]])
    )
    expected = [
        Tokenizer.from_file(BYTE_FILE).decode(ids, skip_special_tokens=False)
        for ids in id_lists
    ]
    assert sort_rows(df.select("at", decode("ids", BYTE_FILE)).collect()) == list(
        enumerate([*expected, "", "a"])
    )


def test_encoding_digests_query_matches_reference_tokenizer(spark, data_dir):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = queries.read_table(spark, data_dir, "documents").collect()
    expected = (
        (row.doc_id, len(ids), digest(",".join(map(str, ids))), digest(row.text or ""))
        for row, ids in zip(
            rows,
            get_reference_token_ids(BYTE_FILE, [row.text for row in rows]),
            strict=True,
        )
    )
    assert sort_rows(queries.encoding_digests(spark, data_dir).collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("rule", ["first", "middle", "last"])
def test_attribution_matches_range_join_on_reference_offsets(spark, rule):
    texts = [
        "Internationalization 研究 🙂 é, done.\n\n<|endoftext|> x" * repeats
        for repeats in (1, 2)
    ]
    lengths = [[3, 0, 1, 7, 11, 1, 2, 9, len(text) - 34] for text in texts]
    rows = [
        (n, texts[n], [{"name": "part", "length": length} for length in lengths[n]])
        for n in range(2)
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = (
            Tokenizer.from_file(BYTE_FILE)
            .encode(text, add_special_tokens=False)
            .offsets
        )
        anchors = [
            {"first": a, "middle": (a + b) // 2, "last": b - 1}[rule] for a, b in spans
        ]
        for section, (length, end) in enumerate(
            zip(lengths[doc_id], accumulate(lengths[doc_id]), strict=True)
        ):
            start = end - length
            n_contained = sum(start <= a and b <= end for a, b in spans)
            n_overlapping = sum(max(a, start) < min(b, end) for a, b in spans)
            n_tokens = sum(start <= anchor < end for anchor in anchors)
            expected.append(
                (
                    doc_id,
                    section,
                    "part",
                    start,
                    end,
                    n_tokens,
                    n_contained,
                    n_overlapping - n_contained,
                    len(spans),
                )
            )
    assert (
        collect_sorted_rows(
            attribute_tokens(
                create_df(spark, SECTIONS_SCHEMA, *rows),
                col("parts"),
                BYTE_FILE,
                rule=rule,
            )
        )
        == expected
    )


def test_attributes_tokens_to_fields_and_sentences(spark):
    schema = "doc_id BIGINT, title STRING, note STRING, text STRING"
    documents = create_df(spark, schema, (1, "Hello", None, "One. Two\nv1.5"))
    text, sections = field_sections(
        {name: name for name in ("title", "note", "text")}, separator=" "
    )
    fields = attribute_tokens(documents, sections, BYTE_FILE, text=text)
    assert collect_sorted_rows(fields, "start", "name", "n_tokens") == [
        (0, "title", 2),
        (6, "note", 0),
        (7, "text", 8),
    ]
    sentences = attribute_tokens(documents, sentence_sections("text"), BYTE_FILE)
    assert collect_sorted_rows(sentences, "start", "end", "n_tokens", "n_crossing") == [
        (0, 5, 2, 1),
        (5, 9, 2, 1),
        (9, 13, 4, 0),
    ]


def test_counts_all_tokens_when_sections_are_missing_or_invalid(spark):
    invalid = [
        None,
        {"name": "a", "length": None},
        {"name": "b", "length": -4},
        {"name": "c", "length": 3},
    ]
    rows = [
        (0, "one two", None),
        (1, "one two", invalid),
        (2, "one", [{"name": "d", "length": 99}] * 2),
        (3, None, []),
    ]
    counts_df = attribute_tokens(
        create_df(spark, SECTIONS_SCHEMA, *rows), col("parts"), BYTE_FILE
    )
    assert [
        row[2:]
        for row in collect_sorted_rows(
            counts_df, "doc_id", "section", "name", "end", "n_tokens"
        )
    ] == [
        (None, 7, 2),
        *[(None, 0, 0), ("a", 0, 0), ("b", 0, 0), ("c", 3, 1), (None, 7, 1)],
        *[("d", 3, 1), ("d", 3, 0)],
        (None, 0, 0),
    ]


def test_sentence_token_counts_sum_to_document_totals_for_edge_case_rows(spark):
    counts_df = attribute_tokens(
        odd_corpus(spark), sentence_sections("text"), BYTE_FILE
    )
    totals = {
        doc_id: len(ids)
        for (doc_id, _), ids in zip(
            EDGE_CASE_ROWS,
            get_reference_token_ids(BYTE_FILE, [t for _, t in EDGE_CASE_ROWS]),
        )
    }
    assert dict(counts_df.groupBy("doc_id").sum("n_tokens").collect()) == totals | {
        7: 2 * totals[7]
    }


def test_sentence_token_counts_query_sums_to_document_totals(spark, data_dir):
    doc_ids, texts = zip(
        *queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect(),
        strict=True,
    )
    totals_df = (
        queries.sentence_token_counts(spark, data_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert dict(totals_df.collect()) == dict(
        zip(doc_ids, map(len, get_reference_token_ids(BYTE_FILE, texts)), strict=True)
    )


def test_handles_empty_input(spark):
    assert encode_documents(make_corpus(spark, []), BYTE_FILE).collect() == []
    assert (
        attribute_tokens(
            make_corpus(spark, []), sentence_sections("text"), BYTE_FILE
        ).collect()
        == []
    )
