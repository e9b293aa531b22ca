"""Count tokens per field or section by tokenizing each full document once.

Tokens can cross section boundaries, so tokenizing sections separately would not match what a model sees.
Instead, each token is mapped to its character span and joined to the section spans. Both are sorted, so
the interval join is a binary search and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    split,
    struct,
    transform,
)

from studyframe.llm.tasks import broadcast_model, text_slices, whole_text
from studyframe.llm.text_arrays import RaggedArray, lengths_to_bounds, utf8_bytes
from studyframe.llm.vocabulary import Vocabulary

Rule = Literal["first", "middle", "last"]

_COUNTS_SCHEMA = "start BIGINT, end BIGINT, n_tokens BIGINT, n_inside BIGINT, n_crossing BIGINT, document_tokens BIGINT"


def _section(name: str, length: Column) -> Column:
    return struct(lit(name).alias("name"), length.alias("length"))


def sentence_sections(text: Column | str) -> Column:
    """Split text into sections that end after a newline or after the space following ``.``, ``!`` or ``?``."""
    sentences = array_remove(split(whole_text(text), r"(?<=[ \n])(?<=\n|[.!?] )"), "")
    return transform(
        sentences, lambda sentence: _section("sentence", F.length(sentence))
    )


def field_sections(
    fields: Mapping[str, Column | str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate the named fields and return the combined text and its sections.

    Null fields are treated as empty, and each separator belongs to the preceding field.
    """
    texts = {name: whole_text(field) for name, field in fields.items()}
    sections = (
        _section(name, F.length(text) + len(separator)) for name, text in texts.items()
    )
    return concat_ws(separator, *texts.values()), array(*sections)


def _token_spans(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[RaggedArray, np.ndarray]:
    """Return the offsets of each token's first and last character, relative to the start of the batch."""
    token_ids = vocabulary.encode(texts)
    byte_bounds = lengths_to_bounds(vocabulary.token_bytes.lengths[token_ids.values])
    byte_to_char = np.cumsum(utf8_bytes(texts).values & 0xC0 != 0x80) - 1
    return (
        token_ids.holding(byte_to_char[byte_bounds[:-1]]),
        byte_to_char[byte_bounds[1:] - 1],
    )


def _attribute_batch(
    vocabulary: Vocabulary, batch: pa.RecordBatch, rule: Rule
) -> pa.RecordBatch:
    tokens, last_char = _token_spans(vocabulary, batch["text"])
    first_char = tokens.values
    anchors = {
        "first": first_char,
        "middle": (first_char + last_char + 1) // 2,
        "last": last_char,
    }[rule]

    names, lengths = batch["sections"].flatten().flatten()
    sections = RaggedArray(
        lengths.fill_null(0).to_numpy(),
        lengths_to_bounds(pc.list_value_length(batch["sections"]).to_numpy()),
    )
    doc_indices = sections.owners()
    doc_lengths = pc.utf8_length(batch["text"]).to_numpy()
    char_bounds = lengths_to_bounds(
        np.clip(sections.values, 0, doc_lengths[doc_indices])
    )
    start, end = np.minimum(
        np.stack([char_bounds[:-1], char_bounds[1:]])
        - char_bounds[sections.bounds[doc_indices]],
        doc_lengths[doc_indices],
    )
    doc_offsets = lengths_to_bounds(doc_lengths)[doc_indices]

    def count_in_sections(
        token_starts: np.ndarray, token_ends: np.ndarray
    ) -> np.ndarray:
        """Count tokens per section with ``token_starts`` at or after its start and ``token_ends`` before its end."""
        counts = np.searchsorted(token_ends, end + doc_offsets) - np.searchsorted(
            token_starts, start + doc_offsets
        )
        return np.where(start < end, np.maximum(counts, 0), 0)

    return pa.record_batch(
        {
            "id": batch["id"].take(doc_indices),
            "section": (
                np.arange(len(doc_indices)) - sections.bounds[doc_indices]
            ).astype(np.int32),
            "name": names,
            "start": start,
            "end": end,
            "n_tokens": count_in_sections(anchors, anchors),
            "n_inside": count_in_sections(first_char, last_char),
            "n_crossing": count_in_sections(last_char, first_char)
            - count_in_sections(first_char, last_char),
            "document_tokens": tokens.lengths[doc_indices],
        }
    ).filter(
        sections.opens_window(2) | (start < end) | (sections.lengths == 1)[doc_indices]
    )


def attribute_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_path: str,
    *,
    rule: Rule = "middle",
    id_col: str = "doc_id",
    text: Column | str = "text",
) -> DataFrame:
    """Return one row per document section with its token counts from a byte-level BPE tokenizer.

    ``sections`` is an array of (name, length in characters) describing contiguous spans from the start of the
    text. ``rule`` assigns a token that crosses a boundary to the section containing its ``first``, ``middle``
    or ``last`` character; ``middle`` picks the larger overlap, with ties going to the later section.
    ``n_tokens`` therefore sums to ``document_tokens``. ``n_inside`` counts tokens fully contained in the
    section, and ``n_crossing`` counts those that partially overlap it, regardless of where they are assigned.

    Sections are clipped to the text, and null or negative lengths count as 0. Text after the last section
    forms an extra unnamed section; a document without sections gets that row even if it is empty. Null text
    is treated as empty, duplicate rows are preserved, and other columns are not read.
    """
    if rule not in ("first", "middle", "last"):
        raise ValueError(f"unknown rule {rule!r}")
    vocabulary = broadcast_model(Vocabulary.byte_level(tokenizer_path))

    def attribute_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                yield _attribute_batch(vocabulary.value, batch[rows], rule)

    sections_type = "ARRAY<STRUCT<name: STRING, length: BIGINT>>"
    trailing_section = expr(f"CAST(array(struct(NULL, {2**31})) AS {sections_type})")
    input_df = documents.select(
        col(id_col).alias("id"),
        whole_text(text).alias("text"),
        coalesce(
            concat(sections.cast(sections_type), trailing_section), trailing_section
        ).alias("sections"),
    )
    schema = f"id {input_df.schema['id'].dataType.simpleString()}, section INT, name STRING, {_COUNTS_SCHEMA}"
    return input_df.mapInArrow(attribute_partition, schema).withColumnRenamed(
        "id", id_col
    )
