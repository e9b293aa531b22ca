"""Byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively split at its midpoint, regardless of token boundaries, into short leaves. The
leaves are encoded in parallel across the cluster. Siblings are then merged bottom-up by re-encoding
a window around the split point, which grows until its outer tokens exactly match the existing tokens on
both sides. A short text is a single leaf and is encoded without a shuffle.
"""

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, length, octet_length

from studyframe.llm.tasks import (
    SLICE_BYTES,
    apply_text_udf,
    broadcast_model,
    slices,
    whole_text,
)
from studyframe.llm.text_arrays import RaggedArray, lengths_to_bounds
from studyframe.llm.vocabulary import Vocabulary

# A byte-level pre-tokenization boundary depends on at most four surrounding characters.
_SPLIT_CONTEXT_BYTES = 16


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Bisect ``text`` into the leaves of a complete binary tree, each at most ``leaf_chars`` long."""
    leaves = [text]
    while len(leaves[-1]) > leaf_chars:
        leaves = [
            half
            for leaf in leaves
            for half in (leaf[: len(leaf) // 2], leaf[len(leaf) // 2 :])
        ]
    return leaves


def merge_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the token ids of two texts into the token ids of their concatenation.

    A sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own
    text. Two encodings can therefore be spliced at a shared token, provided that neither split point affects
    pre-tokenization around that token. The matching overlap on each side is long enough to guarantee this.
    """
    token_bytes = vocabulary.token_bytes

    def starts_with_continuation_byte(token: int) -> bool:
        return token_bytes[token][0] & 0xC0 == 0x80

    overlap = vocabulary.longest_added_token + _SPLIT_CONTEXT_BYTES + 1
    while True:
        start = max(len(left) - 2 * overlap, 0)
        stop = min(2 * overlap, len(right))
        while start > 0 and starts_with_continuation_byte(left[start]):
            start -= 1
        while stop < len(right) and starts_with_continuation_byte(right[stop]):
            stop += 1
        old_ids = np.concatenate([left[start:], right[:stop]])
        new_ids = vocabulary.encode_one(token_bytes.joined(old_ids).tobytes().decode())
        left_matches = start == 0 or np.array_equal(
            new_ids[:overlap], old_ids[:overlap]
        )
        right_matches = stop == len(right) or np.array_equal(
            new_ids[-overlap:], old_ids[-overlap:]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], new_ids, right[stop:]])
        overlap *= 2


def merge_leaves(vocabulary: Vocabulary, leaves: Sequence[np.ndarray]) -> np.ndarray:
    """Merge leaf encodings pairwise, level by level, into the token ids of the full text."""
    while len(leaves) > 1:
        leaves = [
            merge_encodings(vocabulary, *pair)
            for pair in zip(leaves[::2], leaves[1::2], strict=True)
        ]
    return leaves[0]


def _decode_tokens(token_bytes: RaggedArray, id_lists: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    texts = []
    for rows in slices(lengths, SLICE_BYTES // 4):
        tokens = RaggedArray(
            id_lists[rows].flatten().fill_null(-1).to_numpy(),
            lengths_to_bounds(lengths[rows]),
        )
        text_bytes = tokens.where(
            (tokens.values >= 0) & (tokens.values < len(token_bytes))
        ).spelled_out(token_bytes)
        texts += [
            text.decode(errors="replace")
            for text in text_bytes.to_binaries().to_pylist()
        ]
    return pa.array(texts, pa.string())


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    leaf_chars: int = 2**15,
    with_decoded: bool = False,
) -> DataFrame:
    """Return each row's id and token ``ids``, exactly as the ``tokenizers`` library encodes the full text.

    No special tokens are added, but those present in the text are recognized. Null text is treated as empty
    and yields no ids. Duplicate rows and ids are preserved, and other columns are not read. Only texts longer
    than ``leaf_chars`` characters are shuffled. ``with_decoded`` adds a ``decoded`` column, equivalent to
    calling ``decode`` on the ids but computed in the same task to avoid a second round trip to Python.
    """
    if leaf_chars < 1:
        raise ValueError("leaf_chars must be positive")
    vocabulary = broadcast_model(Vocabulary.byte_level(tokenizer_path))
    texts = documents.select(
        col(id_col).alias("id"), whole_text(text_col).alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    schema = "ids ARRAY<INT>, decoded STRING" if with_decoded else "ids ARRAY<INT>"

    def encode(batch: pa.Array) -> pa.Array:
        return vocabulary.value.encode(batch).to_lists()

    def to_columns(ids: pa.Array) -> dict[str, pa.Array]:
        return (
            {"ids": ids, "decoded": _decode_tokens(vocabulary.value.token_bytes, ids)}
            if with_decoded
            else {"ids": ids}
        )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                leaves = split_into_leaves(text.as_py(), leaf_chars)
                yield pa.record_batch(
                    {
                        "id": batch["id"].take([row] * len(leaves)),
                        "digest": [hashlib.sha256(text.as_buffer()).digest()]
                        * len(leaves),
                        "leaf": np.arange(len(leaves), dtype=np.int32),
                        "text": leaves,
                    }
                )

    def merge_document(leaves: pa.Table) -> pa.Table:
        _, rows, duplicate_counts = np.unique(
            leaves["leaf"].to_numpy(), return_index=True, return_counts=True
        )
        encoded = RaggedArray.of_lists(leaves["ids"].combine_chunks())
        merged_ids = merge_leaves(vocabulary.value, [encoded[row] for row in rows])
        ids = pa.array([merged_ids] * duplicate_counts[0], pa.list_(pa.int32()))
        return pa.table({"id": leaves["id"][: len(ids)], **to_columns(ids)})

    # The byte length check is cheap and short-circuits the character count for nearly all texts.
    is_long = (octet_length("text") > leaf_chars) & (length("text") > leaf_chars)
    long_df = (
        texts.where(is_long)
        .mapInArrow(
            split_documents, f"id {id_type}, digest BINARY, leaf INT, text STRING"
        )
        .repartition("id", "leaf")
        .select(
            "id",
            "digest",
            "leaf",
            apply_text_udf(encode, "ARRAY<INT>", "text").alias("ids"),
        )
        .groupBy("id", "digest")
        .applyInArrow(merge_document, f"id {id_type}, {schema}")
    )
    short_df = texts.where(~is_long).withColumn(
        "found", apply_text_udf(lambda batch: to_columns(encode(batch)), schema, "text")
    )
    return (
        short_df.select("id", "found.*")
        .unionByName(long_df)
        .withColumnRenamed("id", id_col)
    )


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    As in ``tokenizers``, unknown ids are skipped and invalid UTF-8 becomes U+FFFD. Null ids are
    skipped too, and a null array decodes to an empty string.
    """
    token_bytes = broadcast_model(Vocabulary.byte_level(tokenizer_path).token_bytes)
    return arrow_udf(
        lambda id_lists: _decode_tokens(token_bytes.value, id_lists), "STRING"
    )(ids)
