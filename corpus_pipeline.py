"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes near duplicates, then tokenizes and packs the rest.
Each stage is materialized as Parquet in the shared folder and read back by the next, so losing an executor
never recomputes an earlier stage. Every stage processes the full document text and returns an empty
DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.llm.near_duplicates import drop_near_duplicates
from studyframe.llm.packing import place_pieces, token_pieces
from studyframe.llm.quality_rules import drop_low_quality
from studyframe.llm.queries import WORD_TOKENIZER, read_table
from studyframe.llm.toxicity import drop_toxic, train_toxicity_model
from studyframe.llm.vocabulary import resolve_tokenizer_path
from studyframe.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it classifies as toxic.

    Null and empty texts contain no toxic words and are kept. Null labels are ignored; if there are no labels,
    all rows are kept. Duplicate rows and extra columns pass through unchanged.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or that the isolation forest flags as outliers.

    Null, empty and very short texts are dropped. Rows with the same id, including a null id, are kept if any
    of them passes. Without labels, the forest's default threshold applies. Extra columns pass through unchanged.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Duplicate rows are reduced to one. Rows with no words or a null id are never treated as duplicates. Extra
    columns pass through unchanged.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token ids, sequence and offset in that sequence.

    A null or empty text becomes a single separator token, and long texts are split into 2,048-token chunks.
    Duplicate rows are packed once per occurrence. Only ``doc_id`` and ``text`` are read.
    """
    return place_pieces(token_pieces(docs, resolve_tokenizer_path(WORD_TOKENIZER)))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which also contains the ``labels`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
