"""Queries that run each operator with its standard parameters on a full table from a data directory.

The directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic) and ``embeddings``
(vec_id, embedding) as ``<name>.parquet``. One fold of the documents is excluded from model training and
flagged as ``held_out``, so that accuracy can be evaluated on the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, coalesce, col, crc32, lit, sha2, size, to_json

from studyframe.llm.bpe import encode_documents
from studyframe.llm.language_id import identify_language, train_language_identifier
from studyframe.llm.near_duplicates import near_duplicate_groups
from studyframe.llm.neighbours import build_index, nearest_neighbours
from studyframe.llm.packing import place_pieces, token_pieces
from studyframe.llm.quality_classifier import score_quality, train_quality_classifier
from studyframe.llm.quality_rules import assess_quality
from studyframe.llm.sharding import record_size, write_shards
from studyframe.llm.tasks import set_default_arrow_batch_size
from studyframe.llm.token_counts import attribute_tokens, sentence_sections
from studyframe.llm.toxicity import score_toxicity, train_toxicity_model
from studyframe.llm.vocabulary import resolve_tokenizer_path
from studyframe.workspace import scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and set the session's default Arrow batch size for long texts."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. A fifth of the documents is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = train_quality_classifier(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, among all embeddings, of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 100 = 0"), k=10
    )
    return neighbours.selectExpr(
        "query_id", "rank", "neighbour_id AS vec_id", "distance AS score"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 16 shards of similar byte size and return a manifest. Null text counts as 0 bytes."""
    written = write_shards(
        read_table(spark, data_dir, "documents"), scratch_folder(spark, "shards")
    )
    return written.select(
        "doc_id",
        record_size("text").alias("size"),
        coalesce(crc32("text"), lit(0)).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each sentence. A token spanning a boundary goes to the sentence containing most of it."""
    documents = read_table(spark, data_dir, "documents")
    return attribute_tokens(
        documents,
        sentence_sections("text"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        rule="middle",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. A quarter of the documents is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def quality_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    decisions = assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    base_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    return decisions.select("doc_id", *base_cols, "kept", "anomaly_score", "threshold")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = token_pieces(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return place_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document. A quarter of the documents is held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    predictions = identify_language(
        documents, train_language_identifier(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity of at least 0.75 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
