"""Small test corpora. All words, insults and languages in them are synthetic."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from studyframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from studyframe.llm.vocabulary import resolve_tokenizer_path
from tests.support import create_df

BYTE_FILE = resolve_tokenizer_path(BYTE_TOKENIZER)
WORD_FILE = resolve_tokenizer_path(WORD_TOKENIZER)

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """id label draw key range record row size score predicted kept shard slot length offset piece ids
              section start n_words component_id digest lang_pred decision language buckets vector rank""".split()


def generate_text(
    seed: int, num_words: int = 60, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random words, three sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


LONG_TEXT = generate_text(-1, 200_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!",
    "x",
    "\x00",
    "Straße İstanbul 研究 🙂\xa0é",
    "same",
    "same",
    LONG_TEXT,
]


def make_corpus(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return create_df(spark, "doc_id BIGINT, text STRING", *enumerate(texts))


def make_labels(
    spark: SparkSession, label_col: str, labels: list[int | None]
) -> DataFrame:
    """Create a DataFrame of labels with sequential document ids starting at 0."""
    return create_df(spark, f"doc_id BIGINT, {label_col} INT", *enumerate(labels))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


EDGE_CASE_ROWS = [*enumerate(EDGE_CASE_TEXTS), (7, "same"), (None, "no id")]


def odd_corpus(spark: SparkSession) -> DataFrame:
    """Create a corpus of ``EDGE_CASE_ROWS``, including a duplicate row and a null id, with conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, "doc_id BIGINT, text STRING", *EDGE_CASE_ROWS)
    )


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_reference_token_ids(path: str, texts: list[str | None]) -> list[list[int]]:
    """Return the token ids that the tokenizers library produces for each full text."""
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def run_duckdb_query(query: str, documents: DataFrame) -> list[tuple]:
    """Run a DuckDB query against ``documents`` and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.register("documents", documents.select("doc_id", "text").toArrow())
        return sort_rows(connection.sql(query).fetchall())
