"""Tests for shard balance, contiguous slots and completeness, even when one text is a third of the corpus."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from studyframe.llm import queries
from studyframe.llm.sharding import ShardSettings, assign_shards, write_shards
from tests.llm.support import make_corpus, sort_rows, odd_corpus, generate_text


def text_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def assert_contiguous_slots(rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(shards: list[int], sizes: list[int], num_shards: int) -> None:
    mean = sum(sizes) / num_shards
    shard_sizes = [
        sum(
            size
            for row_shard, size in zip(shards, sizes, strict=True)
            if row_shard == shard
        )
        for shard in range(num_shards)
    ]
    assert sum(shard_sizes) == sum(sizes) and all(
        abs(size - mean) <= max(0.01 * mean, *sizes) for size in shard_sizes
    )


@pytest.fixture(scope="module")
def skewed(spark):
    texts = [
        generate_text(0, 20) if i % 3 == 0 else generate_text(i // 3, 5 + i // 3 % 30)
        for i in range(9000)
    ]
    return make_corpus(spark, texts)


@pytest.mark.parametrize(
    "settings",
    [ShardSettings(), ShardSettings(shards=3, part_bytes=60_000, sample_size=10)],
)
def test_splits_hot_key_across_shards_and_colocates_small_groups(skewed, settings):
    rows = assign_shards(skewed, settings=settings).collect()
    assert sorted(row.doc_id for row in rows) == list(range(9000))
    assert_contiguous_slots(rows)
    assert_balanced(
        [row.shard for row in rows],
        [text_size_bytes(row.text) for row in rows],
        settings.shards,
    )
    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        generate_text(0, 20)
    ]


def test_assignment_is_independent_of_partitioning_and_uses_one_shuffle(skewed, capsys):
    sharded_df = assign_shards(skewed)
    sharded_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert sort_rows(sharded_df.collect()) == sort_rows(
        assign_shards(skewed.repartition(7)).collect()
    )


def test_write_shards_preserves_columns_of_edge_case_rows(spark, tmp_path):
    documents = odd_corpus(spark)
    written_df = write_shards(documents, str(tmp_path / "shards"))
    expected_df = documents.drop("shard", "slot")
    assert sort_rows(written_df.select(*expected_df.columns).collect()) == sort_rows(
        expected_df.collect()
    )
    rows = written_df.collect()
    assert_contiguous_slots(rows)
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={row.shard}" for row in rows
    }


@pytest.mark.parametrize("texts", [[], [None], ["a", "b"]])
def test_fewer_rows_than_shards(spark, tmp_path, texts):
    rows = write_shards(make_corpus(spark, texts), str(tmp_path / "shards")).collect()
    assert len({row.shard for row in rows}) == len(rows) == len(texts) and not any(
        row.slot for row in rows
    )


def test_assigns_identical_rows_to_same_shard(spark):
    rows = assign_shards(
        spark.range(50).selectExpr("1L AS doc_id", "'same' AS text")
    ).collect()
    assert len({row.shard for row in rows}) == 1
    assert_contiguous_slots(rows)


def test_shard_manifest_is_complete_and_balanced(spark, data_dir):
    rows = queries.shard_manifest(spark, data_dir).collect()
    assert sort_rows((*row[:4], row.grown_shard) for row in rows) == sort_rows(
        (
            row.doc_id,
            text_size_bytes(row.text),
            zlib.crc32((row.text or "").encode()),
            "bytes",
            None,
        )
        for row in queries.read_table(spark, data_dir, "documents").collect()
    )
    assert_contiguous_slots(rows)
    assert_balanced([row.shard for row in rows], [row.size for row in rows], 16)
