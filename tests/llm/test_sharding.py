"""Tests that shards are balanced by byte size, clustered by metadata and independent of input partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from random import Random
from zlib import crc32

import pytest

from forecourt.llm.queries import document_shards
from forecourt.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import BLANK_TEXTS, read_sample_rows, with_clashing_columns
from tests.support import row_counts, create_df

SCHEMA = "doc_id long, text string, source string, x double, day date"


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard and assert that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def shard_sizes(shards) -> list[int]:
    return [sum(row.size for row in shards[shard_id]) for shard_id in sorted(shards)]


def test_uniform_grid_is_partitioned_into_square_shards(spark, large_tables):
    grid = [
        (doc_id, f"{doc_id:04d}", doc_id // 16, doc_id % 16) for doc_id in range(256)
    ]
    docs_df = create_df(spark, grid, "doc_id long, text string, x int, y int")
    shards = group_by_shard(
        assign_shards(docs_df, ["x", "y"], target_bytes=80).collect()
    )
    assert shard_sizes(shards) == [80] * 16
    assert all(
        len({(row.x // 4, row.y // 4) for row in shard_rows}) == 1
        for shard_rows in shards.values()
    )


def test_medians_are_weighted_by_bytes(spark):
    docs_df = create_df(
        spark,
        [
            (doc_id, "a" * length, None, doc_id, None)
            for doc_id, length in enumerate([8, 1, 2, 3])
        ],
        SCHEMA,
    )
    assert row_counts(
        assign_shards(docs_df, ["x"], shards=2), "size", "shard"
    ) == Counter([(9, 0), (2, 1), (3, 1), (4, 1)])


def test_splits_skewed_source_and_large_duplicate_group_but_not_small_groups(spark):
    rng = Random(1)
    texts = (
        [f"{i % 1500} " + "é" * (i % 1500 % 40) for i in range(2000)]
        + ["the same " * 5] * 1000
        + ["x" * 300]
    )
    edge_values = [None, float("nan"), float("inf"), -1e308, 1e308, 0.5]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["hot", "hot", None, f"s{doc_id % 9}"]),
            rng.choice(edge_values),
            date(2024, 1, 1 + doc_id % 9),
        )
        for doc_id, text in enumerate(texts)
    ]
    docs_df = with_clashing_columns(create_df(spark, rows, SCHEMA))
    first_df, second_df = (
        assign_shards(
            docs_df.repartition(n_partitions), ["source", "x", "day"], shards=5
        )
        for n_partitions in (1, 7)
    )
    assignments = first_df.collect()

    total_bytes = sum(len(text.encode()) + 1 for text in texts)
    assert shard_sizes(group_by_shard(assignments)) == pytest.approx(
        [total_bytes / 5] * 5, rel=0.02
    )
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "the same " * 5
    ]
    assert row_counts(second_df, "doc_id", "shard", "slot") == Counter(
        (row.doc_id, row.shard, row.slot) for row in assignments
    )


def test_edge_case_rows_are_all_assigned_and_written(spark, tmp_path):
    rows = [
        (None, text, None, None, None) for text in [*BLANK_TEXTS, "long " * 400_000]
    ] + [(1, "a", "s", 1, None)] * 2
    assigned_df = assign_shards(
        create_df(spark, rows, SCHEMA), ["source", "x"], shards=8
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(group_by_shard(written_df.collect())) <= set(range(8))
    assert row_counts(written_df.drop("size", "shard", "slot")) == Counter(rows)
    assert assign_shards(create_df(spark, [], SCHEMA), ["source"], shards=4).isEmpty()


def test_sample_corpus_produces_sixteen_balanced_shards(spark, corpus):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(corpus, "documents")
    }
    assignments = document_shards(spark, corpus).collect()
    expected = [
        (doc_id, len(text) + 1, crc32(text), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert sorted(row[:4] for row in assignments) == expected
    doc_sizes = [row.size for row in assignments]
    assert shard_sizes(group_by_shard(assignments)) == pytest.approx(
        [sum(doc_sizes) / 16] * 16, abs=max(doc_sizes)
    )
