"""Tests that lookups and merges return the same rows under any join strategy and distribute hot keys across tasks."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from forecourt.operators.frequent import find_frequent_values
from forecourt.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    lookup,
    materialize_for_size_estimate,
)
from forecourt.operators.merge import covering, unseen_rows, upsert
from forecourt.runtime.session import session_settings
from tests.support import row_counts, create_df, get_physical_plan

ROWS = 90_000


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(ROWS, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def table(spark):
    return create_df(
        spark,
        [(key, f"name {key}") for key in [None, *range(400)]],
        "key long, name string",
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(
    large_tables, skewed, table, how, null_safe
):
    join_condition = (
        skewed.key.eqNullSafe(table.key) if null_safe else skewed.key == table.key
    )
    unsalted_df = skewed.join(table, join_condition, how).drop(table.key)
    salted_df = lookup(skewed, table, "key", how, null_safe)
    assert "_salt" in get_physical_plan(salted_df)
    assert row_counts(salted_df.groupBy(salted_df.columns).count()) == row_counts(
        unsalted_df.groupBy(unsalted_df.columns).count()
    )


def test_hot_key_is_distributed_across_tasks(large_tables, skewed, table):
    joined_df = lookup(skewed, table, "key").withColumn("task", spark_partition_id())
    max_count_df = (
        joined_df.groupBy("key", "task")
        .agg(F.count("*").alias("rows"), F.max("name"))
        .agg(F.max("rows"))
    )
    assert max_count_df.first()[0] <= ROWS / 3 / 2


def test_uniformly_distributed_keys_are_not_salted(spark):
    assert find_hot_keys(spark.range(ROWS), ["id"]) == {}


def test_wide_shuffle_returns_only_frequent_values_without_take_ordered(
    spark, large_tables
):
    value = when(col("id") % 4 == 0, -1).otherwise(col("id"))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        frequent_df = find_frequent_values(spark.range(ROWS), value, 1 / 1200)
        assert "TakeOrdered" not in get_physical_plan(frequent_df)
        assert frequent_df.collect() == [(-1, ROWS // 4, ROWS)]


def test_single_scan_finds_hot_keys_for_multiple_joins(spark):
    df = spark.range(ROWS).select(
        "id", (col("id") % 2).alias("a"), least("id", lit(ROWS // 2)).alias("b")
    )
    assert find_hot_keys(df, ["id"], ["a"], ["b"]) == find_hot_keys(
        df, ["a"]
    ) | find_hot_keys(df, ["b"])
    assert len(find_hot_keys(df, ["a"], ["b"])) == 3


def test_lookup_table_is_broadcast_only_within_size_threshold(spark):
    df = spark.range(10**6)
    lookup_df = spark.range(1000).withColumn("twice", col("id") * 2)
    assert "BroadcastHashJoin" in get_physical_plan(lookup(df, lookup_df, "id"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in get_physical_plan(lookup(df, lookup_df, "id"))


def test_small_aggregate_of_large_input_fits_broadcast_once_materialized(spark):
    aggregated_df = spark.range(3 * 10**6).groupBy((col("id") % 5).alias("key")).count()
    assert not fits_broadcast(aggregated_df)
    assert fits_broadcast(materialize_for_size_estimate(aggregated_df))


def random_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    return [tuple(rng.choice([None, 0, 1, 2]) for _ in range(3)) for _ in range(count)]


def test_upsert_replaces_all_matched_rows_and_preserves_unmatched_duplicates(spark):
    existing_rows = random_rows(1, 100)
    incoming_by_key = {row[:2]: row for row in random_rows(2, 8)}
    expected = [row for row in existing_rows if row[:2] not in incoming_by_key] + list(
        incoming_by_key.values()
    )

    schema = "a int, b int, value int"
    merged_df = upsert(
        create_df(spark, existing_rows, schema),
        create_df(spark, incoming_by_key.values(), schema),
        ["a", "b"],
    )
    assert row_counts(merged_df) == Counter(expected)


def test_unseen_rows_returns_null_safe_set_difference(spark):
    incoming_rows = random_rows(3, 100)
    existing_rows = random_rows(4, 40)
    schema = "a int, b int, c int"
    unseen_df = unseen_rows(
        create_df(spark, incoming_rows, schema), create_df(spark, existing_rows, schema)
    )
    assert row_counts(unseen_df) == Counter(set(incoming_rows) - set(existing_rows))


@pytest.mark.parametrize(
    "wanted", [[2, 4, 4], [2, None], [], [0, *range(700, 1000)]], ids=len
)
def test_covering_filter_matches_only_requested_values_at_any_cardinality(
    spark, wanted
):
    existing_df = create_df(
        spark, [(value,) for value in [None, *range(1000)]], "x int"
    )
    condition = covering(
        create_df(spark, [(value,) for value in wanted], "x int"), ["x"]
    )
    assert {row.x for row in existing_df.filter(condition).collect()} == set(wanted)
