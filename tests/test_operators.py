"""Compare distributed operators with brute-force results, using low thresholds to force full-scale partitioning."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, combinations, combinations_with_replacement, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, greatest, lit

from forecourt.operators.components import connected_components, group_by_shared_values
from forecourt.operators.cooccurrence import Baskets
from forecourt.operators.edit_distance import find_one_edit_pairs
from forecourt.operators.frequent import find_frequent_groups
from forecourt.operators.quantiles import exact_quantiles
from forecourt.operators.ranking import number_rows, running_totals, top_per_group
from forecourt.operators.sampling import stratified_sample
from tests.support import row_counts, create_df, get_physical_plan


def test_row_numbers_are_consecutive_across_range_partitions(spark, large_tables):
    ids = [f"{i * 7919 % 1000}é" for i in range(1000)] + ["", "😀", "\ue000"]
    numbered_df, last_key = number_rows(
        create_df(spark, [(row_id,) for row_id in ids], "id string"),
        ["id"],
        "key",
        after=2**40,
    )
    assert dict(numbered_df.collect()) == {
        row_id: 2**40 + i for i, row_id in enumerate(sorted(ids), start=1)
    }
    assert last_key == 2**40 + len(ids)
    assert len(numbered_df.inputFiles()) > 1


def test_running_totals_accumulate_across_range_partitions(spark, large_tables):
    amounts = Random(1).choices(range(-(10**12), 10**12), k=500)
    df = create_df(spark, enumerate(amounts), "place int, amount long")
    totals_df = running_totals(df, ["place"], {"so_far": col("amount")})
    assert dict(totals_df.drop("amount").collect()) == dict(
        enumerate(accumulate(amounts))
    )
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).withColumn("odd", col("id") % 2), ["odd"], [desc("id")], 2
    )
    assert row_counts(top_df, "id", "rank_no") == Counter(
        [(99, 1), (97, 2), (98, 1), (96, 2)]
    )
    assert "2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("method", ["linear", "lower"])
def test_quantiles_are_exact_after_multiple_passes(spark, method):
    rng = Random(2)
    groups = {
        "spread": [rng.lognormvariate(10, 1) for _ in range(3000)],
        "mostly ties": [5.0] * 2000 + [rng.uniform(-9, 9) for _ in range(999)],
        "far outlier": [1e18] + [rng.random() for _ in range(200)],
        "single": [1.5],
        None: [1.0, 2.0],
    }
    probabilities = {"low": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "high": 1.0}
    df = create_df(
        spark,
        [(name, x) for name in groups for x in [*groups[name], None]],
        "name string, x double",
    )
    results = exact_quantiles(
        df, ["name"], "x", probabilities, interpolate=method == "linear", cells=32
    ).collect()

    assert {row.name: row.row_count for row in results} == {
        name: len(values) for name, values in groups.items()
    }
    for name, _, *quantiles in results:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values()), method=method),
            rel=1e-12,
        )


def test_finds_all_frequent_groups_with_exact_counts(spark):
    rng = Random(3)
    rows = [
        (int(rng.paretovariate(0.5)) % 10**6, rng.choice(["a", "b", None]))
        for _ in range(5000)
    ]
    expected = {
        (*group, count) for group, count in Counter(rows).items() if count >= 50
    }
    assert (
        set(
            row_counts(
                find_frequent_groups(
                    create_df(spark, rows, "x long, y string"), ["x", "y"], 0.01
                )
            )
        )
        == expected
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rows = [(i % 7 or None, i % 50) for i in range(400)] + [
        (99, 1),
        (99, 1),
        (99, None),
    ]

    def draw_sample(input_rows, num_partitions, seed) -> Counter:
        repartitioned_df = create_df(
            spark, input_rows, "stratum int, x int"
        ).repartition(num_partitions)
        return row_counts(stratified_sample(repartitioned_df, ["stratum"], 5, seed))

    sample = draw_sample(rows, 1, seed=1)
    assert sample == draw_sample(rows[::-1], 5, seed=1)
    assert sample != draw_sample(rows, 1, seed=2)
    assert Counter(row[:2] for row in sample) <= Counter(rows)
    stratum_sizes = Counter(stratum for stratum, _ in rows)
    expected_draws = [
        (stratum, i + 1, size)
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 5))
    ]
    assert Counter(
        (stratum, draw_no, size) for stratum, _, draw_no, size in sample.elements()
    ) == Counter(expected_draws)


def test_duplicate_rows_are_sampled_at_same_rate_as_distinct_rows(spark):
    num_strata = 2000
    stratum_size = 30
    num_duplicates = 10
    sample_size = 5
    df = spark.range(num_strata * stratum_size).select(
        (col("id") % num_strata).alias("group"),
        greatest(floor(col("id") / num_strata), lit(num_duplicates - 1)).alias("x"),
    )
    sampled_duplicates = (
        stratified_sample(df, ["group"], sample_size, seed=1)
        .filter(col("x") == num_duplicates - 1)
        .count()
    )
    duplicate_rate = num_duplicates / stratum_size
    stddev = (
        num_strata
        * sample_size
        * duplicate_rate
        * (1 - duplicate_rate)
        * (stratum_size - sample_size)
        / (stratum_size - 1)
    ) ** 0.5
    assert (
        abs(sampled_duplicates - num_strata * sample_size * duplicate_rate) < 4 * stddev
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = Random(4).sample(range(1000, 2000), 150)
    edges_by_component = {
        tuple(chain): list(zip(chain, chain[1:])),
        tuple(range(100)): [(99, leaf) for leaf in range(99)],
    }
    edges_by_component[500, 501] = [(500, 501), (501, 500), (500, 501)]
    edges_df = create_df(
        spark,
        [edge for edges in edges_by_component.values() for edge in edges],
        "a int, b int",
    )
    expected = Counter(
        (node, min(nodes), len(nodes)) for nodes in edges_by_component for node in nodes
    )
    assert (
        row_counts(
            connected_components(edges_df), "node", "component", "component_size"
        )
        == expected
    )


def test_groups_nodes_by_shared_non_null_values(spark, large_tables):
    rows = [
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        ("c", "y"),
        ("d", None),
        ("e", None),
        ("f", "z"),
        ("f", "z"),
    ]
    groups_df = group_by_shared_values(
        create_df(spark, rows, "id string, name string"), "id", ["name"]
    )
    assert row_counts(groups_df, "node", "component") == Counter(
        [("a", "a"), ("b", "a"), ("c", "a")]
    )


def is_one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


@pytest.mark.parametrize("chunk", [2, 64])
def test_finds_all_pairs_with_edit_distance_one(spark, chunk):
    texts = {
        "".join(chars)
        for length in range(5)
        for chars in product("a😀_", repeat=length)
    }
    long_text = "".join(Random(5).choices("ab", k=200))
    texts |= {
        long_text[:pos] + inserted + long_text[pos + num_deleted :]
        for pos in (0, 63, 64, 199)
        for inserted in ("", "c")
        for num_deleted in (0, 1)
    }
    pairs_df = find_one_edit_pairs(
        create_df(spark, [(text,) for text in texts], "text string"), "text", chunk
    )
    assert row_counts(pairs_df) == Counter(
        pair for pair in combinations(sorted(texts), 2) if is_one_edit(*pair)
    )


@pytest.fixture(scope="module")
def baskets() -> dict[str, list[str]]:
    rng = Random(6)
    items = [f"item {i:02d}" for i in range(12)]
    return {"all": items} | {
        f"basket {i}": sorted(rng.sample(items, rng.randint(1, 10))) for i in range(40)
    }


@pytest.fixture(scope="module")
def blocked(spark, baskets) -> Baskets:
    pairs = [(basket, item) for basket, items in baskets.items() for item in items]
    df = create_df(
        spark,
        [*pairs, *pairs[:30], (None, "item 01"), ("all", None)],
        "holder string, thing string",
    )
    return Baskets.of(df, "holder", "thing", shard_rows=80, block_cells=36)


def test_cooccurrence_counts_each_item_pair_once_across_blocks(baskets, blocked):
    pair_counts = Counter(
        pair
        for items in baskets.values()
        for pair in combinations_with_replacement(items, 2)
    )
    expected = Counter(
        (a, b, count, pair_counts[a, a], pair_counts[b, b])
        for (a, b), count in pair_counts.items()
        if count >= 10
    )
    assert blocked.shards > 1
    assert row_counts(blocked.together(at_least=10)) == expected


def test_best_additions_match_brute_force_ranking(spark, baskets, blocked):
    rng = Random(7)
    weights = {
        pair: float(rng.randrange(3)) for pair in product(baskets["all"], repeat=2)
    }
    expected = Counter()
    for basket, basket_items in baskets.items():
        scores = {
            item: sum(weights[source, item] for source in basket_items)
            for item in baskets["all"]
            if item not in basket_items
        }
        top_items = sorted(scores, key=lambda item: (-scores[item], item))[:3]
        expected.update(
            (basket, item, scores[item], rank)
            for rank, item in enumerate(top_items, start=1)
        )

    weights_df = create_df(
        spark,
        [(*pair, weight) for pair, weight in weights.items()],
        "source string, item string, weight double",
    )
    assert row_counts(blocked.best_additions(weights_df, 3)) == expected
