"""Item co-occurrence across baskets, computed with blocked matrix multiplication.

Enumerating the pairs in each basket is quadratic in basket size. Instead, baskets are partitioned into
shards and items into tiles; each task multiplies one block of the binary basket-by-item matrix and emits
each pair once per shard. Block size is independent of data volume.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from forecourt.functions.sales import row_count, sum_or_zero
from forecourt.operators.joins import lookup_all
from forecourt.operators.ranking import top_per_group
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import get_shuffle_partitions

SHARD_ROWS = 500_000
"""Maximum basket-item pairs per shard. Shards can shrink to a tenth of this to increase parallelism."""
BLOCK_CELLS = 2**20


@dataclass(frozen=True)
class Baskets:
    """Distinct ``basket`` and ``item`` pairs (both strings), with the counts used to size the blocks."""

    pairs: DataFrame
    support: DataFrame
    """Each ``item`` and the number of ``baskets`` that contain it."""
    item_count: int
    shards: int
    block_cells: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        shard_rows: int = SHARD_ROWS,
        block_cells: int = BLOCK_CELLS,
    ) -> Baskets:
        """Build baskets from two columns, dropping nulls and duplicates."""
        pairs = materialise(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        support = materialise(pairs.groupBy("item").agg(row_count("baskets")))
        item_count, pair_count = support.agg(
            row_count(), sum_or_zero("baskets")
        ).first()
        min_shards = min(
            get_shuffle_partitions(df.sparkSession),
            _num_partitions(pair_count * 10, shard_rows),
        )
        return cls(
            pairs,
            support,
            item_count,
            max(_num_partitions(pair_count, shard_rows), min_shards),
            block_cells,
        )

    def basket_count(self) -> int:
        """Return the number of distinct baskets."""
        return self.pairs.select("basket").distinct().count()

    def together(self, at_least: int = 1) -> DataFrame:
        """Return co-occurring pairs ``item_a <= item_b`` with ``baskets_both``, ``baskets_a`` and ``baskets_b``."""
        num_tiles = _num_partitions(self.item_count, math.isqrt(self.block_cells))
        tiled = (
            self._sharded()
            .withColumn("tile", _hash_partition_id("item", num_tiles))
            .withColumn("other", _explode_partition_ids(num_tiles))
        )
        paired = tiled.withColumns(
            {"low": least("tile", "other"), "high": greatest("tile", "other")}
        )
        counts = (
            self._in_blocks(paired, ["low", "high"], num_tiles)
            .applyInPandas(
                _make_block_counter(self.block_cells),
                "item_a string, item_b string, baskets_both long",
            )
            .groupBy(
                least("item_a", "item_b").alias("item_a"),
                greatest("item_a", "item_b").alias("item_b"),
            )
            .agg(F.sum("baskets_both").alias("baskets_both"))
            .where(col("baskets_both") >= at_least)
        )
        support_lookups = {
            f"item_{side}": self.support.toDF(f"item_{side}", f"baskets_{side}")
            for side in "ab"
        }
        return lookup_all(materialise(counts), support_lookups)

    def best_additions(self, weights: DataFrame, top_n: int) -> DataFrame:
        """Recommend the ``top_n`` items not already in each basket, as ``basket, item, score, rank_no``.

        ``weights`` has columns ``source``, ``item`` and ``weight``. An item's score is the sum of its weights
        from the source items in the basket. Every item in ``weights`` is scored, so the ranking is exact;
        ties are broken by item in ascending order.
        """
        num_tiles = _num_partitions(self.item_count**2, self.block_cells)
        basket_items = self._sharded().withColumn(
            "tile", _explode_partition_ids(num_tiles)
        )
        # Weights are replicated to every shard. Repartition first so the explode is not limited to a few tasks.
        repartitioned = weights.repartition(
            min(self.shards, get_shuffle_partitions(weights.sparkSession)),
            "source",
            "item",
        )
        replicated_weights = repartitioned.withColumn(
            "tile", _hash_partition_id("item", num_tiles)
        ).withColumn("shard", _explode_partition_ids(self.shards))
        top_per_tile = (
            self._in_blocks(basket_items, ["tile"], num_tiles)
            .cogroup(self._in_blocks(replicated_weights, ["tile"], num_tiles))
            .applyInPandas(
                _make_block_scorer(self.block_cells, top_n),
                "basket string, item string, score double",
            )
        )
        return top_per_group(top_per_tile, ["basket"], [desc("score"), "item"], top_n)

    def _sharded(self) -> DataFrame:
        return self.pairs.withColumn("shard", _hash_partition_id("basket", self.shards))

    def _in_blocks(
        self, df: DataFrame, tile_cols: list[str], num_tiles: int
    ) -> GroupedData:
        """Group by shard and tiles. Blocks are few and expensive, so they are assigned round-robin, not by hash."""
        num_tasks = min(
            self.shards * num_tiles ** len(tile_cols),
            get_shuffle_partitions(df.sparkSession),
        )
        partition_id = col("shard") + pmod(F.hash(*tile_cols), lit(num_tasks))
        return (
            df.withColumn("turn", partition_id)
            .repartitionById(num_tasks, "turn")
            .groupBy("turn", "shard", *tile_cols)
        )


def _num_partitions(total_size: int, partition_size: int) -> int:
    return max(1, math.ceil(total_size / partition_size))


def _hash_partition_id(column: str, num_partitions: int) -> Column:
    return pmod(xxhash64(column), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


# The task functions below are closures so that Spark serializes them by value: executors need numpy and
# pandas, but not this package.


def _make_slicer(block_cells: int):
    def iter_slices(
        row_idx: np.ndarray, col_idx: np.ndarray, width: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start row, dense slice) for the binary matrix with ones at the given coordinates."""
        order = np.argsort(row_idx)
        row_idx, col_idx = row_idx[order], col_idx[order]
        height = max(1, block_cells // width)
        num_rows = row_idx[-1] + 1
        for start in range(0, num_rows, height):
            entries = slice(*np.searchsorted(row_idx, [start, start + height]))
            matrix = np.zeros((min(height, num_rows - start), width))
            matrix[row_idx[entries] - start, col_idx[entries]] = 1
            yield start, matrix

    return iter_slices


def _make_block_counter(block_cells: int):
    iter_slices = _make_slicer(block_cells)

    def count_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        *_, low, high = key
        col_idx, items = pd.factorize(block["item"])
        counts = sum(
            matrix.T @ matrix
            for _, matrix in iter_slices(
                pd.factorize(block["basket"])[0], col_idx, len(items)
            )
        )
        a, b = np.nonzero(np.triu(counts))
        if low != high:
            # Pairs within a single tile are counted by that tile's diagonal block.
            item_tiles = np.empty(len(items))
            item_tiles[col_idx] = block["tile"]
            is_cross_tile = item_tiles[a] != item_tiles[b]
            a, b = a[is_cross_tile], b[is_cross_tile]
        return pd.DataFrame(
            {
                "item_a": items[a],
                "item_b": items[b],
                "baskets_both": counts[a, b].astype("int64"),
            }
        )

    return count_block


def _make_block_scorer(block_cells: int, top_n: int):
    iter_slices = _make_slicer(block_cells)

    def score_block(
        basket_items: pd.DataFrame, item_weights: pd.DataFrame
    ) -> pd.DataFrame:
        if basket_items.empty or item_weights.empty:
            return pd.DataFrame(columns=["basket", "item", "score"])
        basket_idx, baskets = pd.factorize(basket_items["basket"])
        target_idx, targets = pd.factorize(item_weights["item"], sort=True)
        # Targets come first, so a slice's leading columns show which targets a basket already contains.
        sources = targets.append(
            [
                pd.Index(basket_items["item"].unique()),
                pd.Index(item_weights["source"].unique()),
            ]
        ).unique()
        weights = np.zeros((len(sources), len(targets)))
        weights[sources.get_indexer(item_weights["source"]), target_idx] = item_weights[
            "weight"
        ]

        results = []
        for start, matrix in iter_slices(
            basket_idx, sources.get_indexer(basket_items["item"]), len(sources)
        ):
            # Round off floating-point error from summation order, so equal scores tie on every machine.
            scores = np.where(
                matrix[:, : len(targets)] > 0, -np.inf, (matrix @ weights).round(9)
            )
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top_n]
            row, rank = np.nonzero(
                np.isfinite(np.take_along_axis(scores, top_idx, axis=1))
            )
            target = top_idx[row, rank]
            results.append(
                pd.DataFrame(
                    {
                        "basket": baskets[start + row],
                        "item": targets[target],
                        "score": scores[row, target],
                    }
                )
            )
        return pd.concat(results)

    return score_block
