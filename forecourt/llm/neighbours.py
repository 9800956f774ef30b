"""Approximate nearest neighbour search by maximum inner product, using multi-probe locality-sensitive hashing.

Vectors are hash-partitioned by id into shards of bounded size, so identical vectors do not cause skew.
Each shard builds its own hash tables and processes the queries in blocks. For each query, it merges candidates
from the probed buckets of all tables, ranks them by exact inner product and emits a local top-k. The per-shard
results are then merged into a global top-k per query.

The appropriate selectivity of the tables depends on the data. They are tuned on a bounded sample of queries,
whose true neighbours among all vectors are computed by brute force. Unclustered vectors require probing
a large fraction of each shard, while clustered vectors need few probes.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from forecourt.llm.batches import configure_workers
from forecourt.llm.frames import checkpoint_and_clean_shuffle
from forecourt.llm.multiprobe import HashTables, lift_queries, lift_vectors
from forecourt.operators.ranking import top_per_group

BLOCK_VALUES = 1 << 21

_MAX_BLOCK_ROWS = 1 << 16
_TASKS_PER_CORE = 128


class NeighbourSearch:
    """Search ``vectors`` for the neighbours of ``queries``. Both need an integer ``vec_id`` and an ``embedding``.

    Results contain ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner product.
    Each query returns ``count`` rows, or all candidates if there are fewer, excluding the vector with its own id.
    Ties are broken by the smaller ``vec_id``. Rows are dropped if their id is null or their vector is null, all
    zeros or contains a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Shorter vectors are zero-padded.

    A task holds at most about ``block_values`` vector elements from each side, regardless of input size.
    """

    def __init__(
        self,
        vectors: DataFrame,
        queries: DataFrame,
        count: int = 20,
        block_values: int = BLOCK_VALUES,
    ):
        configure_workers(vectors.sparkSession)
        self._vectors = _clean_vectors(vectors)
        self._queries = _clean_vectors(queries)
        self._count = count
        norm = aggregate("embedding", lit(0.0), lambda acc, value: hypot(acc, value))
        max_length = coalesce(F.max(size("embedding")), lit(1))
        self._size, dimensions, self._max_norm = self._vectors.agg(
            F.count("*"), max_length, F.max(norm)
        ).first()
        self._dimensions = max(dimensions, self._queries.agg(max_length).first()[0])
        self._block_rows = min(
            math.ceil(block_values / self._dimensions), _MAX_BLOCK_ROWS
        )
        self._one_bucket = HashTables(self._dimensions + 1)

    def tune(
        self,
        recall: float = 0.96,
        sample_queries: int = 128,
        tables: int = 16,
        max_probes: int = 64,
        seed: int = 0,
    ) -> HashTables:
        """Return hash tables tuned to the target ``recall`` on a sample of at most ``sample_queries`` queries."""
        sample = checkpoint_and_clean_shuffle(
            self._queries.orderBy(xxhash64(lit(seed), "vec_id")).limit(sample_queries)
        )
        ground_truth = checkpoint_and_clean_shuffle(
            self._search(sample, self._one_bucket).join(
                sample.toDF("query_id", "query"), "query_id"
            )
        )
        pairs = (
            ground_truth.join(self._vectors, "vec_id")
            .select("query", "embedding")
            .toArrow()
        )
        if not len(pairs):
            return self._one_bucket
        queries, neighbours = (
            _to_matrix(column, self._dimensions) for column in pairs.columns
        )
        limits = HashTables(self._dimensions + 1, tables, probes=max_probes, seed=seed)
        return HashTables.tuned(
            lift_queries(queries),
            lift_vectors(neighbours, self._max_norm),
            recall,
            limits,
        )

    def approximate(self, tables: HashTables | None = None) -> DataFrame:
        """Return approximate nearest neighbours using ``tables``, which are tuned automatically if omitted.

        Queries with too few candidates in their probed buckets fall back to brute-force search.
        """
        results = checkpoint_and_clean_shuffle(
            self._search(self._queries, tables or self.tune())
        )
        complete_ids = results.filter(col("rank") == self._count).select("query_id")
        fallback_queries = checkpoint_and_clean_shuffle(
            self._queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if fallback_queries.isEmpty():
            return results
        return results.join(complete_ids, "query_id", "left_semi").unionByName(
            self._search(fallback_queries, self._one_bucket)
        )

    def exact(self) -> DataFrame:
        """Return the exact nearest neighbours using brute-force search."""
        return self._search(self._queries, self._one_bucket)

    def recall(self, results: DataFrame) -> float:
        """Return the fraction of all queries' true neighbours present in ``results``, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        joined = self.exact().join(
            results.select(*join_keys, lit(True).alias("is_found")), join_keys, "left"
        )
        hits, total = joined.agg(F.count("is_found"), F.count("*")).first()
        return hits / total if total else 1.0

    def _search(self, queries: DataFrame, tables: HashTables) -> DataFrame:
        count, max_norm = self._count, self._max_norm
        n_shards = max(math.ceil(self._size / self._block_rows), 1)
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(queries.count() / self._block_rows), math.ceil(n_cores / n_shards)
        )

        def assign_partition(n_partitions: int) -> Column:
            return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

        def explode_partitions(n_partitions: int) -> Column:
            return explode(sequence(lit(0), lit(n_partitions - 1)))

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _top_k_in_shard(shard, block, tables, max_norm, count)

        vector_tiles = self._vectors.withColumn(
            "shard", assign_partition(n_shards)
        ).withColumn("block", explode_partitions(n_blocks))
        query_tiles = queries.withColumn(
            "shard", explode_partitions(n_shards)
        ).withColumn("block", assign_partition(n_blocks))
        # Tiles are small but compute-heavy, so adaptive query execution must not coalesce their partitions.
        tile_keys = ["shard", "block"]
        n_tasks = min(2 * n_shards * n_blocks, n_cores * _TASKS_PER_CORE)
        vector_tiles, query_tiles = (
            side.repartition(n_tasks, *tile_keys).groupBy(*tile_keys)
            for side in (vector_tiles, query_tiles)
        )
        shard_results = vector_tiles.cogroup(query_tiles).applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        ranked = top_per_group(
            shard_results, ["query_id"], [desc("score"), "vec_id"], count, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = typed_vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return checkpoint_and_clean_shuffle(
        valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )


def _to_matrix(embeddings: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(embeddings), dimensions))
    has_value = (
        np.arange(dimensions) < pc.list_value_length(embeddings).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _top_k_in_shard(
    shard: pa.Table, block: pa.Table, tables: HashTables, max_norm: float, count: int
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(block):
        ids = shard["vec_id"].to_numpy()
        vectors, queries = (
            _to_matrix(side["embedding"], tables.dimensions - 1)
            for side in (shard, block)
        )
        candidates = tables.candidates(
            lift_vectors(vectors, max_norm), lift_queries(queries)
        )
        for query_id, query, rows in zip(
            block["vec_id"].to_numpy(), queries, candidates
        ):
            rows = rows[ids[rows] != query_id]
            # Unlike a BLAS product, einsum rounds every row the same way, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
            if len(rows) > count:
                meets_cutoff = scores >= np.partition(scores, -count)[-count]
                rows = rows[meets_cutoff]
                scores = scores[meets_cutoff]
            top_k = np.lexsort([ids[rows], -scores])[:count]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
