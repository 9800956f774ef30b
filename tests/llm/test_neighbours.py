"""Tests for approximate nearest neighbour search: recall, exact scores and bucket probe order."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from forecourt.llm.multiprobe import HashTables, lift_queries, lift_vectors
from forecourt.llm.neighbours import NeighbourSearch
from forecourt.llm.queries import nearest_embedding_neighbours
from tests.llm.corpora import read_sample_rows, with_clashing_columns
from tests.support import create_df


def embeddings(spark, rows):
    return with_clashing_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>")
    )


def exact_neighbour_pairs(
    vectors: np.ndarray, query_ids, k: int
) -> set[tuple[int, int]]:
    rankings = {
        query_id: np.argsort(-vectors @ vectors[query_id], kind="stable")
        for query_id in query_ids
    }
    return {
        (query_id, vec_id)
        for query_id, ranking in rankings.items()
        for vec_id in ranking[ranking != query_id][:k].tolist()
    }


def test_probes_are_ordered_by_distance_from_query():
    tables = HashTables(6, functions=4, probes=30)
    query = np.random.default_rng(1).normal(size=(1, 6))
    bucket_offsets = tables._project(query)[0, 0] % 1
    hash_multipliers = tables._random_parts[2][0]
    perturbations = np.array(list(product([-1, 0, 1], repeat=4)))
    costs = (
        (perturbations == -1) * bucket_offsets**2
        + (perturbations == 1) * (1 - bucket_offsets) ** 2
    ).sum(axis=1)
    expected = (
        tables.buckets(query)[0]
        + perturbations[np.argsort(costs)[:30]] @ hash_multipliers
    )
    assert tables.probe_sequences(query)[0, 0].tolist() == expected.tolist()


def test_clustered_vectors_with_varying_norms_need_few_candidates(spark, large_tables):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(60, 24))
    vectors = (
        centroids[np.arange(3000) % 60] + rng.normal(0, 0.15, (3000, 24))
    ) * rng.uniform(0.9, 1, (3000, 1))
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    query_ids = range(0, 3000, 7)
    search = NeighbourSearch(
        embeddings_df,
        embeddings_df.filter("vec_id % 7 = 0"),
        count=10,
        block_values=24 * 400,
    )
    tables = search.tune()
    neighbours_df = search.approximate(tables)

    pairs = {(row.query_id, row.vec_id) for row in neighbours_df.collect()}
    recall = len(pairs & exact_neighbour_pairs(vectors, query_ids, 10)) / (
        10 * len(query_ids)
    )
    assert (
        len(pairs) == 10 * len(query_ids)
        and search.recall(neighbours_df) == recall >= 0.9
    )
    lifted_vectors = lift_vectors(vectors, np.linalg.norm(vectors, axis=1).max())
    assert np.mean(
        [
            len(candidates)
            for candidates in tables.candidates(
                lifted_vectors, lift_queries(vectors[query_ids])
            )
        ]
    ) < 0.3 * len(vectors)


def test_ties_are_broken_by_vector_id(spark):
    vector = np.random.default_rng(3).normal(size=67).tolist()
    embeddings_df = embeddings(spark, [(vec_id, vector) for vec_id in range(500)])
    neighbours = (
        NeighbourSearch(
            embeddings_df,
            embeddings_df.filter("vec_id = 2"),
            count=4,
            block_values=67 * 100,
        )
        .approximate()
        .collect()
    )
    assert sorted(row[1:3] for row in neighbours) == [(1, 0), (2, 1), (3, 3), (4, 4)]


def test_skips_invalid_rows_and_fills_incomplete_results(spark):
    valid_rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [-3, 1]),
        (3, [5]),
        (3, [4, 9]),
        (4, [0, 1, 7]),
    ]
    invalid_rows = [
        (None, [1, 2]),
        *enumerate([None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]], start=5),
    ]
    embeddings_df = embeddings(spark, valid_rows + invalid_rows)
    search = NeighbourSearch(
        embeddings_df, embeddings_df.filter("vec_id = 1 OR vec_id > 4")
    )
    for tables in (None, HashTables(4, functions=20, width=0.01)):
        assert sorted(search.approximate(tables).collect()) == [
            (1, 1, 3, 5.0),
            (1, 2, 4, 2.0),
            (1, 3, 2, -1.0),
        ]


def test_handles_empty_embeddings_or_queries(spark):
    single_row_df = embeddings(spark, [(1, [1])])
    empty_df = embeddings(spark, [])
    assert NeighbourSearch(single_row_df, empty_df).approximate().isEmpty()
    assert NeighbourSearch(empty_df, single_row_df).approximate().isEmpty()


def test_sample_search_meets_recall_target_with_exact_scores(spark, sample_tables):
    data_dir = sample_tables / "sf0.1"
    rows = sorted(
        read_sample_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    query_ids = range(0, len(rows), 20)
    neighbours = sorted(nearest_embedding_neighbours(spark, str(data_dir)).collect())

    assert [row[:2] for row in neighbours] == list(product(query_ids, range(1, 21)))
    assert [row.score for row in neighbours] == pytest.approx(
        [vectors[a] @ vectors[b] for a, _, b, _ in neighbours], abs=1e-14
    )
    assert all(
        row.score <= previous.score
        for previous, row in zip(neighbours, neighbours[1:])
        if row.rank > 1
    )
    assert len(
        {(row.query_id, row.vec_id) for row in neighbours}
        & exact_neighbour_pairs(vectors, query_ids, 20)
    ) >= 0.9 * len(neighbours)
