"""Tests that the Jaccard join returns the same pairs as a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat_ws, lit

from forecourt.llm.cliques import find_cliques
from forecourt.llm.minhash import MinHashSimilarity, fewest_matches
from forecourt.llm.near_duplicates import JaccardJoin
from forecourt.llm.queries import near_duplicate_classes
from tests.llm.corpora import (
    BLANK_TEXTS,
    replace_words,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import row_counts, values


def brute_force_similar_pairs(
    texts: dict[int, str | None],
) -> dict[tuple[int, int], float]:
    tokenized = {
        doc_id: text.lower().split()
        for doc_id, text in texts.items()
        if text and text.strip()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in tokenized.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    similarities = {
        (a, b): count / (len(shingles[a]) + len(shingles[b]) - count)
        for (a, b), count in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_clusters(texts: dict[int, str | None]) -> Counter:
    edges = brute_force_similar_pairs(texts)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_edges := [
        (a, b) for a, b in edges if cluster_ids[a] != cluster_ids[b]
    ]:
        for a, b in unmerged_edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return Counter(
        (doc_id, cluster_ids[doc_id], degrees[doc_id], cluster_ids[doc_id] != doc_id)
        for doc_id in texts
    )


def test_pairs_and_clusters_match_brute_force_when_hot_bucket_is_tiled(
    spark, large_tables
):
    rng = Random(1)
    original = generate_text(1, 120)
    long_text = generate_text(2, 60_000)
    near_duplicates = {
        replace_words(original, *rng.sample(range(120), rng.randint(1, 3)))
        for _ in range(60)
    }
    chain = [
        replace_words(generate_text(3, 100), *range(5, 5 + 10 * n_edits, 10))
        for n_edits in range(9)
    ]
    at_threshold = [generate_text(4, 54), generate_text(4, 44), generate_text(4, 35)]
    duplicates = [original] * 30 + [
        original.upper().replace(" ", "\n "),
        "two words",
        "Two  words",
        "two other words",
    ]
    all_texts = [
        *sorted(near_duplicates),
        *chain,
        *at_threshold,
        *duplicates,
        long_text,
        replace_words(long_text, 59_000),
        *BLANK_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))
    join = JaccardJoin(documents(spark, texts.items()), block_texts=16)

    cluster_rows = join.classes().collect()
    assert Counter(row[:4] for row in cluster_rows) == brute_force_clusters(texts)
    distinct_texts = {row.text_id: texts[row.text_id] for row in cluster_rows}
    assert row_counts(join.links()) == Counter(
        (*pair, similarity)
        for pair, similarity in brute_force_similar_pairs(distinct_texts).items()
    )
    assert 0.8 in brute_force_similar_pairs(distinct_texts).values()


def test_link_counts_are_exact_with_connected_cliques_duplicates_and_outliers(spark):
    rng = Random(2)
    first = generate_text(1, 200)
    second = f"{generate_text(1, 186)} {generate_text(2, 14)}"
    near_duplicates = [
        replace_words(original, position)
        for original in (first, second, generate_text(3, 200))
        for position in range(0, 200, 6)
    ]
    outliers = [
        replace_words(first, *rng.sample(range(200), n_edits))
        for n_edits in (3, 4, 5, 9)
        for _ in range(4)
    ]
    texts = dict(
        enumerate([*near_duplicates, *outliers, *near_duplicates[::7], outliers[0]])
    )
    clusters_df = JaccardJoin(documents(spark, texts.items()), block_texts=8).classes()
    assert row_counts(clusters_df.drop("text_id")) == brute_force_clusters(texts)


def test_counts_all_links_in_cluster_too_large_for_pairwise_comparison(spark):
    n_docs = 30_000
    text = concat_ws(" ", lit(generate_text(1, 30)), "id", lit(generate_text(2, 30)))
    clusters_df = JaccardJoin(
        spark.range(n_docs).select(col("id").alias("doc_id"), text.alias("text"))
    ).classes()
    assert row_counts(clusters_df.groupBy("class_id", "n_links").count()) == Counter(
        [(0, n_docs - 1, n_docs)]
    )


def test_clique_contains_only_texts_guaranteed_to_meet_threshold(spark):
    # With 12 unique words each, two texts share 96 of 120 shingles, which is exactly the threshold.
    texts = {
        doc_id: f"{generate_text(0, 100)} {generate_text(doc_id, 12 if doc_id <= 10 else 13)}"
        for doc_id in range(1, 21)
    }
    docs_df = documents(spark, texts.items()).select(col("doc_id").alias("key"), "text")
    hot_bucket_df = docs_df.selectExpr("key", "7L AS bucket", "20L AS load")
    assert values(
        find_cliques(hot_bucket_df, docs_df, MinHashSimilarity()), "key"
    ) == list(range(1, 11))
    assert set(brute_force_similar_pairs(texts)) == set(combinations(range(1, 11), 2))


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    first = generate_text(1, 80)
    second = generate_text(2, 80)
    expected = [
        (1, first),
        (1, second),
        (None, generate_text(3, 80)),
        (4, None),
        (4, None),
    ]
    docs_df = documents(
        spark, [(None, first), (2, replace_words(first, 0)), (1, first), *expected]
    )
    assert row_counts(JaccardJoin(docs_df).representatives()) == row_counts(
        documents(spark, expected)
    )


@pytest.mark.parametrize("texts", [[], BLANK_TEXTS], ids=["no rows", "no words"])
def test_empty_or_blank_corpus_has_no_links(spark, texts):
    clusters_df = JaccardJoin(documents(spark, enumerate(texts))).classes()
    assert row_counts(clusters_df) == Counter(
        (doc_id, doc_id, 0, False, doc_id) for doc_id in range(len(texts))
    )


@pytest.mark.parametrize("compared", [32, 96, 205])
def test_pruning_bound_is_where_posterior_crosses_tolerance(compared):
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches: int) -> float:
        likelihood = grid**n_matches * (1 - grid) ** (compared - n_matches)
        return likelihood[grid >= 0.8].sum() / likelihood.sum()

    bound = fewest_matches(compared, 0.8, 1e-7)
    assert compute_posterior(bound - 1) < 1e-7 <= compute_posterior(bound)


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash, n_pairs = MinHashSimilarity(), 500
    texts = [
        generate_text(seed, n_shingles + 4)
        for n_shingles in (100, 80, 45)
        for seed in range(n_pairs)
    ]
    signatures = minhash.signatures(minhash.shingles(pa.array(texts)))
    similar_pairs, dissimilar_pairs = (
        np.stack([np.arange(n_pairs), np.arange(n_pairs) + offset])
        for offset in (n_pairs, 2 * n_pairs)
    )
    match_rates = (signatures[similar_pairs[0]] == signatures[similar_pairs[1]]).mean(
        axis=1
    )
    assert match_rates.mean() == pytest.approx(0.8, abs=0.005)
    assert match_rates.var() == pytest.approx(0.8 * 0.2 / signatures.shape[1], rel=0.2)
    assert (
        minhash.prune(signatures, similar_pairs).shape[1],
        minhash.prune(signatures, dissimilar_pairs).shape[1],
    ) == (n_pairs, 0)


def test_sample_corpus_clusters_match_brute_force(spark, corpus):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(corpus, "documents")
    }
    assert row_counts(
        near_duplicate_classes(spark, corpus).drop("text_id")
    ) == brute_force_clusters(texts)
