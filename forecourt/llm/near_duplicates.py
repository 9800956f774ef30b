"""Jaccard similarity self-join of a corpus on word shingles, with Bayesian candidate pruning.

1. A single pass computes a digest and a MinHash signature per document. Exact duplicates are collapsed into one
   distinct *text* with a count.
2. Texts whose signatures match in an LSH band share a bucket. Large buckets are split into blocks, and each pair
   of blocks forms a *tile*, so a task processes at most one tile at a time however skewed the buckets are.
3. Each candidate pair is assigned to its first matching band. Its MinHash values are compared incrementally,
   and it is pruned once the posterior probability of reaching the threshold falls below the tolerance.
4. Only texts in a surviving pair are shuffled to their tile, where the pair is verified by exact Jaccard similarity.

Clustering never shuffles the pairs: each tile emits a link count and one edge per text. Pairs are also skipped
within a *clique* of close variants of one text (see :mod:`forecourt.llm.cliques`), whose link counts follow from
its size. Only texts outside a bucket's largest clique are compared with every other text in the bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from forecourt.llm.batches import (
    group_offsets,
    slice_by_weight,
    configure_workers,
    ranges,
    utf8_bytes,
    rebatch_by_group,
)
from forecourt.llm.cliques import find_cliques
from forecourt.llm.frames import (
    join_annotations,
    pack_with_key,
    checkpoint_and_clean_shuffle,
)
from forecourt.llm.minhash import SIGNATURE_DTYPE, MinHashSimilarity, exact_jaccard
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup
from forecourt.sources.tables import empty_dataframe

BLOCK_TEXTS = 512

_BLOCK_SHINGLES = 200_000
_PAIRS_PER_BATCH = 20_000
_TILE_KEYS = ["bucket", "band", "low_block", "high_block"]
_TileReporter = Callable[[MinHashSimilarity, pa.RecordBatch], pa.Table]


class JaccardJoin:
    """Find near-duplicate links in a corpus. Signatures and LSH buckets are computed on construction.

    Documents with the same words, ignoring case and whitespace, are exact duplicates and link to each other, as
    do repeated rows. Texts that are null or contain no words have no links. The similarity threshold is
    inclusive. ``block_texts`` controls the tile size and does not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: MinHashSimilarity = MinHashSimilarity(),
        block_texts: int = BLOCK_TEXTS,
    ):
        configure_workers(docs.sparkSession)
        self._similarity = similarity
        self._block_texts = block_texts
        self._docs = pack_with_key(docs)
        keyed_docs = self._docs.select("key", "doc.doc_id", "doc.text")
        schema = f"{keyed_docs.drop('text').schema.toDDL()}, content binary, shingles long, signature binary"
        self._sketches = checkpoint_and_clean_shuffle(
            keyed_docs.mapInArrow(partial(_compute_signatures, similarity), schema)
        )
        self._texts = checkpoint_and_clean_shuffle(
            self._sketches.filter("shingles > 0")
            .groupBy("content", "shingles", "signature")
            .agg(
                F.min("key").alias("key"),
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
            )
        )
        self._members = checkpoint_and_clean_shuffle(
            _get_bucket_members(self._texts, similarity, block_texts)
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``class_id``, ``n_links``, ``is_duplicate`` and ``text_id`` for each document.

        A class is a connected component of the link graph, identified by its smallest ``doc_id``. All other
        documents in the class are duplicates. ``n_links`` counts directly linked documents, including exact
        duplicates. ``text_id`` is the smallest ``doc_id`` among a document and its exact duplicates.
        """
        return self._keyed_classes().drop("key")

    def representatives(self) -> DataFrame:
        """Return the deduplicated documents: exactly one unmodified row per class."""
        duplicates = checkpoint_and_clean_shuffle(
            self._keyed_classes().filter("is_duplicate").select("key")
        )
        return join_annotations(self._docs, duplicates, "left_anti").select("doc.*")

    def links(self) -> DataFrame:
        """Return each link between distinct texts once, as ``text_id_a`` < ``text_id_b`` with its ``similarity``."""
        no_cliques = empty_dataframe(self._docs.sparkSession, "key long, clique long")
        links = self._verified(
            no_cliques, _list_links, "key_a long, key_b long, similarity double"
        )
        for side in "ab":
            text_ids = self._texts.select("key", "doc_id").toDF(
                f"key_{side}", f"text_id_{side}"
            )
            links = links.join(text_ids, f"key_{side}")
        return links.select("text_id_a", "text_id_b", "similarity")

    def _verified(
        self, cliques: DataFrame, reporter: _TileReporter, schema: str
    ) -> DataFrame:
        """Verify each tile's candidate pairs with ``reporter``, skipping pairs within the same clique."""
        similarity = self._similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return reporter(
                similarity, tile.sort_by("block").combine_chunks().to_batches()[0]
            )

        tiles = _build_tiles(self._members, cliques, self._texts, self._block_texts)
        sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, "block"
        )
        candidates = checkpoint_and_clean_shuffle(
            sorted_tiles.mapInArrow(
                partial(_filter_paired_rows, similarity), tiles.schema
            )
        )
        with_texts = candidates.join(self._docs.select("key", "doc.text"), "key")
        return with_texts.groupBy(*_TILE_KEYS).applyInArrow(verify_tile, schema)

    def _link_reports(self) -> DataFrame:
        """Return each text's ``key``, a ``hub`` node in its class and its ``partners`` count, per clique and tile."""
        large_bucket_members = self._members.filter(col("load") > self._block_texts)
        cliques = find_cliques(
            large_bucket_members, self._docs.select("key", "doc.text"), self._similarity
        )
        clique_members = checkpoint_and_clean_shuffle(
            cliques.join(self._texts.select("key", "copies"), "key")
        )
        totals = checkpoint_and_clean_shuffle(
            clique_members.groupBy("clique").agg(
                F.min("key").alias("hub"), F.sum("copies").alias("documents")
            )
        )
        clique_summaries = lookup(clique_members, totals, "clique").selectExpr(
            "key", "hub", "documents - copies AS partners"
        )
        tile_summaries = self._verified(
            cliques, _summarise_tile_links, "key long, hub long, partners long"
        )
        return checkpoint_and_clean_shuffle(
            tile_summaries.unionByName(clique_summaries)
        )

    def _keyed_classes(self) -> DataFrame:
        summaries = self._link_reports()
        components = connected_components(
            summaries.filter("key != hub").select("key", "hub").toDF("a", "b")
        )
        labelled_components = lookup(
            components,
            self._texts.select("key", "doc_id").toDF("component", "class_id"),
            "component",
        )
        link_counts = summaries.groupBy("key").agg(F.sum("partners").alias("partners"))
        linked_texts = labelled_components.withColumnRenamed("node", "key").join(
            link_counts, "key"
        )
        texts = self._texts.join(linked_texts, "key", "left").select(
            "content",
            col("doc_id").alias("text_id"),
            coalesce("component", "key").alias("class_key"),
            coalesce("class_id", "doc_id").alias("class_id"),
            (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
        )
        documents = self._sketches.select("key", "doc_id", "content")
        return lookup(
            documents,
            checkpoint_and_clean_shuffle(texts.filter("n_links > 0")),
            "content",
        ).select(
            "key",
            "doc_id",
            coalesce("class_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
            (coalesce("class_key", "key") != col("key")).alias("is_duplicate"),
            coalesce("text_id", "doc_id").alias("text_id"),
        )


def _compute_signatures(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles = similarity.shingles(batch["text"])
        digests = [
            blake2b(hashes, digest_size=16).digest()
            for hashes in np.split(shingles.hashes, shingles.offsets[1:-1])
        ]
        signatures = [row.tobytes() for row in similarity.signatures(shingles)]
        columns = [
            batch["key"],
            batch["doc_id"],
            digests,
            np.diff(shingles.offsets),
            signatures,
        ]
        yield pa.record_batch(
            columns, ["key", "doc_id", "content", "shingles", "signature"]
        )


def _get_bucket_members(
    texts: DataFrame, similarity: MinHashSimilarity, block_texts: int
) -> DataFrame:
    """Return each text's ``key`` and weight (``room``) per shared ``bucket``, with the bucket's total (``load``)."""
    band_bytes = similarity.band_values * SIGNATURE_DTYPE.itemsize
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = texts.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.bands - 1)))
    )
    banded = banded.withColumn("bucket", bucket)
    # Weight by shingle count so that a block holds either many short texts or a few long ones.
    weight = ceil(least(col("shingles") / _BLOCK_SHINGLES, lit(1)) * block_texts)
    members = banded.select("bucket", "band", "key", weight.alias("room"))
    buckets = members.groupBy("bucket").agg(
        count("*").alias("texts"), F.sum("room").alias("load")
    )
    return lookup(
        members,
        checkpoint_and_clean_shuffle(buckets.filter("texts > 1").drop("texts")),
        "bucket",
        how="inner",
    )


def _build_tiles(
    members: DataFrame, cliques: DataFrame, texts: DataFrame, block_texts: int
) -> DataFrame:
    """Replicate each text's signature to every tile it belongs to, in each of its buckets.

    In a multi-block bucket, the largest clique gets dedicated *inner* blocks. These are paired only with the
    remaining *outer* blocks, so a bucket consisting of a single clique produces no tiles.
    """
    members = members.join(cliques, "key", "left")
    clique_members = members.filter(isnotnull("clique") & (col("load") > block_texts))
    clique_loads = clique_members.groupBy("bucket", "clique").agg(
        F.sum("room").alias("load")
    )
    largest_cliques = checkpoint_and_clean_shuffle(
        clique_loads.groupBy("bucket").agg(
            F.max(struct("load", "clique")).alias("largest")
        )
    )

    inner_load = coalesce("largest.load", lit(0))
    n_inner, n_outer = (
        ceil(load / block_texts) for load in (inner_load, col("load") - inner_load)
    )
    is_inner = col("clique") == col("largest.clique")
    key_hash = xxhash64("key")
    block = when(is_inner, n_outer + pmod(key_hash, n_inner)).otherwise(
        pmod(key_hash, n_outer)
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    return (
        lookup(members, largest_cliques, "bucket")
        .select(
            "bucket",
            "band",
            "key",
            "clique",
            block.alias("block"),
            n_paired_blocks.alias("blocks_met"),
        )
        .filter("blocks_met > 0")
        .join(texts.select("key", "copies", "signature"), "key")
        .withColumn("other", explode(sequence(lit(0), col("blocks_met") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .select(*_TILE_KEYS, "block", "key", "clique", "copies", "signature")
    )


def _generate_candidate_pairs(
    similarity: MinHashSimilarity, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield the row index pairs that survive pruning, skipping pairs within the same clique.

    ``batch`` must contain complete tiles, sorted by tile and block.
    """
    *tile_keys, block = (batch[name].to_numpy() for name in [*_TILE_KEYS, "block"])
    _, band, low_block, high_block = tile_keys
    tile_end, block_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (group_offsets(*tile_keys), group_offsets(*tile_keys, block))
    )
    row_indices = np.arange(len(batch))
    first_candidate = np.where(low_block == high_block, row_indices + 1, block_end)
    counts = tile_end - first_candidate

    signatures = (
        utf8_bytes(batch["signature"])[0].view(SIGNATURE_DTYPE).reshape(len(batch), -1)
    )
    codes = similarity.band_codes(signatures)[:, : band.max() + 1]
    cliques = batch["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        pairs = np.stack(
            [
                np.repeat(row_indices[chunk], counts[chunk]),
                ranges(first_candidate[chunk], counts[chunk]),
            ]
        )
        pairs = pairs[
            :, (cliques[pairs[0]] < 0) | (cliques[pairs[0]] != cliques[pairs[1]])
        ]
        first_common_band = (codes[pairs[0]] == codes[pairs[1]]).argmax(axis=1)
        yield similarity.prune(
            signatures, pairs[:, first_common_band == band[pairs[0]]]
        )


def _filter_paired_rows(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, _TILE_KEYS):
        is_paired = np.zeros(len(batch), bool)
        for pairs in _generate_candidate_pairs(similarity, batch):
            is_paired[pairs] = True
        yield batch.filter(is_paired)


def _find_links(
    similarity: MinHashSimilarity, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs that meet the threshold, and their Jaccard similarities."""
    pairs = np.concatenate(list(_generate_candidate_pairs(similarity, tile)), axis=1)
    scores = exact_jaccard(similarity.shingles(tile["text"]), pairs)
    return (
        pairs[:, scores >= similarity.threshold],
        scores[scores >= similarity.threshold],
    )


def _list_links(similarity: MinHashSimilarity, tile: pa.RecordBatch) -> pa.Table:
    pairs, scores = _find_links(similarity, tile)
    keys = tile["key"].to_numpy()[pairs]
    return pa.table(
        {"key_a": keys.min(axis=0), "key_b": keys.max(axis=0), "similarity": scores}
    )


def _summarise_tile_links(
    similarity: MinHashSimilarity, tile: pa.RecordBatch
) -> pa.Table:
    """Return each linked text's count of linked documents and the smallest key in its component within the tile."""
    pairs, _ = _find_links(similarity, tile)
    keys = tile["key"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = pairs.ravel(), pairs[::-1].ravel()
    link_counts = np.zeros_like(copies)
    component_keys = keys.copy()
    np.add.at(link_counts, src, copies[dst])
    while (component_keys[src] != component_keys[dst]).any():
        np.minimum.at(component_keys, src, component_keys[dst])
    return pa.table(
        {"key": keys, "hub": component_keys, "partners": link_counts}
    ).filter(link_counts > 0)
