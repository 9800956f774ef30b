"""Clique detection: verify that a group of texts is pairwise similar using one comparison per text.

A candidate group (the ``crowd`` column) is a set of texts that fills large MinHash buckets, such as templated pages
that differ only by date. Its *consensus* is the set of shingles present in the majority of a small sample of its
texts. Suppose the consensus has n shingles, and a text is missing m of them and has e extra ones. Any two texts
then have an intersection of at least n - m1 - m2 shingles and a union of at most n + e1 + e2. That ratio lies
between their values of (n - 2m) / (n + 2e), so the texts for which this value meets the threshold form a
*clique*: every pair of them is a near-duplicate.

The bound holds for any consensus. A poor consensus only leaves more texts for pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct, xxhash64

from forecourt.llm.frames import checkpoint_and_clean_shuffle
from forecourt.llm.minhash import MinHashSimilarity
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_per_group

_CONSENSUS_SAMPLE_SIZE = 9


def find_cliques(
    large_buckets: DataFrame, texts: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return the ``key`` and ``clique`` of each text that belongs to a clique.

    ``large_buckets`` has one row per text ``key`` in each large ``bucket``, with the bucket size in ``load``.
    ``texts`` maps each ``key`` to its ``text``.
    """
    groups = _assign_candidate_groups(large_buckets)
    members = checkpoint_and_clean_shuffle(groups.join(texts, "key"))
    samples = top_per_group(
        members, ["crowd"], [xxhash64("key")], _CONSENSUS_SAMPLE_SIZE, "voter"
    )
    consensus = samples.groupBy("crowd").applyInArrow(
        lambda sample: _compute_consensus(similarity, sample),
        "crowd long, consensus binary",
    )
    with_consensus = lookup(members, checkpoint_and_clean_shuffle(consensus), "crowd")
    return checkpoint_and_clean_shuffle(
        with_consensus.mapInArrow(
            partial(_flag_near_consensus, similarity), "key long, clique long"
        )
    )


def _assign_candidate_groups(large_buckets: DataFrame) -> DataFrame:
    """Assign each text to a candidate group (``crowd``), identified by a bucket ID.

    Each text maps to its largest bucket, and that bucket maps to the most common largest bucket among its texts.
    This puts a text in its group even if it differs in the one band on which most of the group matches.
    """
    largest_buckets = checkpoint_and_clean_shuffle(
        large_buckets.groupBy("key").agg(
            max_by("bucket", struct("load", "bucket")).alias("crowd")
        )
    )
    group_counts = (
        large_buckets.join(largest_buckets, "key").groupBy("bucket", "crowd").count()
    )
    bucket_groups = group_counts.groupBy("bucket").agg(
        max_by("crowd", struct("count", "crowd")).alias("crowd")
    )
    return checkpoint_and_clean_shuffle(
        lookup(
            largest_buckets.toDF("key", "bucket"),
            checkpoint_and_clean_shuffle(bucket_groups),
            "bucket",
        ).drop("bucket")
    )


def _shingle_sets(similarity: MinHashSimilarity, texts: pa.Array) -> list[np.ndarray]:
    shingles = similarity.shingles(texts)
    return [
        np.unique(shingles.hashes[start:end])
        for start, end in zip(shingles.offsets, shingles.offsets[1:])
    ]


def _compute_consensus(similarity: MinHashSimilarity, sample: pa.Table) -> pa.Table:
    """Compute one group's consensus. Sampled texts can be very long, so they are tokenized one at a time."""
    shingle_sets = [
        shingle_set
        for batch in sample.to_batches(1)
        for shingle_set in _shingle_sets(similarity, batch["text"])
    ]
    shingles, counts = np.unique(np.concatenate(shingle_sets), return_counts=True)
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "consensus": [shingles[2 * counts > len(shingle_sets)].tobytes()],
        }
    )


def _flag_near_consensus(
    similarity: MinHashSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def is_near_consensus(shingle_set: np.ndarray, consensus_bytes: bytes) -> bool:
        consensus = np.frombuffer(consensus_bytes, shingle_set.dtype)
        num_shared = len(np.intersect1d(shingle_set, consensus, assume_unique=True))
        num_missing = len(consensus) - num_shared
        num_extra = len(shingle_set) - num_shared
        return (len(consensus) - 2 * num_missing) / (
            len(consensus) + 2 * num_extra
        ) >= similarity.threshold

    for batch in batches:
        mask = map(
            is_near_consensus,
            _shingle_sets(similarity, batch["text"]),
            batch["consensus"].to_pylist(),
        )
        yield pa.record_batch({"key": batch["key"], "clique": batch["crowd"]}).filter(
            pa.array(mask, pa.bool_())
        )
