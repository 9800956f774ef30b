"""Benchmark decontamination: find exact and fuzzy copies of items in documents using only DataFrame functions.

Sliding windows of several widths start at every word of every document and are hashed to SimHash fingerprints. A
multi-index lookup finds every item window within a Hamming radius. The document passage aligned with the whole
item is then verified by computing its exact similarity to the item.

The window at each word of an item is no wider than the shortest quotation starting there that could meet the
threshold. A contiguous quotation that meets the threshold is therefore always found, regardless of case, whitespace
and punctuation. A copy with altered words is found if one of its windows stays within the radius.

The corpus is never shuffled: the index is broadcast in bounded-size shards, with one corpus scan per shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from forecourt.llm.frames import pack_with_key, checkpoint_and_clean_shuffle
from forecourt.llm.simhash import (
    BLOCKS,
    block_keys,
    block_probe_masks,
    hamming_distance,
    with_fingerprint,
)
from forecourt.operators.joins import lookup
from forecourt.operators.merge import union_by_name
from forecourt.operators.ranking import running_totals

WINDOW_WIDTHS = (1, 2, 3, 5, 7, 11, 23, 47)
"""Item windows are rounded down to these widths, since each distinct width costs one probe per document word."""


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    ``radius`` is the maximum Hamming distance between the 64-bit fingerprints of a candidate pair. ``threshold``
    is the minimum weighted Jaccard similarity between sets of shingles of ``shingle_words`` consecutive words.
    An item's shingle has weight 1 divided by the number of distinct items containing it, which down-weights
    shared templates; any other shingle in the passage has weight 1. Matching half of an item's shingles meets
    the default threshold.

    ``max_index_rows`` limits the size of each broadcast and does not affect results. A radius of 3 or less
    needs 4 index rows per item window, and a radius of up to 7 needs 68.
    """

    radius: int = 7
    threshold: float = 1 / 3
    shingle_words: int = 3
    max_index_rows: int = 2_000_000


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` per document against ``benchmark`` (``item_id``, ``text``).

    Each match holds the ``item_id`` and the zero-based ``start_word`` and ``similarity`` of its best occurrence,
    with ties going to the earliest. Words are lowercased runs of letters and digits. Items with identical words
    are deduplicated, keeping the smallest ID. Documents and items that are null or contain no words never match.
    Duplicate rows are reported separately.
    """
    keyed_docs = pack_with_key(docs)
    item_matches = _find_matches(keyed_docs, benchmark, config)
    match = struct("item_id", "start_word", "similarity")
    matches_by_doc = item_matches.groupBy("key").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    contaminated = isnotnull("matches")
    matches = coalesce("matches", array())
    joined = keyed_docs.select("key", "doc.doc_id").join(matches_by_doc, "key", "left")
    return joined.select(
        "doc_id", contaminated.alias("contaminated"), matches.alias("matches")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents that :func:`flag_contamination` would flag and return the rest unchanged."""
    keyed_docs = pack_with_key(docs)
    return keyed_docs.join(
        _find_matches(keyed_docs, benchmark, config).select("key"), "key", "left_anti"
    ).select("doc.*")


def _find_matches(
    keyed_docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return ``key``, ``item_id``, ``start_word`` and ``similarity`` for each matching document-item pair."""
    items = _prepare_benchmark_items(benchmark)
    weights = _compute_shingle_weights(items, config.shingle_words)
    total_weights = checkpoint_and_clean_shuffle(
        weights.groupBy("item_no", "item_id").agg(F.sum("weight").alias("item_weight"))
    )
    windows = _fingerprint_item_windows(
        _with_window_widths(items, weights, total_weights, config), config
    )
    shards = windows.groupBy("part").agg(collect_set("width").alias("widths")).collect()
    tokenized_docs = keyed_docs.select(
        "key", _word_hashes(col("doc.text")).alias("words")
    )
    passages = union_by_name(
        checkpoint_and_clean_shuffle(
            _find_candidate_passages(
                tokenized_docs,
                windows.filter(col("part") == shard_id),
                sorted(widths),
                config.radius,
            )
        )
        for shard_id, widths in shards or [(0, [1])]
    )
    if len(shards) > 1:
        passages = passages.distinct()
    scored = _compute_weighted_jaccard(
        passages, weights, total_weights, config.shingle_words
    )
    verified = scored.filter(col("similarity") >= config.threshold)
    start_word = greatest("start", lit(0))
    return checkpoint_and_clean_shuffle(
        verified.groupBy("key", "item_no", "item_id")
        .agg(
            max_by(start_word, struct("similarity", -start_word)).alias("start_word"),
            F.max("similarity").alias("similarity"),
        )
        .drop("item_no")
    )


def _word_hashes(text: Column) -> Column:
    words = regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return transform(words, lambda word: xxhash64(word))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Tokenize items into ``words``, deduplicate them, drop empty ones and assign each an ``item_no``."""
    unique_items = benchmark.groupBy(_word_hashes(col("text")).alias("words")).agg(
        F.min("item_id").alias("item_id")
    )
    return checkpoint_and_clean_shuffle(
        unique_items.filter(size("words") > 0).withColumn(
            "item_no", monotonically_increasing_id()
        )
    )


def _compute_shingle_weights(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the inverse-frequency ``weight`` of each distinct ``shingle`` in each item."""
    item_shingles = items.select(
        "item_no", "item_id", _explode_distinct_shingles(shingle_words)
    )
    # Decimal sums are order-independent, so a retry cannot move a passage across the threshold.
    shingle_weights = checkpoint_and_clean_shuffle(
        item_shingles.groupBy("shingle").agg(
            (1 / count("*")).cast("decimal(13, 12)").alias("weight")
        )
    )
    return checkpoint_and_clean_shuffle(
        lookup(item_shingles, shingle_weights, "shingle")
    )


def _with_window_widths(
    items: DataFrame, weights: DataFrame, total_weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each item's ``words`` with the ``widths`` of the windows starting at each word.

    A quotation scores highest when it is the entire document, so to match, its share of the item's weight must be
    at least the threshold. Where shingles are rarer than in the rest of the item, fewer words reach that share.
    """
    shingle_size = config.shingle_words
    threshold = config.threshold
    num_words = size("words")
    shingle_offsets = items.select(
        "item_no",
        posexplode(_hash_shingles(col("words"), shingle_size)).alias(
            "offset", "shingle"
        ),
    )
    ordered_weights = sort_array(collect_list(struct("offset", "weight")))[
        "weight"
    ].alias("weights")
    weights_by_item = checkpoint_and_clean_shuffle(
        lookup(shingle_offsets, weights, ["item_no", "shingle"])
        .groupBy("item_no")
        .agg(ordered_weights)
    )
    unweighted_width = least(
        greatest(ceil((num_words - shingle_size + 1) * threshold), lit(1))
        + shingle_size
        - 1,
        num_words,
    )

    def max_width_at(offset: Column) -> Column:
        def preserves_recall(width: Column) -> Column:
            prefix_weights = F.slice(
                "weights", offset + 1, greatest(width - shingle_size, lit(0))
            )
            decimal_type = "decimal(15, 12)"
            prefix_sum = aggregate(
                prefix_weights,
                lit(0).cast(decimal_type),
                lambda acc, x: (acc + x).cast(decimal_type),
            )
            weight_share = prefix_sum.cast("double") / col("item_weight").cast("double")
            return (width <= unweighted_width) & (
                (width <= shingle_size) | (weight_share < threshold)
            )

        return array_max(F.filter(lit(list(WINDOW_WIDTHS)), preserves_recall))

    widths = transform(sequence(lit(0), num_words - 1), max_width_at).alias("widths")
    return checkpoint_and_clean_shuffle(
        lookup(
            lookup(items, weights_by_item, "item_no"), total_weights, "item_no"
        ).select("item_no", "words", widths)
    )


def _fingerprint_item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Fingerprint each item window and assign it to an index shard (``part``)."""
    windows = items.select(
        "item_no", "words", posexplode("widths").alias("offset", "width")
    )
    windows = windows.filter(col("offset") + col("width") <= size("words"))
    max_width, num_windows = windows.agg(F.max("width"), count("*")).first()
    windows = with_fingerprint(
        windows, "words", "offset", "width", max_width or 1, ordered=True
    )
    length = size("words").alias("length")
    fingerprint = col("fingerprint").alias("item_fingerprint")
    windows = checkpoint_and_clean_shuffle(
        windows.select("item_no", length, "width", "offset", fingerprint)
    )
    windows_per_shard = math.ceil(
        config.max_index_rows / (BLOCKS * len(block_probe_masks(config.radius)))
    )
    if num_windows <= windows_per_shard:
        return windows.withColumn("part", lit(0))
    numbered = running_totals(
        windows, ["width", "item_no", "offset"], {"number": lit(1)}
    )
    return checkpoint_and_clean_shuffle(
        numbered.withColumn(
            "part", floor((col("number") - 1) / windows_per_shard)
        ).drop("number")
    )


def _find_candidate_passages(
    tokenized_docs: DataFrame, item_windows: DataFrame, widths: list[int], radius: int
) -> DataFrame:
    """Find distinct passages (``key``, ``item_no``, ``start``, ``words``) with a window match within ``radius``."""

    def explode_block_keys(fingerprint_col: str) -> Column:
        return explode_outer(block_keys(col(fingerprint_col)))

    def build_join_key(block_key: Column) -> Column:
        return shiftleft(col("width").cast("long"), 32).bitwiseOR(block_key)

    index = (
        item_windows.withColumn("block_key", explode_block_keys("item_fingerprint"))
        .withColumn("variant", explode(lit(block_probe_masks(radius))))
        .withColumn("slot", build_join_key(col("block_key").bitwiseXOR(col("variant"))))
        .select("slot", "item_fingerprint", "item_no", "offset", "length")
    )
    # The exploded rows exist only inside one whole-stage codegen loop, which does not copy the words array.
    doc_windows = (
        tokenized_docs.withColumn("width", explode(lit(widths)))
        .filter(col("width") <= size("words"))
        .withColumn("place", explode(sequence(lit(0), size("words") - col("width"))))
    )
    probes = (
        with_fingerprint(
            doc_windows, "words", "place", "width", max(widths), ordered=True
        )
        .withColumn("block_key", explode_block_keys("fingerprint"))
        .withColumn("slot", build_join_key(col("block_key")))
    )
    candidates = probes.join(broadcast(index), "slot")
    candidates = candidates.filter(
        hamming_distance(col("fingerprint"), col("item_fingerprint")) <= radius
    )
    start = col("place") - col("offset")
    passage = F.slice(
        "words", greatest(start, lit(0)) + 1, col("length") + least(start, lit(0))
    )
    return candidates.select(
        "key", "item_no", start.alias("start"), passage.alias("words")
    ).distinct()


def _hash_shingles(words: Column, shingle_size: int) -> Column:
    """Hash the shingles of ``words`` in order. Input shorter than ``shingle_size`` produces a single shingle."""
    starts = sequence(lit(1), greatest(size(words) - shingle_size + 1, lit(1)))
    return transform(
        starts, lambda start: xxhash64(F.slice(words, start, shingle_size))
    )


def _explode_distinct_shingles(shingle_size: int) -> Column:
    return explode(array_distinct(_hash_shingles(col("words"), shingle_size))).alias(
        "shingle"
    )


def _compute_weighted_jaccard(
    passages: DataFrame,
    weights: DataFrame,
    total_weights: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Compute the weighted Jaccard ``similarity`` between each passage and its item."""
    passage_shingles = passages.select(
        "key", "item_no", "start", _explode_distinct_shingles(shingle_words)
    )
    weighted_shingles = lookup(
        passage_shingles, weights.drop("item_id"), ["item_no", "shingle"]
    )
    overlap_stats = weighted_shingles.groupBy("key", "item_no", "start").agg(
        coalesce(F.sum("weight"), lit(0)).alias("shared"),
        count_if(isnull("weight")).alias("foreign"),
    )
    similarity = col("shared").cast("double") / (
        col("item_weight") + col("foreign")
    ).cast("double")
    return lookup(
        checkpoint_and_clean_shuffle(overlap_stats), total_weights, "item_no"
    ).withColumn("similarity", similarity)
