"""K-d tree partitioning into size-balanced shards of similar documents, using only built-in DataFrame functions.

Each node is split at the byte-weighted median of its widest metadata column until it is the size of one shard.
A node that covers an odd number of shards is split proportionally.

All nodes in a level are split together, on a narrow table that excludes the text. Medians are found by iteratively
refining histograms down to a single value, so each pass shuffles only aggregates and collects one row per node.
A hash of the text breaks ties in the metadata, so a source of any size can be split across shards.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    isnull,
    lit,
    min_by,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from forecourt.llm.frames import pack_with_key, checkpoint_and_clean_shuffle, unpack_doc
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import number_rows

# A position packs a coordinate and a tie-breaking hash. Its low bits can be salted to separate duplicates.
_COORDINATE_BITS = 20
_TIE_BITS = 42
_COPY_BITS = 24
_HISTOGRAM_BINS = 4096
_UNSPLIT_GROUP_FRACTION = 0.01


class _MedianSearch(NamedTuple):
    """Search state for a node's median, which lies ``wanted`` bytes into the range ``[low, high]`` on ``axis``."""

    axis: int
    low: int
    high: int
    wanted: int


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Add each document's ``size``, zero-based ``shard`` and ``slot`` (its zero-based row number in the shard).

    The shard count is ``shards`` if given, and is otherwise derived from ``target_bytes``. A document's size is the
    UTF-8 length of its text (0 if null) plus 1. Numeric and temporal ``dimensions`` are clustered by value, all
    others by equality; nulls and non-finite values sort first. Each dimension is normalised to its corpus range.

    Identical texts, including duplicate rows, get adjacent slots in one shard. Such a group is split only if it is
    larger than both the largest document and 1% of a shard. The same threshold bounds how far a shard can deviate
    from its target size. With few documents, some shards may be empty.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension, and a positive size or number of shards."
        )
    keyed_docs = pack_with_key(docs)
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    metadata = checkpoint_and_clean_shuffle(
        keyed_docs.select(
            "key",
            (coalesce(octet_length("doc.text"), lit(0)).cast("long") + 1).alias("size"),
            xxhash64("doc.text").alias("content"),
            *[
                _coordinate(keyed_docs, name).alias(axis)
                for name, axis in zip(dimensions, axes)
            ],
        )
    )
    total_bytes, max_doc_bytes = (
        value or 0 for value in metadata.agg(F.sum("size"), F.max("size")).first()
    )
    shards = shards or max(math.ceil(total_bytes / target_bytes), 1)
    points = _build_points(
        metadata,
        axes,
        max(max_doc_bytes, total_bytes / shards * _UNSPLIT_GROUP_FRACTION),
    )
    assignments = _with_slots(_build_kd_tree(points, len(axes), shards, total_bytes))
    return unpack_doc(
        keyed_docs.join(assignments, "key"),
        **{name: col(name) for name in ("size", "shard", "slot")},
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _coordinate(keyed_docs: DataFrame, dimension: str) -> Column:
    value = col("doc")[dimension]
    data_type = keyed_docs.select(value).schema[0].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _build_points(
    metadata: DataFrame, axes: Sequence[str], max_unsplit_bytes: float
) -> DataFrame:
    """Compute each document's ``positions`` on all axes.

    Duplicates share the positions of the first occurrence, salted if their group exceeds ``max_unsplit_bytes``.
    """
    groups = metadata.groupBy("content").agg(
        count("*").alias("copies"),
        (F.sum("size") > max_unsplit_bytes).alias("may_be_cut"),
        min_by(struct(*axes), "key").alias("first"),
    )
    with_groups = lookup(
        metadata, checkpoint_and_clean_shuffle(groups.filter("copies > 1")), "content"
    )
    salt = when(
        col("may_be_cut"), shiftrightunsigned(xxhash64("key"), 64 - _COPY_BITS)
    ).otherwise(0)
    tiebreaker = shiftrightunsigned("content", 64 - _TIE_BITS).bitwiseXOR(salt)
    bounds = metadata.agg(*[array(F.min(axis), F.max(axis)) for axis in axes]).first()

    def encode_position(axis: str, low: float | None, high: float | None) -> Column:
        if low == high:
            return tiebreaker
        value = when(isnull("first"), col(axis)).otherwise(col("first")[axis])
        quantised = (
            (value / 2 - low / 2) / (high / 2 - low / 2) * (2**_COORDINATE_BITS - 2)
        ).cast("long") + 1
        return shiftleft(coalesce(quantised, lit(0)), _TIE_BITS) + tiebreaker

    positions = array(
        *[
            encode_position(axis, *axis_bounds)
            for axis, axis_bounds in zip(axes, bounds)
        ]
    )
    return checkpoint_and_clean_shuffle(
        with_groups.select("key", "content", "size", positions.alias("positions"))
    )


def _build_kd_tree(
    points: DataFrame, num_axes: int, shards: int, total_bytes: int
) -> DataFrame:
    """Assign each point a ``shard``. During construction, a node is identified by the first shard it covers."""
    points = points.withColumn("shard", lit(0))
    nodes = {0: shards}
    while midpoints := {
        start: (start + end) // 2 for start, end in nodes.items() if end - start > 1
    }:
        # Targets are byte offsets from the start of the corpus, so errors do not accumulate across levels.
        searches = _choose_split_axes(
            points,
            num_axes,
            {start: total_bytes * mid // shards for start, mid in midpoints.items()},
        )
        splits = {
            start: (*split, midpoints[start])
            for start, split in _find_medians(points, searches).items()
        }
        split = _lookup_by_node(splits)
        in_right_child = col("positions")[split[0].cast("int")] >= split[1]
        points = checkpoint_and_clean_shuffle(
            points.withColumn(
                "shard",
                when(in_right_child, split[2].cast("int")).otherwise(col("shard")),
            )
        )
        nodes = {
            **nodes,
            **{mid: nodes[start] for start, mid in midpoints.items()},
            **midpoints,
        }
    return points


def _choose_split_axes(
    points: DataFrame, num_axes: int, target_offsets: Mapping[int, int]
) -> dict[int, _MedianSearch]:
    """Initialise a median search along the widest axis of each non-empty node in ``target_offsets``."""
    positions = [col("positions")[axis] for axis in range(num_axes)]
    bounds = array(*[array(F.min(position), F.max(position)) for position in positions])
    searches, offset = {}, 0
    for node, size, node_bounds in sorted(
        points.groupBy("shard").agg(F.sum("size"), bounds).collect()
    ):
        if node in target_offsets:
            widths = [
                (high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in node_bounds
            ]
            axis = widths.index(max(widths))
            searches[node] = _MedianSearch(
                axis,
                *node_bounds[axis],
                min(max(target_offsets[node] - offset, 0), size - 1),
            )
        offset += size
    return searches


def _find_medians(
    points: DataFrame, searches: dict[int, _MedianSearch]
) -> dict[int, tuple[int, int]]:
    """Return each node's split axis and the inclusive lower bound of its right child on that axis."""
    medians = {}
    while searches:
        axis, low, high, target_offset = (
            _lookup_by_node(searches)[field]
            for field in range(len(_MedianSearch._fields))
        )
        with_bounds = points.withColumns(
            {"position": col("positions")[axis.cast("int")], "low": low, "high": high}
        )
        bin_index = expr(
            f"(position - low) div ((high - low) div {_HISTOGRAM_BINS} + 1)"
        )
        histogram = (
            with_bounds.filter("position between low and high")
            .groupBy("shard", bin_index.alias("cell"))
            .agg(
                F.min("position").alias("low"),
                F.max("position").alias("high"),
                F.sum("size").alias("size"),
            )
        )
        bin_offset = F.sum("size").over(
            Window.partitionBy("shard").orderBy("cell")
        ) - col("size")
        median_bins = (
            histogram.withColumn("wanted", target_offset - bin_offset)
            .filter("wanted >= 0 and wanted < size")
            .collect()
        )
        next_searches = {}
        for row in median_bins:
            split_axis = searches[row.shard].axis
            if row.low < row.high:
                next_searches[row.shard] = _MedianSearch(
                    split_axis, row.low, row.high, row.wanted
                )
            else:
                medians[row.shard] = split_axis, row.low + (2 * row.wanted > row.size)
        searches = next_searches
    return medians


def _lookup_by_node(values: Mapping[int, Sequence[int]]) -> Column:
    """Look up the values for a row's node, or null if absent. The mapping is sent to tasks as a single literal."""
    lookup_table = [values.get(node) for node in range(max(values, default=0) + 1)]
    return get(
        from_json(lit(json.dumps(lookup_table)), "array<array<long>>"), col("shard")
    )


def _with_slots(points: DataFrame) -> DataFrame:
    numbered = number_rows(
        points.drop("positions"), ["shard", "content", "key"], "slot"
    ).rows
    shard_offsets = dict(numbered.groupBy("shard").agg(array(F.min("slot"))).collect())
    return numbered.select(
        "key",
        "size",
        "shard",
        (col("slot") - _lookup_by_node(shard_offsets)[0]).alias("slot"),
    )
