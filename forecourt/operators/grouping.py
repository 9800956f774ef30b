"""Faster grouping for aggregates that require sort-based aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def aggregate_text(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(*aggregates)``, optimized for string aggregates such as the max of a name.

    Spark's sort compares full rows only when the eight-byte prefixes of the first key are equal. Most ids
    share that prefix, so a hash of the keys is prepended. Partial aggregation still runs before the shuffle.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )
