"""Find frequent values and value combinations (heavy hitters)."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from forecourt.functions.sales import row_count, sum_columns

_BUCKETS_PER_RESULT = 32


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each ``value`` found in at least ``min_share`` of rows, with its ``row_count`` and the overall ``total``.

    The threshold is applied on the executors, so the result has at most ``1 / min_share`` rows in total
    and is safe to collect regardless of the number of shuffle partitions.
    """
    counts = df.select(value.alias("value")).groupBy("value").agg(row_count())
    total = counts.agg(*sum_columns("row_count")).scalar()
    return counts.withColumn("total", total).filter(
        col("row_count") >= col("total") * min_share
    )


def find_frequent_groups(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Return the groups that contain at least ``min_share`` of rows, with their ``row_count``.

    The first pass counts rows in a fixed number of hash buckets, like one row of a count-min sketch. A
    frequent group must fall in a frequent bucket, so the second pass counts only the groups in those
    buckets. The result is exact, and the long tail of rare groups is never shuffled.
    """
    bucket = pmod(xxhash64(*columns), lit(math.ceil(_BUCKETS_PER_RESULT / min_share)))
    frequent_buckets = find_frequent_values(df, bucket, min_share).collect()
    total = frequent_buckets[0].total if frequent_buckets else 0
    candidates = df.filter(bucket.isin([row.value for row in frequent_buckets]))
    return (
        candidates.groupBy(*columns)
        .agg(row_count())
        .filter(col("row_count") >= total * min_share)
    )
