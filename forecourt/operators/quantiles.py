"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's values in one task's memory. Instead, histograms iteratively
narrow each group to the value ranges containing the target positions, until each range is a single value.
Each pass scans the rows but shuffles only counts. Small groups take one pass; billions of rows take about three.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    inline,
    lit,
    struct,
    when,
    width_bucket,
)

from forecourt.functions.sales import row_count
from forecourt.operators.joins import lookup, materialize_for_size_estimate
from forecourt.runtime.scratch import materialise

HISTOGRAM_BINS = 16384


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    interpolate: bool = True,
    cells: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Return one row per group with ``row_count`` and a column for each of ``quantiles``.

    Quantile p is the value at zero-based position ``p * (row_count - 1)`` in ascending order. Fractional
    positions are interpolated linearly, or use the lower value if ``interpolate`` is false. Null values are
    ignored and all others must be finite. Null grouping keys form their own group.
    """
    values = df.select(
        *group_cols, col(value_col).cast("double").alias("value")
    ).dropna(subset="value")
    positions = {
        name: (col("row_count") - 1) * probability
        for name, probability in quantiles.items()
    }
    target_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    ranges = materialize_for_size_estimate(
        values.groupBy(*group_cols)
        .agg(*_range_stats())
        .withColumns({"before": lit(0), "row_count": col("size")})
    )
    while True:
        ranges = materialise(
            _split_ranges(values, ranges, group_cols, cells).filter(
                reduce(or_, map(_contains_position, target_positions))
            )
        )
        if ranges.filter(col("low") < col("high")).isEmpty():
            break

    def quantile_at(position: Column) -> Column:
        lower, upper = (
            F.min(when(_contains_position(round_fn(position)), col("low")))
            for round_fn in (floor, ceil)
        )
        return (
            lower + (upper - lower) * (position - floor(position))
            if interpolate
            else lower
        )

    return ranges.groupBy(*group_cols, "row_count").agg(
        *[quantile_at(position).alias(name) for name, position in positions.items()]
    )


def _range_stats() -> list[Column]:
    return [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        row_count("size"),
    ]


def _contains_position(position: Column) -> Column:
    """Check whether ``position`` falls in a range of ``size`` rows starting at offset ``before``."""
    return (col("before") <= position) & (position < col("before") + col("size"))


def _split_ranges(
    values: DataFrame, ranges: DataFrame, group_cols: Sequence[str], cells: int
) -> DataFrame:
    """Split each range into at most ``cells + 1`` bins: one per value for small ranges, otherwise equal-width."""
    # Each group has at most two ranges per quantile, so the collected arrays stay small.
    ranges_by_group = ranges.groupBy(*group_cols, "row_count").agg(
        collect_list(struct("low", "high", "size", "before")).alias("ranges")
    )
    value = col("value")
    low = col("low")
    high = col("high")
    bin_key = when(col("size") <= cells, value).otherwise(
        width_bucket(value, low, high, lit(cells))
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "before")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(values, ranges_by_group, group_cols, null_safe=True)
        .select(*group_cols, "row_count", "value", inline("ranges"))
        .filter(value.between(low, high))
        .groupBy(*group_cols, "row_count", "before", bin_key.alias("cell"))
        .agg(*_range_stats())
        .withColumn(
            "before",
            col("before") + F.sum("size").over(cumulative_window) - col("size"),
        )
        .drop("cell")
    )
