"""Global ranks and running totals that avoid a single-partition window.

Rows are range-partitioned, each partition is counted or summed separately, and its results are offset by the
subtotals of preceding partitions. Only one subtotal per shuffle partition is collected. The partitions are
materialized first because their boundaries are sampled and must not change between the two steps.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from forecourt.runtime.scratch import materialise

_RANGE_COLUMN = "_range"
# The lower 33 bits of a monotonically increasing id are the zero-based row index within the partition.
_IDS_PER_PARTITION = 2**33


class NumberedRows(NamedTuple):
    """Numbered rows and the highest number assigned so far."""

    rows: DataFrame
    last: int


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum for each of ``totals``, ordered by ``order_by`` and including the current row.

    The values must be integers or decimals.
    """
    partitioned_df = materialise(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    subtotals = (
        partitioned_df.groupBy(_RANGE_COLUMN)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .collect()
    )
    cumulative_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_sums = {
        name: _range_offset(subtotals, name) + F.sum(value).over(cumulative_window)
        for name, value in totals.items()
    }
    return (
        partitioned_df.repartitionById(max(len(subtotals), 1), _RANGE_COLUMN)
        .withColumns(cumulative_sums)
        .drop(_RANGE_COLUMN)
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> NumberedRows:
    """Number rows consecutively from ``after + 1`` in one shuffle, regardless of input partitioning."""
    index_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION
    partitioned_df = materialise(
        df.orderBy(*order_by).withColumns(
            {_RANGE_COLUMN: spark_partition_id(), output_col: index_in_partition}
        )
    )
    partition_counts = partitioned_df.groupBy(_RANGE_COLUMN).count().collect()
    numbered_df = partitioned_df.withColumn(
        output_col,
        col(output_col) + _range_offset(partition_counts, "count") + (after + 1),
    )
    return NumberedRows(
        numbered_df.drop(_RANGE_COLUMN),
        after + sum(row["count"] for row in partition_counts),
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
    output_col: str = "rank_no",
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never sorted in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= top_n)


def _range_offset(subtotals: Sequence[Row], column: str) -> Column:
    """Sum the subtotals in ``column`` over all range partitions preceding the current row's."""
    subtotal_by_range = {row[_RANGE_COLUMN]: row[column] for row in subtotals}
    offsets = accumulate(
        (
            subtotal_by_range.get(range_id) or 0
            for range_id in range(max(subtotal_by_range, default=0))
        ),
        initial=0,
    )
    return expr(f"array({', '.join(map(str, offsets))})")[col(_RANGE_COLUMN)]
