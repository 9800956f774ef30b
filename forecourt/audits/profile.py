"""Column-level data profiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from forecourt.functions.sales import row_count, sum_or_zero
from forecourt.operators.merge import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max, max length and most frequent value.

    Integers are compared numerically and all other types as strings. A single scan computes the value
    counts for every column, and all statistics are derived from those counts.
    """
    unpivoted = df.select(
        posexplode(array(*map(_build_sort_key, df.schema.fields))).alias(
            "place", "value"
        )
    )
    value_counts = unpivoted.groupBy("place", "value.number", "value.text").agg(
        row_count()
    )
    # Placeholder rows ensure that every column appears in the output, even for an empty table.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").alias("place")
    )

    value_str = coalesce("text", col("number").cast("string"))

    def first_value_by(*sort_keys: Column | str, agg_func=F.min) -> Column:
        return agg_func(
            when(value_str.isNotNull(), struct(*sort_keys, value_str.alias("shown")))
        )["shown"]

    return (
        union_by_name([value_counts, placeholders])
        .groupBy(lit(df.columns)[col("place").cast("int")].alias("column_name"))
        .agg(
            sum_or_zero(when(value_str.isNull(), col("row_count"))).alias("null_count"),
            count(value_str).alias("distinct_count"),
            first_value_by("number").alias("min_value"),
            first_value_by("number", agg_func=F.max).alias("max_value"),
            F.max(length(value_str)).alias("max_length"),
            first_value_by(-col("row_count"), "number").alias("top_value"),
            F.max(when(value_str.isNotNull(), col("row_count")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )


def _build_sort_key(column: StructField) -> Column:
    value, null = col(column.name), lit(None)
    number, text = (
        (value, null) if isinstance(column.dataType, IntegralType) else (null, value)
    )
    return struct(
        number.cast("long").alias("number"), text.cast("string").alias("text")
    )
