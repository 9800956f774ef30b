"""Derive calendar attributes for opaque date ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    month,
    quarter,
    struct,
    weekday,
    when,
    year,
)

from forecourt.functions.dates import sale_date
from forecourt.functions.sales import row_count
from forecourt.sources.warehouse import Warehouse


def most_frequent_by_date_id(sales: DataFrame, value: Column) -> DataFrame:
    """Return the mode (``usual``) and distinct count (``variants``) of ``value`` for each date id.

    Null date ids and values are ignored. Ties resolve to the largest value.
    """
    value_counts = (
        sales.filter(isnotnull("date_id"))
        .groupBy("date_id", value.alias("value"))
        .agg(row_count())
    )
    most_frequent = F.max(when(isnotnull("value"), struct("row_count", "value")))
    return value_counts.groupBy("date_id").agg(
        most_frequent["value"].alias("usual"), count("value").alias("variants")
    )


def infer_calendar(sales: DataFrame) -> DataFrame:
    """Infer each date id's calendar attributes from its most frequent sale date, since some sales are booked late."""
    return most_frequent_by_date_id(sales, sale_date()).select(
        "date_id",
        col("usual").alias("calendar_date"),
        year("usual").alias("calendar_year"),
        quarter("usual").alias("calendar_quarter"),
        month("usual").alias("calendar_month"),
        (weekday("usual") + 1).alias("weekday_no"),
        col("variants").alias("distinct_dates"),
    )


def build_calendar(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write the result of :func:`infer_calendar` to the gold layer and return the saved table."""
    return warehouse.save("gold", "dim_date_calendar", infer_calendar(sales))
