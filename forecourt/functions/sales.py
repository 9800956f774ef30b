"""Derived sales columns and the aggregations shared by most reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnull,
    lit,
    substring_index,
    try_divide,
    when,
    xxhash64,
)


def model_category() -> Column:
    """Return the part of ``model_id`` before the first hyphen, or the whole id if it has none."""
    return substring_index("model_id", "-", 1)


def revenue_per_unit() -> Column:
    """Return unrounded ``revenue / units_sold``, or null on division by zero."""
    return try_divide("revenue", "units_sold")


_DERIVED_COLUMNS = {
    "model_category": model_category,
    "revenue_per_unit": revenue_per_unit,
}


def with_derived_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add or recompute the named derived columns."""
    return (
        df.withColumns({name: _DERIVED_COLUMNS[name]() for name in names})
        if names
        else df
    )


def has_units_sold() -> Column:
    """Check that ``units_sold`` is positive, which excludes returns and zero-unit bookings."""
    return col("units_sold") > 0


def has_price() -> Column:
    """Check that units sold and revenue are both positive, so revenue per unit is a valid price."""
    return has_units_sold() & (col("revenue") > 0)


def row_count(name: str = "row_count") -> Column:
    """Count the rows in a group, including duplicates."""
    return count("*").alias(name)


def sum_columns(*names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null for a group with no non-null values."""
    return [F.sum(name).alias(name) for name in names]


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sales_totals() -> list[Column]:
    """Return the ``row_count``, ``revenue`` and ``units_sold`` aggregates for a group of sales."""
    return [row_count(), *sum_columns("revenue", "units_sold")]


def combined_totals() -> list[Column]:
    """Roll up rows that were already aggregated with :func:`sales_totals`."""
    return sum_columns("row_count", "revenue", "units_sold")


def checksum(*columns: Column | str, where: Column | None = None) -> Column:
    """Compute an order-independent checksum of a group's rows that is sensitive to duplicates.

    The checksum consists of three sums of 64-bit hashes. They are aggregated map-side, so no input rows are shuffled.
    """
    # xxhash64 skips nulls, so hash each column's null flag as well.
    hashes = [
        xxhash64(lit(seed), *columns, *map(isnull, columns)) for seed in (1, 2, 3)
    ]
    filtered_hashes = (
        hashes if where is None else [when(where, row_hash) for row_hash in hashes]
    )
    return array(
        *[F.sum(row_hash.cast("decimal(20, 0)")) for row_hash in filtered_hashes]
    )
