"""MERGE semantics implemented with plain DataFrame operations. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, every, isnull, lit

from forecourt.operators.joins import lookup


def upsert(stored: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update all columns where the keys match and insert the remaining rows.

    ``incoming`` must be unique on ``keys``. An incoming row replaces every stored row with the same keys.
    """
    unmatched_df = lookup(
        stored, incoming.select(*keys), keys, how="left_anti", null_safe=True
    )
    return unmatched_df.unionByName(incoming)


def unseen_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows not in ``stored``, using one shuffle with map-side deduplication."""
    combined_df = union_by_name(
        [
            incoming.withColumn("is_new", lit(True)),
            stored.withColumn("is_new", lit(False)),
        ]
    )
    return (
        combined_df.groupBy(incoming.columns)
        .agg(every("is_new").alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def covering(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate that restricts each of ``columns`` to the values it has in ``rows``.

    The values are inlined as literals to allow partition pruning and file skipping. They are collected to the
    driver, so the columns' cardinality must be bounded by the calendar, as with date ids, date keys or years.
    """
    distinct_rows = rows.select(*columns).distinct().collect()
    return reduce(
        and_,
        [
            _isin_null_safe(name, {row[name] for row in distinct_rows})
            for name in columns
        ],
    )


def _isin_null_safe(column: str, values: set) -> Column:
    is_in_values = col(column).isin(values - {None})
    return (is_in_values | isnull(column)) if None in values else is_in_values


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union compares any number of tables in one shuffle, with partial aggregation and null-safe
    equality. Outer joins would need a shuffle per table, plus explicit pre-aggregation and null handling.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
