"""Audits of the dimension tables and the fact table's foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    equal_null,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from forecourt.functions.sales import (
    row_count,
    sum_or_zero,
    sum_columns,
    with_derived_columns,
)
from forecourt.operators.joins import lookup, lookup_all, materialize_for_size_estimate
from forecourt.operators.merge import union_by_name
from forecourt.plans.dimensions import extract_members, deduplicate_stored_members
from forecourt.runtime.scratch import materialise
from forecourt.schemas import DIMENSIONS, ID_COLUMNS, Dimension
from forecourt.sources.star import StarSchema


def get_candidate_members(sales: DataFrame) -> DataFrame:
    """Return the distinct (id, attribute) pairs per dimension, with the number of variants for each id.

    An id with multiple variants would produce duplicate members if the dimension were built with a plain DISTINCT.
    """

    def get_distinct_pairs(dimension: Dimension) -> DataFrame:
        pairs = with_derived_columns(
            sales.select(dimension.base_columns).distinct(), *dimension.derived
        )
        return pairs.toDF(*["member_id", "attribute"][: len(pairs.columns)]).select(
            _dimension_name_column(dimension), "*"
        )

    join_keys = ["dimension", "member_id"]
    pairs = materialise(union_by_name(map(get_distinct_pairs, DIMENSIONS)))
    return lookup(
        pairs,
        pairs.groupBy(join_keys).agg(row_count("variant_count")),
        join_keys,
        null_safe=True,
    )


def preview_dimension_changes(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Preview an upsert into dimensions with a name attribute: mark each id new, renamed, unchanged or absent."""
    status = (
        when(isnull("stored_key"), "new")
        .when(isnull("is_sold"), "absent")
        .when(equal_null("stored_name", "incoming_name"), "unchanged")
        .otherwise("renamed")
    )

    def classify_changes(dimension: Dimension) -> DataFrame:
        stored = deduplicate_stored_members(dimensions[dimension], dimension).toDF(
            "member_id", "stored_key", "stored_name"
        )
        incoming = (
            extract_members(sales, dimension)
            .toDF("member_id", "incoming_name")
            .withColumn("is_sold", lit(True))
        )
        return stored.join(incoming, "member_id", "full").select(
            _dimension_name_column(dimension),
            "member_id",
            status.alias("status"),
            "stored_key",
            "stored_name",
            "incoming_name",
        )

    return union_by_name(map(classify_changes, dimensions))


def with_prior_keys(
    after: DataFrame, before: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add ``prior_key`` to an upserted dimension: the row's surrogate key if it existed before, otherwise null."""
    prior_keys = before.select(col(dimension.key).alias("prior_key"))
    return after.join(prior_keys, col(dimension.key) == col("prior_key"), "left")


def audit_dimension_keys(star: StarSchema) -> DataFrame:
    """Report each dimension's row count, next surrogate key, null and duplicate ids, and unreferenced rows."""
    id_stats = (
        _members(star)
        .join(_aggregate_key_usage(star), ["dimension", "key"], "left")
        .groupBy("dimension", "id")
        .agg(
            row_count("rows"),
            F.max("key").alias("key"),
            count_if(isnull("row_count")).alias("unused"),
        )
    )
    # Placeholder rows ensure that empty dimensions also appear in the output.
    dimension_names = explode(
        lit([dimension.name for dimension in star.dimensions])
    ).alias("dimension")
    return (
        union_by_name(
            [
                id_stats,
                star.fact.sparkSession.range(1, numPartitions=1).select(
                    dimension_names
                ),
            ]
        )
        .groupBy("dimension")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            coalesce(F.max("key") + 1, lit(1)).alias("next_key"),
            sum_or_zero(when(isnull("id"), col("rows"))).alias("null_id_rows"),
            count_if(isnotnull("id") & (col("rows") > 1)).alias("repeated_ids"),
            sum_or_zero("unused").alias("unused_rows"),
        )
    )


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Find fact foreign keys that are null or missing from their dimension, with the affected row count and revenue."""
    return (
        _aggregate_key_usage(star)
        .join(_members(star), ["dimension", "key"], "left_anti")
        .withColumnRenamed("key", "orphan_key")
    )


def measure_join_fanout(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Compute the extra fact rows and revenue per dealer that joining on duplicate dimension ids would produce."""

    def find_duplicate_ids(dimension: Dimension) -> DataFrame:
        counts = (
            dimensions[dimension]
            .groupBy(dimension.id)
            .agg(row_count(f"{dimension.name}_rows"))
        )
        return materialize_for_size_estimate(
            counts.filter(col(f"{dimension.name}_rows") > 1)
        )

    duplicate_counts = {
        dimension.id: find_duplicate_ids(dimension) for dimension in dimensions
    }
    fanout = reduce(
        mul, [coalesce(f"{dimension.name}_rows", lit(1)) for dimension in dimensions]
    )
    return (
        lookup_all(sales.select(*ID_COLUMNS, "revenue"), duplicate_counts)
        .filter(fanout > 1)
        .groupBy("dealer_id")
        .agg(
            row_count("affected_rows"),
            F.max(fanout).alias("max_copies"),
            F.sum(fanout - 1).alias("extra_rows"),
            sum_or_zero(col("revenue") * (fanout - 1)).alias("extra_revenue"),
        )
    )


def _dimension_name_column(dimension: Dimension) -> Column:
    return lit(dimension.name).alias("dimension")


def _members(star: StarSchema) -> DataFrame:
    """Return ``dimension``, ``key`` and ``id`` for every dimension row."""
    return union_by_name(
        star.ids(dim).toDF("key", "id").select(_dimension_name_column(dim), "*")
        for dim in star.dimensions
    )


def _aggregate_key_usage(star: StarSchema) -> DataFrame:
    """Aggregate row count and revenue by ``dimension`` and ``key`` in a single scan of the fact table."""
    foreign_keys = array(
        *[
            struct(_dimension_name_column(dim), col(dim.key).alias("key"))
            for dim in star.dimensions
        ]
    )
    return (
        star.fact.select(inline(foreign_keys), "revenue")
        .groupBy("dimension", "key")
        .agg(row_count(), *sum_columns("revenue"))
    )
