"""Entity resolution for branches with multiple ids or name variants. Names are normalised before comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, trim

from forecourt.functions.sales import row_count, sum_columns
from forecourt.functions.text import normalised
from forecourt.operators.components import group_by_shared_values
from forecourt.operators.edit_distance import find_one_edit_pairs
from forecourt.runtime.scratch import materialise


def find_near_duplicate_names(sales: DataFrame) -> DataFrame:
    """Return all pairs of branch names at edit distance 1, with the sales count for each name."""
    # Aggregate first so that each name variant is normalised once rather than once per sale.
    variant_counts = (
        sales.filter(trim("branch_name") != "")
        .groupBy("branch_name")
        .agg(row_count("rows"))
    )
    name_counts = variant_counts.groupBy(normalised("branch_name").alias("name")).agg(
        *sum_columns("rows")
    )
    return find_one_edit_pairs(name_counts, "name").select(
        "name_a", "name_b", "rows_a", "rows_b"
    )


def cluster_branch_ids(sales: DataFrame) -> DataFrame:
    """Cluster branch ids into connected components linked by shared names.

    Returns each ``branch_id`` with its ``cluster_id`` (the smallest id in the component) and ``cluster_size``.
    """
    name_variants = (
        sales.filter(col("branch_id") != "")
        .select("branch_id", "branch_name")
        .distinct()
    )
    names = materialise(
        name_variants.select("branch_id", normalised("branch_name").alias("name"))
    )
    clusters = group_by_shared_values(names, "branch_id", ["name"]).withColumnRenamed(
        "node", "branch_id"
    )
    return (
        names.select("branch_id")
        .distinct()
        .join(clusters, "branch_id", "left")
        .select(
            "branch_id",
            coalesce("component", "branch_id").alias("cluster_id"),
            coalesce("component_size", lit(1)).alias("cluster_size"),
        )
    )
