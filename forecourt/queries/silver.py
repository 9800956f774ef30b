"""Queries for the silver layer, source data quality and incrementally maintained summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.profile import profile_columns
from forecourt.functions.sales import row_count, sum_or_zero, sum_columns
from forecourt.operators.merge import union_by_name
from forecourt.plans import silver, summaries
from forecourt.plans.cleanse import cleanse_sales
from forecourt.plans.quality import apply_quality_gate
from forecourt.queries.rehearsal import create_scratch_warehouse, restore_warehouse
from forecourt.sources.sales import LowerBound
from forecourt.sources.snapshot import Snapshot


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from all bronze batches and read it back by path with SQL."""
    warehouse = restore_warehouse(Snapshot(spark, folder), bronze=True)
    silver.rebuild_silver(warehouse)
    return silver.read_silver_by_path(warehouse)


def silver_units_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return silver rows with ``units_sold`` cast to string."""
    return silver.cast_units_to_string(
        silver.enrich_sales(Snapshot(spark, folder).bronze())
    )


def silver_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return a five-row preview of silver."""
    return silver.preview_rows(silver.enrich_sales(Snapshot(spark, folder).bronze()))


def silver_partition_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each monthly silver partition before and after appending the next load."""
    warehouse = create_scratch_warehouse(spark)
    table = silver.get_monthly_silver_table(warehouse)
    loaded_sales, pending_sales = _loaded_and_pending(Snapshot(spark, folder))

    silver.append_to_monthly_silver(warehouse, loaded_sales, load_no=1)
    stats_before = (
        table.read().groupBy(table.partition_by).agg(row_count("rows_before"))
    )
    silver.append_to_monthly_silver(warehouse, pending_sales, load_no=2)
    stats_after = (
        table.read()
        .groupBy(table.partition_by)
        .agg(row_count("rows_after"), *sum_columns("revenue"))
    )

    rows_before = sum_or_zero("rows_before")
    rows_after = sum_or_zero("rows_after")
    return (
        union_by_name([stats_before, stats_after])
        .groupBy(table.partition_by)
        .agg(
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            (rows_after > rows_before).alias("touched"),
            *sum_columns("revenue"),
        )
    )


def monthly_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the next load into the monthly dealer summary and return the result."""
    warehouse = create_scratch_warehouse(spark)
    for load_no, sales in enumerate(
        _loaded_and_pending(Snapshot(spark, folder)), start=1
    ):
        summaries.merge_dealer_months(warehouse, sales, load_no)
    return summaries.dealer_months(warehouse).read()


def approx_active_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active branches per model category, yearly and overall, from stored sketches."""
    warehouse = create_scratch_warehouse(spark)
    summaries.merge_branch_sketches(
        warehouse, Snapshot(spark, folder).sales(), load_no=1
    )
    return summaries.active_branches(summaries.branch_sketches(warehouse).read())


def source_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Split the source into valid and quarantined rows and return failure counts per quality rule."""
    return apply_quality_gate(
        create_scratch_warehouse(spark), Snapshot(spark, folder).sales()
    )


def sales_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cleansed sales table: every source row, with ids canonicalized and missing names filled in."""
    snapshot = Snapshot(spark, folder)
    cleansed_sales = cleanse_sales(snapshot.sales(), snapshot.dimensions())
    return create_scratch_warehouse(spark).save(
        "silver", "cleansed_sales", cleansed_sales
    )


def source_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each source column: null and distinct counts, range, maximum length and most frequent value."""
    return profile_columns(Snapshot(spark, folder).sales())


def _loaded_and_pending(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return the committed bronze sales and the pending source sales, split at the watermark."""
    lower_bound = LowerBound.above(snapshot.watermark())
    return snapshot.bronze().filter(lower_bound.not_reached()), snapshot.sales().filter(
        lower_bound.reached()
    )
