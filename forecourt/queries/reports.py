"""Business reports built from a snapshot's sales and its stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.queries.rehearsal import create_scratch_warehouse
from forecourt.reports import prices, sales, star
from forecourt.schemas import BOOKING_DATE, BRANCH, DEALER, MODEL
from forecourt.sources.snapshot import Snapshot


def units_by_year_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Sum units by year and branch name, sorted by units descending within each year."""
    return sales.sum_units_by_year_and_branch(Snapshot(spark, folder).bronze())


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales by month, quarter and year, with a grand total."""
    return sales.compute_calendar_totals(Snapshot(spark, folder).sales())


def category_month_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot units by model category and year into one column per month."""
    return sales.compute_category_seasonality(Snapshot(spark, folder).sales())


def category_monthly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model category's monthly market share and rank."""
    return sales.compute_category_shares(Snapshot(spark, folder).sales())


def dealer_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each dealer's monthly revenue with the same month of the previous year."""
    return sales.compute_dealer_yoy_growth(Snapshot(spark, folder).sales())


def dealer_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each dealer's daily revenue with year-to-date and trailing 28-day totals."""
    return sales.compute_dealer_running_totals(Snapshot(spark, folder).sales())


def sales_by_dealer_name_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Sum sales by dealer name as of the booking date."""
    return sales.sum_sales_by_name_at_booking(Snapshot(spark, folder).sales())


def branch_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the branches still active in each month after their first sale."""
    return sales.compute_cohort_retention(Snapshot(spark, folder).sales())


def approx_frequent_dealer_models(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent (dealer, model) pairs in sales."""
    return sales.find_frequent_dealer_models(
        Snapshot(spark, folder).sales()
    ).withColumnRenamed("row_count", "row_estimate")


def stratified_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible random sample of five sales per dealer for a manual audit."""
    return sales.sample_sales_by_dealer(Snapshot(spark, folder).sales())


def model_price_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact quartiles of revenue per unit by model and year."""
    return prices.compute_price_quartiles(Snapshot(spark, folder).sales())


def unit_price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find sales whose revenue per unit is an outlier relative to their model's median."""
    return prices.find_price_outliers(Snapshot(spark, folder).sales())


def approx_price_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of revenue per unit for each dealer."""
    return prices.estimate_dealer_price_percentiles(Snapshot(spark, folder).sales())


def category_price_volume_index(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each category's yearly revenue change into price and volume effects."""
    return prices.compute_price_volume_index(Snapshot(spark, folder).sales())


def star_revenue_by_year_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Sum revenue and units by year and dealer."""
    snapshot = Snapshot(spark, folder)
    return star.sum_revenue_by_year_and_dealer(
        snapshot.star(DEALER, BOOKING_DATE), snapshot.sales()
    )


def star_wide_export(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalize the star schema and save it as one wide table for reporting tools."""
    return create_scratch_warehouse(spark).save(
        "gold", "wide_sales", star.wide_sales(Snapshot(spark, folder).star())
    )


def star_dealer_category_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by dealer and model category, with subtotals for each and a grand total."""
    return star.build_dealer_category_cube(
        Snapshot(spark, folder).star(BRANCH, DEALER, MODEL)
    )


def star_top_models_per_dealer(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dealer's top three models by revenue."""
    return star.get_top_models_per_dealer(Snapshot(spark, folder).star(DEALER, MODEL))


def star_branch_revenue_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all branches by revenue and assign each an ABC class."""
    return star.classify_branches_abc(Snapshot(spark, folder).star(BRANCH))


def star_model_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute support and lift for pairs of models sold by the same branches."""
    return star.compute_model_affinity(Snapshot(spark, folder).star(BRANCH, MODEL))
