"""Time series reports on volume and revenue, computed from sales rows.

Every report aggregates before applying window functions to limit data skew. A window partition therefore holds
one row per day, month or category rather than one per sale, even for a high-volume dealer or branch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    ceil,
    col,
    collect_set,
    desc,
    explode,
    floor,
    grouping_id,
    isnotnull,
    lag,
    last,
    lit,
    rank,
    unix_date,
    when,
    year,
)

from forecourt.functions.dates import (
    has_calendar_month,
    has_month,
    sale_date,
    sale_month_number,
)
from forecourt.functions.sales import (
    combined_totals,
    row_count,
    has_units_sold,
    sum_or_zero,
    sum_columns,
    sales_totals,
    with_derived_columns,
)
from forecourt.operators.frequent import find_frequent_groups
from forecourt.operators.grouping import aggregate_text
from forecourt.operators.sampling import stratified_sample

MONTHS = range(1, 13)


def prior_year_value(value_column: str, *partition_columns: str) -> Column:
    """Return ``value_column`` for ``sale_year - 1`` in the same partition, or null if that year is missing."""
    window = Window.partitionBy(*partition_columns).orderBy("sale_year")
    is_prior_year = lag("sale_year").over(window) == col("sale_year").cast("long") - 1
    return when(is_prior_year, lag(value_column).over(window))


def sum_units_by_year_and_branch(sales: DataFrame) -> DataFrame:
    """Sum units per year and raw branch name, sorted by descending units within each year."""
    unit_totals = sales.groupBy("sale_year", "branch_name").agg(
        F.sum("units_sold").alias("total_units")
    )
    return unit_totals.orderBy("sale_year", desc("total_units"), "branch_name")


def compute_calendar_totals(sales: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter, year and overall; ``grain`` identifies the aggregation level."""
    quarter = ceil(col("sale_month") / 3).cast("int")
    monthly_totals = (
        sales.filter(has_month())
        .groupBy("sale_year", "sale_month")
        .agg(*sales_totals())
    )
    grain = lit(["month", "quarter", "year", "total"])[bit_count(grouping_id())]
    period_columns = ["sale_year", "sale_quarter", "sale_month"]
    rollup_totals = (
        monthly_totals.withColumn("sale_quarter", quarter)
        .rollup(period_columns)
        .agg(grain.alias("grain"), *combined_totals())
    )
    return with_derived_columns(
        rollup_totals.select(
            "grain", *period_columns, "row_count", "revenue", "units_sold"
        ),
        "revenue_per_unit",
    )


def compute_category_seasonality(sales: DataFrame) -> DataFrame:
    """Pivot units per model category and year into a column for each month and one for null or invalid months."""
    month = col("sale_month")
    units = col("units_sold")
    grouped_by_month = with_derived_columns(sales, "model_category").groupBy(
        "model_category", "sale_year", "sale_month"
    )
    return (
        grouped_by_month.agg(*sum_columns("units_sold"))
        .groupBy("model_category", "sale_year")
        .agg(
            *[
                sum_or_zero(when(month == month_no, units)).alias(f"m{month_no:02d}")
                for month_no in MONTHS
            ],
            sum_or_zero(when(month.between(1, 12), 0).otherwise(units)).alias(
                "other_units"
            ),
            sum_or_zero(units).alias("total_units"),
        )
    )


def compute_category_shares(sales: DataFrame) -> DataFrame:
    """Compute each model category's monthly unit share and rank, excluding returns."""
    valid_sales = with_derived_columns(
        sales.filter(isnotnull("model_id") & has_month() & has_units_sold()),
        "model_category",
    )
    month_window = Window.partitionBy("sale_year", "sale_month")
    return (
        valid_sales.groupBy("sale_year", "sale_month", "model_category")
        .agg(*sum_columns("units_sold"))
        .withColumn(
            "unit_share", col("units_sold") / F.sum("units_sold").over(month_window)
        )
        .withColumn("rank_no", rank().over(month_window.orderBy(desc("units_sold"))))
    )


def compute_dealer_yoy_growth(sales: DataFrame) -> DataFrame:
    """Compute the year-over-year growth of each dealer's monthly revenue."""
    prior_revenue = col("prior_revenue")
    return (
        sales.filter(isnotnull("dealer_id") & isnotnull("revenue") & has_month())
        .groupBy("dealer_id", "sale_year", "sale_month")
        .agg(*sum_columns("revenue"))
        .withColumn(
            "prior_revenue", prior_year_value("revenue", "dealer_id", "sale_month")
        )
        .withColumn(
            "growth",
            when(prior_revenue > 0, (col("revenue") - prior_revenue) / prior_revenue),
        )
    )


def compute_dealer_running_totals(sales: DataFrame) -> DataFrame:
    """Compute each dealer's daily revenue with year-to-date and rolling 28-calendar-day totals."""
    epoch_day = unix_date("sale_date")
    dealer_window = Window.partitionBy("dealer_id").orderBy("day_no")
    ytd_window = Window.partitionBy("dealer_id", year("sale_date")).orderBy("day_no")
    return (
        sales.select("dealer_id", sale_date().alias("sale_date"), "revenue")
        .filter(isnotnull("dealer_id") & isnotnull("sale_date"))
        .groupBy("dealer_id", "sale_date")
        .agg(sum_or_zero("revenue").alias("revenue"), epoch_day.alias("day_no"))
        # Apply the dealer window first so that the more finely partitioned YTD window can reuse its shuffle.
        .withColumn(
            "revenue_28d", F.sum("revenue").over(dealer_window.rangeBetween(-27, 0))
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
        .select("dealer_id", "sale_date", "revenue", "revenue_ytd", "revenue_28d")
    )


def sum_sales_by_name_at_booking(sales: DataFrame) -> DataFrame:
    """Sum sales per dealer and dealer name as of the booking date.

    The as-of name is the dealer's maximum name for that date id, forward-filled from earlier ones when null.
    """
    as_of_window = Window.partitionBy("dealer_id").orderBy("date_id")
    valid_sales = sales.filter(isnotnull("dealer_id") & isnotnull("date_id"))
    return (
        aggregate_text(
            valid_sales,
            ["dealer_id", "date_id"],
            F.max("dealer_name").alias("name"),
            *sales_totals(),
        )
        .withColumn("name_as_of", last("name", ignorenulls=True).over(as_of_window))
        .groupBy("dealer_id", "name_as_of")
        .agg(
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
            *combined_totals(),
        )
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly branch retention, with cohorts defined by the month of the first sale."""
    valid_sales = sales.filter(
        isnotnull("branch_id") & has_calendar_month() & has_units_sold()
    )
    # The collected set is bounded: at most one entry per calendar month for each branch.
    branch_months = valid_sales.groupBy("branch_id").agg(
        collect_set(sale_month_number().cast("int")).alias("months")
    )
    cohort = col("cohort")
    return (
        branch_months.withColumn("cohort", array_min("months"))
        .select("cohort", explode("months").alias("month"))
        .groupBy("cohort", "month")
        .agg(row_count("active_branches"))
        # The whole cohort is active in its first month, so the maximum equals the cohort size.
        .withColumn(
            "cohort_size", F.max("active_branches").over(Window.partitionBy("cohort"))
        )
        .select(
            floor(cohort / 12).cast("int").alias("cohort_year"),
            (cohort % 12 + 1).alias("cohort_month"),
            (col("month") - cohort).alias("months_since"),
            "active_branches",
            "cohort_size",
            (col("active_branches") / col("cohort_size")).alias("retention"),
        )
    )


def find_frequent_dealer_models(
    sales: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Find dealer-model pairs that account for at least ``min_share`` of the sales where both ids are non-null."""
    valid_sales = sales.filter(isnotnull("dealer_id") & isnotnull("model_id"))
    return find_frequent_groups(valid_sales, ["dealer_id", "model_id"], min_share)


def sample_sales_by_dealer(
    sales: DataFrame, rows_per_dealer: int = 5, seed: int = 42
) -> DataFrame:
    """Return a random sample stratified by dealer id, including null. Deterministic for a given seed."""
    return stratified_sample(sales, ["dealer_id"], rows_per_dealer, seed)
