"""Unit price reports. A sale's price is its revenue per unit, defined when revenue and units are both positive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, percentile_approx, when

from forecourt.functions.sales import (
    has_price,
    model_category,
    revenue_per_unit,
    row_count,
    sum_columns,
    with_derived_columns,
)
from forecourt.operators.joins import lookup
from forecourt.operators.quantiles import exact_quantiles
from forecourt.reports.sales import prior_year_value
from forecourt.schemas import ID_COLUMNS, MEASURES

QUARTILES = {
    "min_price": 0.0,
    "q1_price": 0.25,
    "median_price": 0.5,
    "q3_price": 0.75,
    "max_price": 1.0,
}
UPPER_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
OUTLIER_FACTOR = 4
# The relative rank error of percentile_approx is at most about 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def get_priced_sales(sales: DataFrame, *required_columns: str) -> DataFrame:
    """Filter to sales with a valid price and non-null ``required_columns``, and add ``revenue_per_unit``."""
    condition = has_price()
    for name in required_columns:
        condition &= isnotnull(name)
    return with_derived_columns(sales.filter(condition), "revenue_per_unit")


def compute_price_quartiles(sales: DataFrame) -> DataFrame:
    """Compute the exact minimum, quartile and maximum prices per model and year."""
    return exact_quantiles(
        get_priced_sales(sales, "model_id"),
        ["model_id", "sale_year"],
        "revenue_per_unit",
        QUARTILES,
    )


def find_price_outliers(sales: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find likely data entry errors: sales priced over ``factor`` times above or below their model's exact median."""
    priced_sales = get_priced_sales(sales, "model_id").select(
        *ID_COLUMNS, *MEASURES, "revenue_per_unit"
    )
    medians = exact_quantiles(
        priced_sales,
        ["model_id"],
        "revenue_per_unit",
        {"median_price": 0.5},
        interpolate=False,
    )
    price = col("revenue_per_unit")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    flagged_sales = lookup(
        priced_sales, medians.drop("row_count"), "model_id"
    ).withColumn("direction", direction)
    return flagged_sales.filter(isnotnull("direction"))


def estimate_dealer_price_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate price percentiles per dealer using mergeable quantile sketches of bounded size."""
    estimates = percentile_approx(
        "revenue_per_unit", list(UPPER_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_columns = [
        col("estimates")[index].alias(name)
        for index, name in enumerate(UPPER_PERCENTILES)
    ]
    dealer_stats = (
        get_priced_sales(sales, "dealer_id")
        .groupBy("dealer_id")
        .agg(row_count(), estimates.alias("estimates"))
    )
    return dealer_stats.select("dealer_id", "row_count", *percentile_columns)


def compute_price_volume_index(sales: DataFrame) -> DataFrame:
    """Decompose each category's yearly revenue change into a Laspeyres price index and a Paasche volume index.

    Only models sold in both years are included, so the product of the indices is those models' revenue ratio.
    """
    yearly_model_totals = (
        get_priced_sales(sales, "model_id", "sale_year")
        .groupBy("model_id", "sale_year")
        .agg(*sum_columns(*MEASURES))
        .withColumns(
            {f"prior_{name}": prior_year_value(name, "model_id") for name in MEASURES}
        )
        .filter(isnotnull("prior_revenue"))
    )
    prior_volume_at_current_prices = F.sum(revenue_per_unit() * col("prior_units_sold"))
    return yearly_model_totals.groupBy(
        model_category().alias("model_category"), "sale_year"
    ).agg(
        row_count("model_count"),
        (
            prior_volume_at_current_prices / F.sum(col("prior_revenue").cast("double"))
        ).alias("price_index"),
        (F.sum(col("revenue").cast("double")) / prior_volume_at_current_prices).alias(
            "volume_index"
        ),
    )
