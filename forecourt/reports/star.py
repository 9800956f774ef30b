"""Reports on the gold star schema. Surrogate keys that share a natural key count as one dimension member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, grouping_id, lit, when

from forecourt.functions.sales import (
    combined_totals,
    has_units_sold,
    sum_or_zero,
    sum_columns,
    sales_totals,
    with_derived_columns,
)
from forecourt.operators.cooccurrence import Baskets
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import running_totals, top_per_group
from forecourt.plans.calendar import most_frequent_by_date_id
from forecourt.plans.dimensions import deduplicate_stored_members
from forecourt.runtime.scratch import materialise
from forecourt.schemas import BOOKING_DATE, BRANCH, DEALER, DIMENSIONS, MEASURES, MODEL
from forecourt.sources.star import StarSchema

# Limits in percent of total revenue. A branch gets the first class whose limit exceeds the
# cumulative share of the higher-ranked branches.
CLASS_A_LIMIT, CLASS_B_LIMIT = 80, 95


def wide_sales(star: StarSchema) -> DataFrame:
    """Denormalize each fact row, replacing surrogate keys with natural keys and dimension attributes."""
    attributes = [
        name
        for dimension in DIMENSIONS
        for name in (*dimension.base_columns, *dimension.derived)
    ]
    return star.fact_with_attributes().select(
        *attributes, *MEASURES, "revenue_per_unit"
    )


def compute_totals_by_date_id(star: StarSchema) -> DataFrame:
    """Compute fact totals per date id, grouping null or unmatched date keys under a null id."""
    totals_by_key = star.fact.groupBy(BOOKING_DATE.key).agg(*sales_totals())
    return (
        totals_by_key.join(star.ids(BOOKING_DATE), BOOKING_DATE.key, "left")
        .groupBy("date_id")
        .agg(*combined_totals())
    )


def compute_dealer_totals(star: StarSchema) -> DataFrame:
    """Compute fact totals and distinct branch and model counts per dealer."""
    count_expr, *measure_sums = sales_totals()
    return (
        star.fact_with_ids(MODEL, BRANCH, DEALER)
        .groupBy("dealer_id")
        .agg(
            count_expr,
            count_distinct("branch_id").alias("branch_count"),
            count_distinct("model_id").alias("model_count"),
            *measure_sums,
        )
    )


def sum_revenue_by_year_and_dealer(star: StarSchema, sales: DataFrame) -> DataFrame:
    """Compute fact totals per year and dealer.

    The star schema has no year column, so each date id is assigned its most frequent year in ``sales``.
    """
    date_years = most_frequent_by_date_id(sales, col("sale_year")).join(
        star.ids(BOOKING_DATE), "date_id"
    )
    year_by_key = materialise(
        date_years.select(BOOKING_DATE.key, col("usual").alias("sale_year"))
    )
    dealer_names = deduplicate_stored_members(star.dimensions[DEALER], DEALER).drop(
        DEALER.key
    )
    # Aggregate to one row per dealer and year before joining the large dealer dimension.
    return (
        lookup(star.fact, year_by_key, BOOKING_DATE.key)
        .groupBy("sale_year", DEALER.key)
        .agg(*sales_totals())
        .join(star.ids(DEALER), DEALER.key, "left")
        .groupBy("sale_year", "dealer_id")
        .agg(*combined_totals())
        .join(dealer_names, "dealer_id", "left")
        .select("sale_year", "dealer_id", "dealer_name", "row_count", *MEASURES)
    )


def build_dealer_category_cube(star: StarSchema) -> DataFrame:
    """Compute totals and exact distinct branch counts by dealer and category, by each alone, and overall."""
    cube_columns = ["dealer_id", "model_category"]
    enriched_fact = with_derived_columns(
        star.fact_with_ids(MODEL, BRANCH, DEALER), "model_category"
    )
    grain = lit(["both", "dealer", "category", "total"])[grouping_id().cast("int")]
    # The cube expands each input row into four, so pre-aggregate to one row per dealer, category and branch.
    return (
        enriched_fact.groupBy(*cube_columns, "branch_id")
        .agg(*sales_totals())
        .cube(cube_columns)
        .agg(
            grain.alias("grain"),
            count_distinct("branch_id").alias("branch_count"),
            *combined_totals(),
        )
        .select("grain", *cube_columns, "row_count", "branch_count", *MEASURES)
    )


def get_top_models_per_dealer(star: StarSchema, top_n: int = 3) -> DataFrame:
    """Return each dealer's ``top_n`` models by revenue, breaking ties by ascending model id."""
    dealer_model_totals = (
        star.fact_with_ids(MODEL, DEALER)
        .dropna(subset=["dealer_id", "model_id"])
        .groupBy("dealer_id", "model_id")
        .agg(*[sum_or_zero(name).alias(name) for name in MEASURES])
    )
    top_models = top_per_group(
        dealer_model_totals, ["dealer_id"], [desc("revenue"), "model_id"], top_n
    )
    return top_models.select("dealer_id", "rank_no", "model_id", *MEASURES)


def classify_branches_abc(star: StarSchema) -> DataFrame:
    """Rank the branches with positive revenue and classify them as A, B or C by cumulative revenue share."""
    branch_totals = materialise(
        star.fact.groupBy(BRANCH.key)
        .agg(*sum_columns("revenue"))
        .join(star.ids(BRANCH).dropna(), BRANCH.key)
        .groupBy("branch_id")
        .agg(*sum_columns("revenue"))
        .filter(col("revenue") > 0)
    )
    # Use decimals to keep the class limits exact and avoid 64-bit overflow in the grand total.
    revenue = col("revenue").cast("decimal(20, 0)")
    total = lit(branch_totals.agg(F.sum(revenue)).first()[0] or 1)
    ranked_branches = running_totals(
        branch_totals,
        [desc("revenue"), "branch_id"],
        {"rank_no": lit(1), "cumulative": revenue},
    )
    scaled_preceding_revenue = (col("cumulative") - revenue) * 100
    abc_class = (
        when(scaled_preceding_revenue < total * CLASS_A_LIMIT, "A")
        .when(scaled_preceding_revenue < total * CLASS_B_LIMIT, "B")
        .otherwise("C")
    )
    share = col("cumulative").cast("double") / total.cast("double")
    return ranked_branches.select(
        "branch_id",
        "revenue",
        "rank_no",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_model_affinity(star: StarSchema, min_branches: int = 3) -> DataFrame:
    """Compute support and lift for model pairs where at least ``min_branches`` branches sell both models."""
    sales = StarSchema(
        star.fact.filter(has_units_sold()), star.dimensions
    ).fact_with_ids(MODEL, BRANCH)
    baskets = Baskets.of(sales, "branch_id", "model_id")
    count_both = col("baskets_both")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return (
        baskets.together(min_branches)
        .filter(col("item_a") != col("item_b"))
        .select(
            "item_a",
            "item_b",
            count_both,
            count_a,
            count_b,
            count_both
            * float(baskets.basket_count())
            / (count_a.cast("double") * count_b),
        )
        .toDF("model_a", "model_b", "branches_both", "branches_a", "branches_b", "lift")
    )
