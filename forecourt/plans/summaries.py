"""Gold summary tables, updated incrementally without rereading older sales.

Load numbers increase monotonically and are committed together with the merged rows, so replaying a
load does not double-count it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from forecourt.functions.sales import (
    combined_totals,
    row_count,
    sum_columns,
    sales_totals,
    with_derived_columns,
)
from forecourt.operators.grouping import aggregate_text
from forecourt.operators.merge import covering
from forecourt.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from forecourt.sources.tables import LoadMarker, Table
from forecourt.sources.warehouse import Warehouse

DEALER_MONTHS_SCHEMA = build_schema(
    dealer_id=TEXT,
    sale_year=INT,
    sale_month=INT,
    row_count=LONG,
    revenue=LONG,
    units_sold=LONG,
    revenue_per_unit=DOUBLE,
    last_date_id=TEXT,
)
BRANCH_SKETCHES_SCHEMA = build_schema(
    model_category=TEXT, sale_year=INT, row_count=LONG, branches=BinaryType()
)

_DEALER_MONTH_KEYS = ["dealer_id", "sale_year", "sale_month"]
_CATEGORY_YEAR_KEYS = ["model_category", "sale_year"]
# 2^14 registers take 8 kB and give a standard error of 0.8%.
_HLL_PRECISION = 14


def dealer_months(warehouse: Warehouse) -> Table:
    """Return the table of totals per dealer, year and month. Null forms its own group in each key column."""
    return warehouse.table(
        "gold", "dealer_months", DEALER_MONTHS_SCHEMA, ["sale_year"], appendable=True
    )


def merge_dealer_months(warehouse: Warehouse, sales: DataFrame, load_no: int) -> None:
    """Merge one load into :func:`dealer_months`, rewriting only the affected year partitions."""

    def aggregate_monthly(
        df: DataFrame, measures: list[Column], date_column: str
    ) -> DataFrame:
        monthly_totals = aggregate_text(
            df, _DEALER_MONTH_KEYS, *measures, F.max(date_column).alias("last_date_id")
        )
        return with_derived_columns(monthly_totals, "revenue_per_unit")

    def merge_totals(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return aggregate_monthly(
            stored.unionByName(incoming), combined_totals(), "last_date_id"
        )

    matching_years_filter = partial(covering, columns=["sale_year"])
    dealer_months(warehouse).merge(
        aggregate_monthly(sales, sales_totals(), "date_id"),
        merge_totals,
        LoadMarker("load", load_no),
        matching_years_filter,
    )


def branch_sketches(warehouse: Warehouse) -> Table:
    """Return the table of HyperLogLog sketches of branches with sales, per model category and year."""
    return warehouse.table("gold", "branch_sketches", BRANCH_SKETCHES_SCHEMA)


def merge_branch_sketches(warehouse: Warehouse, sales: DataFrame, load_no: int) -> None:
    """Merge one load into :func:`branch_sketches`. Sales with a null branch, model or year are excluded."""

    def merge_sketches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            stored.unionByName(incoming)
            .groupBy(_CATEGORY_YEAR_KEYS)
            .agg(*_sketch_union_aggs())
        )

    # Hash the ids first, because the sketch would otherwise ignore empty strings.
    sketch = hll_sketch_agg(xxhash64("branch_id"), _HLL_PRECISION).alias("branches")
    valid_sales = with_derived_columns(
        sales.dropna(subset=["branch_id", "model_id", "sale_year"]), "model_category"
    )
    summary = valid_sales.groupBy(_CATEGORY_YEAR_KEYS).agg(row_count(), sketch)
    branch_sketches(warehouse).merge(
        summary, merge_sketches, LoadMarker("load", load_no)
    )


def active_branches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct branches per category and year, plus an all-years rollup per category with a null year."""
    return (
        sketches.groupingSets(
            [_CATEGORY_YEAR_KEYS, ["model_category"]], *_CATEGORY_YEAR_KEYS
        )
        .agg(*_sketch_union_aggs())
        .select(
            *_CATEGORY_YEAR_KEYS,
            "row_count",
            hll_sketch_estimate("branches").alias("branch_estimate"),
        )
    )


def _sketch_union_aggs() -> list[Column]:
    return [*sum_columns("row_count"), hll_union_agg("branches").alias("branches")]
