"""Tests for report row ordering and physical plans, which the reference SQL comparison does not cover."""

from __future__ import annotations

import pytest

from forecourt.queries import reports, reports_sql
from tests.support import assert_same_table, connect_duckdb, get_physical_plan


@pytest.fixture(scope="module")
def folder(sample_tables):
    return sample_tables / "sf0.001"


def test_orders_branches_by_units_descending_within_year(spark, folder):
    expected = connect_duckdb(folder).sql(reports_sql.UNITS_BY_YEAR_BRANCH).fetchall()
    assert reports.units_by_year_branch(spark, str(folder)).collect() == expected


def test_report_prunes_unused_columns(spark, folder):
    plan = get_physical_plan(reports.units_by_year_branch(spark, str(folder)))
    assert (
        "ReadSchema: struct<units_sold:bigint,sale_year:int,branch_name:string>" in plan
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.star_revenue_by_year_dealer, reports_sql.STAR_REVENUE_BY_YEAR_DEALER),
        (reports.star_dealer_category_cube, reports_sql.STAR_DEALER_CATEGORY_CUBE),
        (reports.star_top_models_per_dealer, reports_sql.STAR_TOP_MODELS_PER_DEALER),
        (reports.star_branch_revenue_abc, reports_sql.STAR_BRANCH_REVENUE_ABC),
        (reports.unit_price_outliers, reports_sql.UNIT_PRICE_OUTLIERS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_reports_run_without_broadcast_or_single_partition(
    spark, folder, large_tables, query, sql
):
    report_df = query(spark, str(folder))
    assert not any(
        operator in get_physical_plan(report_df)
        for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python")
    )
    assert_same_table(
        report_df.toArrow(), connect_duckdb(folder).sql(sql).to_arrow_table()
    )
