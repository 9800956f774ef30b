"""Tests that sketches and samples stay within their documented error bounds of the exact results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from forecourt.queries.common_sql import CATEGORY_EXPR
from forecourt.queries.reports import approx_price_percentiles, stratified_audit_sample
from forecourt.queries.silver import approx_active_branches
from forecourt.schemas import SALES_COLUMNS
from tests.support import connect_duckdb


@pytest.fixture(scope="module")
def folder(sample_tables):
    """Use the largest sample dataset, since the sketches are exact on small groups."""
    return sample_tables / "sf0.1"


def test_branch_estimates_are_within_five_percent(spark, folder):
    counts = connect_duckdb(folder).sql(
        f"""SELECT {CATEGORY_EXPR} AS category, sale_year, count(*), count(DISTINCT branch_id) FROM car_source
            WHERE branch_id IS NOT NULL AND model_id IS NOT NULL AND sale_year IS NOT NULL
            GROUP BY category, ROLLUP (sale_year)"""
    )
    exact_counts = {row[:2]: row[2:] for row in counts.fetchall()}
    estimates = approx_active_branches(spark, str(folder)).collect()

    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    for row in estimates:
        row_count, branch_count = exact_counts[row[:2]]
        assert row.row_count == row_count
        assert abs(row.branch_estimate - branch_count) <= max(2, 0.05 * branch_count)


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    prices_sql = "SELECT dealer_id, list(revenue / units_sold) FROM car_source WHERE revenue > 0 AND units_sold > 0"
    prices_by_dealer = dict(
        connect_duckdb(folder)
        .sql(f"{prices_sql} AND dealer_id IS NOT NULL GROUP BY dealer_id")
        .fetchall()
    )
    estimates = approx_price_percentiles(spark, str(folder)).collect()

    assert {row.dealer_id: row.row_count for row in estimates} == {
        dealer: len(prices) for dealer, prices in prices_by_dealer.items()
    }
    for dealer_id, count, *percentiles in estimates:
        prices = np.array(prices_by_dealer[dealer_id])
        assert (
            prices.min()
            <= percentiles[0]
            <= percentiles[1]
            <= percentiles[2]
            <= prices.max()
        )
        for quantile, estimate in zip([0.5, 0.9, 0.99], percentiles):
            assert (prices < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (prices <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_audit_sample_draws_source_rows_from_every_dealer_without_year_bias(
    spark, folder
):
    connection = connect_duckdb(folder)
    sample = stratified_audit_sample(spark, str(folder)).collect()
    stratum_sizes = dict(
        connection.sql(
            "SELECT dealer_id, count(*) FROM car_source GROUP BY dealer_id"
        ).fetchall()
    )

    assert Counter(row[: len(SALES_COLUMNS)] for row in sample) <= Counter(
        connection.table("car_source").fetchall()
    )
    expected_draws = Counter(
        (dealer, i + 1, size)
        for dealer, size in stratum_sizes.items()
        for i in range(min(size, 5))
    )
    assert (
        Counter((row.dealer_id, row.draw_no, row.stratum_rows) for row in sample)
        == expected_draws
    )

    inclusion_probability_sql = "SELECT sale_year, least(5 / count(*) OVER (PARTITION BY dealer_id), 1) AS p FROM car_source"
    expected_by_year = connection.sql(
        f"SELECT sale_year, sum(p), sqrt(sum(p * (1 - p))) FROM ({inclusion_probability_sql}) GROUP BY sale_year"
    )
    actual_by_year = Counter(row.sale_year for row in sample)
    for year, expected, stddev in expected_by_year.fetchall():
        assert abs(actual_by_year[year] - expected) <= 4 * stddev + 2
