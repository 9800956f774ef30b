"""Test queries against hand-calculated results for small snapshots that cover both sides of each boundary."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from forecourt.queries import fact, reports, runs, silver
from tests.snapshots import write_snapshot
from tests.support import row_counts, make_sale


@pytest.fixture
def result_of(spark, tmp_path):
    return lambda query, **tables: row_counts(
        query(spark, str(write_snapshot(tmp_path, tables)))
    )


def make_fact_row(revenue: int | None, units_sold: int | None = 1, **keys: int) -> dict:
    return {"revenue": revenue, "units_sold": units_sold} | {
        f"dim_{name}_key": key for name, key in keys.items()
    }


def test_revenue_uses_most_frequent_year_and_dealer_name_with_lowest_key(result_of):
    date_years = [
        ("DT1", 2022),
        ("DT1", 2022),
        ("DT1", 2023),
        ("DT2", 2022),
        ("DT2", 2023),
        *[("DT2", None)] * 2,
    ]
    assert result_of(
        reports.star_revenue_by_year_dealer,
        car_source=[
            make_sale(date_id=date_id, sale_year=year)
            for date_id, year in [*date_years, (None, 2021)]
        ],
        prior_dim_date=[(1, "DT1"), (2, "DT2"), (3, "DT3"), (4, None)],
        prior_dim_dealer=[
            (7, "DL1", "Second"),
            (5, "DL1", "First"),
            (9, None, "No id"),
        ],
        prior_fact=[
            *[make_fact_row(10, dealer=5, date=1)] * 2,
            make_fact_row(None, dealer=7, date=1),
            make_fact_row(None, None, dealer=7, date=2),
            make_fact_row(1, dealer=9, date=3),
            make_fact_row(2, dealer=99, date=4),
            make_fact_row(4),
        ],
    ) == Counter(
        [
            (2022, "DL1", "First", 3, 20, 3),
            (2023, "DL1", "First", 1, None, None),
            (None, None, None, 3, 7, 3),
        ]
    )


def test_change_feed_lists_only_inserts_and_changed_rows(result_of):
    incoming = [
        ("same", 4),
        ("same", 6),
        ("changed", None),
        ("folded", 10),
        ("folded", 0),
        ("new", 1),
        ("unknown", 2),
    ]
    existing_facts = [
        make_fact_row(10, 2, branch=1),
        make_fact_row(10, branch=2),
        *[make_fact_row(5, branch=3)] * 2,
        make_fact_row(9, branch=5),
    ]
    assert result_of(
        fact.fact_change_feed,
        prior_dim_branch=list(
            enumerate(["same", "changed", "folded", "new", "gone", "new"], start=1)
        ),
        bronze_rows=[
            make_sale(branch_id=branch_id, revenue=revenue)
            for branch_id, revenue in incoming
        ],
        prior_fact=[*existing_facts, make_fact_row(3)],
    ) == Counter(
        [
            (2, None, None, None, "update", 1, 10, 1, None, 1),
            (3, None, None, None, "update", 2, 10, 2, 10, 2),
            (4, None, None, None, "insert", 0, None, None, 1, 1),
            (None, None, None, None, "update", 1, 3, 1, 2, 1),
        ]
    )


def test_abc_class_changes_when_preceding_share_reaches_80_or_95_percent(result_of):
    revenues = [
        (1, 70),
        (2, 10),
        (3, 16),
        (3, -1),
        (4, 2),
        (5, 2),
        (6, 1),
        (7, 0),
        (8, 50),
        (99, 50),
    ]
    assert result_of(
        reports.star_branch_revenue_abc,
        prior_dim_branch=list(
            enumerate(["P", "P", "Q", "S", "R", "T", "zero", None], start=1)
        ),
        prior_fact=[make_fact_row(revenue, branch=key) for key, revenue in revenues],
    ) == Counter(
        [
            ("P", 80, 1, 0.8, "A"),
            ("Q", 15, 2, 0.95, "B"),
            ("R", 2, 3, 0.97, "C"),
            ("S", 2, 4, 0.99, "C"),
            ("T", 1, 5, 1.0, "C"),
        ]
    )


def test_ytd_revenue_resets_but_rolling_28_day_window_spans_year_end(result_of):
    daily_revenues = [
        (2023, 12, 5, 1),
        (2023, 12, 31, 10),
        (2024, 1, 1, 100),
        (2024, 1, 2, None),
        (2024, 2, 30, 7),
    ]
    sales = [
        make_sale(sale_year=year, sale_month=month, sale_day=day, revenue=amount)
        for year, month, day, amount in daily_revenues
    ]
    assert result_of(
        reports.dealer_running_revenue, car_source=[*sales, make_sale(dealer_id=None)]
    ) == Counter(
        [
            ("DL1", date(2023, 12, 5), 1, 1, 1),
            ("DL1", date(2023, 12, 31), 10, 11, 11),
            ("DL1", date(2024, 1, 1), 100, 100, 111),
            ("DL1", date(2024, 1, 2), 0, 100, 110),
        ]
    )


def test_as_of_lookup_uses_dealer_name_on_or_before_sale_date(result_of):
    name_history = [
        ("DT1", None),
        ("DT2", "A"),
        ("DT2", "B"),
        ("DT3", None),
        ("DT4", "A"),
        ("DT5", "B"),
        (None, "Z"),
    ]
    sales = [
        make_sale(date_id=date_id, dealer_name=name, revenue=1)
        for date_id, name in name_history
    ]
    assert result_of(reports.sales_by_dealer_name_as_of, car_source=sales) == Counter(
        [
            ("DL1", None, "DT1", "DT1", 1, 1, 1),
            ("DL1", "B", "DT2", "DT5", 4, 4, 4),
            ("DL1", "A", "DT4", "DT4", 1, 1, 1),
        ]
    )


def test_replay_loads_dates_after_new_lower_bound_without_double_counting(result_of):
    sales = [
        make_sale(date_id=date_id)
        for date_id in ["DT30395", "DT30396", "DT30400", "DT30401", "DT30401", None]
    ]
    assert result_of(
        runs.star_control_table_replay, car_source=sales, load_watermark=[("DT30400",)]
    ) == Counter(
        [
            (1, "DT30401", 2, 1, 2000, 2, "DT30401"),
            (2, "DT30396", 1, 1, 1000, 1, "DT30401"),
            (2, "DT30400", 1, 1, 1000, 1, "DT30401"),
            (2, "DT30401", 2, 1, 2000, 2, "DT30401"),
        ]
    )


def test_cleanse_uses_existing_or_most_frequent_id_spelling_and_fills_latest_name(
    result_of,
):
    # (branch_id, date_id, branch_name) for each sale, before and after cleansing.
    cases = [
        (("br1", "DT2", "New"), ("Br1", "DT2", "New")),
        (("br1", "DT1", "Old"), ("Br1", "DT1", "Old")),
        ((" BR1", "dt1", " "), ("Br1", "DT1", "New")),
        (("br2", "DT1", None), ("br2", "DT1", None)),
        (("br2", "DT1", ""), ("br2", "DT1", None)),
        (("BR2", " ", None), ("br2", None, None)),
        (("br3", "DT1", "Tie"), ("BR3", "DT1", "Tie")),
        (("BR3", "DT1", "Tie"), ("BR3", "DT1", "Tie")),
        (("", "DT1", "No id"), (None, "DT1", "No id")),
        ((None, "DT1", None), (None, "DT1", None)),
    ]
    row_pairs = [
        [
            make_sale(branch_id=branch_id, date_id=date_id, branch_name=name)
            for branch_id, date_id, name in pair
        ]
        for pair in cases
    ]
    existing_branches = [(1, "bR1"), (2, "Br1")]
    assert result_of(
        silver.sales_cleanse,
        car_source=[row for row, _ in row_pairs],
        prior_dim_branch=existing_branches,
    ) == Counter((*after.values(), before != after) for before, after in row_pairs)
    rerun_result = result_of(
        silver.sales_cleanse,
        car_source=[row for _, row in row_pairs],
        prior_dim_branch=existing_branches,
    )
    assert rerun_result == Counter((*after.values(), False) for _, after in row_pairs)
