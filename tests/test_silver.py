"""Tests for the silver layer, the data quality gate and incrementally maintained summaries."""

from __future__ import annotations

from collections import Counter

from forecourt.plans import silver, summaries
from forecourt.plans.quality import apply_quality_gate, failed_sales, passed_sales
from tests.metrics import task_metrics
from tests.support import row_counts, get_file_mtimes, make_sale, create_sales_df


def test_preview_returns_up_to_five_rows(spark):
    sales_df = create_sales_df(spark, *[make_sale(revenue=i // 2) for i in range(8)])
    preview_counts = row_counts(silver.preview_rows(sales_df))
    assert preview_counts.total() == 5 and preview_counts <= row_counts(sales_df)
    assert silver.preview_rows(sales_df.filter("revenue = 0")).count() == 2


def test_append_is_idempotent_and_writes_only_affected_month_partitions(
    spark, warehouse
):
    table = silver.get_monthly_silver_table(warehouse)
    silver.append_to_monthly_silver(
        warehouse,
        create_sales_df(spark, make_sale(sale_month=1), make_sale(sale_month=None)),
        load_no=1,
    )
    files_before = get_file_mtimes(table.read())
    for _ in range(2):
        silver.append_to_monthly_silver(
            warehouse,
            create_sales_df(spark, make_sale(sale_month=1), make_sale(sale_month=13)),
            load_no=2,
        )

    assert row_counts(table.read(), "sale_month") == {(1,): 2, (13,): 1, (None,): 1}
    files_after = get_file_mtimes(table.read())
    assert files_before.items() <= files_after.items()
    assert {
        path.split("/")[-2] for path in files_after.keys() - files_before.keys()
    } == {"sale_month=1", "sale_month=13"}


def test_monthly_summary_merge_is_idempotent(spark, warehouse):
    first_df = create_sales_df(
        spark,
        make_sale(revenue=10),
        make_sale(sale_year=2022, revenue=None),
        make_sale(dealer_id=None, revenue=1),
    )
    second_df = create_sales_df(
        spark,
        make_sale(revenue=20, date_id="DT002"),
        make_sale(dealer_id=None, revenue=1),
    )
    for load_no, sales_df in [(1, first_df), (2, second_df), (2, second_df)]:
        summaries.merge_dealer_months(warehouse, sales_df, load_no)
    assert row_counts(summaries.dealer_months(warehouse).read()) == {
        ("DL1", 2023, 6, 2, 30, 2, 15.0, "DT002"): 1,
        ("DL1", 2022, 6, 1, None, 1, None, "DT001"): 1,
        (None, 2023, 6, 2, 2, 2, 1.0, "DT001"): 1,
    }


def test_sketches_count_distinct_branches_across_loads_and_years(spark, warehouse):
    loads = [
        [("BR1", 2023), ("", 2023)],
        [("BR1", 2023), ("BR1", 2024), ("BR2", 2024), (None, 2024)],
    ]
    for load_no, load in enumerate(loads):
        sales_df = create_sales_df(
            spark,
            *[make_sale(branch_id=branch, sale_year=year) for branch, year in load],
        )
        summaries.merge_branch_sketches(warehouse, sales_df, load_no)
    estimates_df = summaries.active_branches(
        summaries.branch_sketches(warehouse).read()
    )
    assert row_counts(estimates_df) == Counter(
        [("Van", 2023, 3, 2), ("Van", 2024, 2, 2), ("Van", None, 5, 3)]
    )


def test_quality_gate_splits_rows_and_records_failed_rules(spark, warehouse):
    sales = [
        make_sale(),
        make_sale(),
        make_sale(units_sold=None),
        make_sale(branch_id="BR1 ", units_sold=0, sale_day=31),
    ]
    apply_quality_gate(warehouse, create_sales_df(spark, *sales))

    assert row_counts(passed_sales(warehouse).read()) == {
        tuple(make_sale().values()): 2
    }
    failed_rules = sorted(
        row.failed_rules for row in failed_sales(warehouse).read().collect()
    )
    assert failed_rules == [
        ["missing_measure"],
        ["padded_id", "zero_units", "bad_date"],
    ]


def test_quality_gate_writes_passed_and_failed_rows_without_buffering(
    spark, warehouse, tmp_path
):
    sales_df = create_sales_df(
        spark, *[make_sale(units_sold=i % 2) for i in range(100)]
    ).coalesce(1)
    with task_metrics(spark, tmp_path) as tasks:
        apply_quality_gate(warehouse, sales_df)
    assert {task["Peak Execution Memory"] for task in tasks} == {0}
    assert row_counts(passed_sales(warehouse).read(), "units_sold") == {(1,): 50}
    assert row_counts(failed_sales(warehouse).read(), "units_sold") == {(0,): 50}
