"""End-to-end tests that full, incremental, resumed and repeated loads produce the same star schema contents."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from forecourt.plans.dimensions import RunMode
from forecourt.plans.fact import FactMode, stored_form
from forecourt.plans.star import StarLoad
from forecourt.queries.rehearsal import reopen_warehouse
from forecourt.reports.star import wide_sales
from forecourt.schemas import BRANCH, DIMENSIONS
from forecourt.sources.sales import DataFrameSource
from tests.support import (
    row_counts,
    get_file_mtimes,
    with_failing_tasks,
    with_first_attempt_failures,
    make_sale,
    create_sales_df,
    values,
)

EARLY_SALES = [
    make_sale(revenue=100, branch_name="Old name"),
    make_sale(branch_id=None, model_id="Solo", revenue=200, units_sold=0),
]
LATE_SALES = [
    make_sale(date_id="DT002", revenue=300, units_sold=2),
    make_sale(date_id="DT002", branch_id="BR0", revenue=400),
]
UNDATED_SALE = make_sale(date_id=None, branch_id="BR9")
EXPECTED_STAR_ROWS = Counter(
    [
        (
            "BR1",
            "North Cars",
            "DL1",
            "Harbour Supply",
            "Van-M1",
            "Van",
            "DT001",
            100,
            1,
            100.0,
        ),
        (None, None, "DL1", "Harbour Supply", "Solo", "Solo", "DT001", 200, 0, None),
        (
            "BR1",
            "North Cars",
            "DL1",
            "Harbour Supply",
            "Van-M1",
            "Van",
            "DT002",
            300,
            2,
            150.0,
        ),
        (
            "BR0",
            "North Cars",
            "DL1",
            "Harbour Supply",
            "Van-M1",
            "Van",
            "DT002",
            400,
            1,
            400.0,
        ),
    ]
)


@pytest.fixture
def load_of(spark, warehouse):
    """Return a StarLoad factory. Each load sees only persisted state, simulating a new process."""
    return lambda *sales, **options: StarLoad(
        reopen_warehouse(warehouse),
        DataFrameSource(create_sales_df(spark, *sales)),
        **options,
    )


def wide_sales_row_counts(warehouse) -> Counter:
    return row_counts(wide_sales(warehouse.star()))


def test_first_run_builds_star_and_rerun_is_noop(warehouse, load_of):
    load_of(*EARLY_SALES, *LATE_SALES, UNDATED_SALE).run()
    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS
    assert warehouse.watermark() == "DT002"

    versions_before = warehouse.store.all_current()
    load_of(*EARLY_SALES, *LATE_SALES, UNDATED_SALE).run()
    assert warehouse.store.all_current() == versions_before


@pytest.mark.parametrize("fact_mode", [FactMode.OVERWRITE, FactMode.MERGE])
def test_incremental_loads_match_full_load(warehouse, load_of, fact_mode):
    load_of(*EARLY_SALES, fact_mode=fact_mode, only_new=True).run()
    silver_files = get_file_mtimes(warehouse.silver.read())
    fact_files = get_file_mtimes(warehouse.fact.read())
    load_of(*EARLY_SALES, *LATE_SALES, fact_mode=fact_mode, only_new=True).run()

    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS
    assert row_counts(warehouse.star().ids(BRANCH)) == Counter([(1, "BR1"), (2, "BR0")])
    assert silver_files.items() < get_file_mtimes(warehouse.silver.read()).items()
    assert fact_files.items() < get_file_mtimes(warehouse.fact.read()).items()


def test_lookback_applies_updates_and_deletes_to_gold_without_rewriting_older_silver(
    warehouse, load_of
):
    load_of(*EARLY_SALES, only_new=True).run()
    silver_files = get_file_mtimes(warehouse.silver.read())
    load_of(
        *EARLY_SALES,
        make_sale(date_id="DT002", revenue=999),
        make_sale(date_id="DT003"),
        only_new=True,
    ).run()
    load_of(*EARLY_SALES, *LATE_SALES, only_new=True, lookback=1).run()

    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS
    assert values(warehouse.silver.read(), "revenue") == [100, 200, 300, 400]
    assert silver_files.items() < get_file_mtimes(warehouse.silver.read()).items()


def test_interrupted_run_resumes_without_rerunning_completed_stages(warehouse, load_of):
    load_of(*EARLY_SALES, *LATE_SALES).load_bronze()
    interrupted_load = load_of(*EARLY_SALES, *LATE_SALES)
    interrupted_load.build_silver()
    interrupted_load.build_dimensions(DIMENSIONS[:2])
    with pytest.raises(RuntimeError, match="dim_model, dim_date"):
        interrupted_load.build_fact()
    committed_versions = warehouse.store.all_current()

    load_of(*EARLY_SALES, *LATE_SALES, fact_mode=FactMode.MERGE).run()
    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS
    assert all(
        version in warehouse.store.all_current() for version in committed_versions
    )


def test_task_retries_do_not_duplicate_rows(spark, warehouse):
    StarLoad(
        warehouse,
        DataFrameSource(
            with_first_attempt_failures(
                create_sales_df(spark, *EARLY_SALES, *LATE_SALES)
            )
        ),
    ).run()
    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS


@pytest.mark.parametrize(
    ("mode", "keys"), [(RunMode.INCREMENTAL, [1, 2]), (RunMode.INITIAL, [3, 4])]
)
def test_star_stays_consistent_when_initial_run_fails_after_dimensions(
    warehouse, load_of, monkeypatch, mode, keys
):
    load = load_of(*EARLY_SALES, *LATE_SALES)
    load.run()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="planned failure"
    ):
        patch.setattr(
            "forecourt.plans.star.stored_form",
            lambda keyed_df: with_failing_tasks(stored_form(keyed_df)),
        )
        replace(load, mode=RunMode.INITIAL, force=True).run()
    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS

    replace(load, mode=mode, only_new=mode is RunMode.INCREMENTAL).run()
    assert values(warehouse.star().ids(BRANCH), BRANCH.key) == keys
    assert wide_sales_row_counts(warehouse) == EXPECTED_STAR_ROWS


@pytest.mark.parametrize(
    "options",
    [
        {"fact_mode": FactMode.ADD},
        {"mode": RunMode.INITIAL, "fact_mode": FactMode.MERGE},
        {"mode": RunMode.INITIAL, "only_new": True},
    ],
)
def test_rejects_options_that_would_corrupt_fact_table(load_of, options):
    with pytest.raises(ValueError):
        load_of(**options)
