"""Tests for surrogate key lookups and fact table load modes."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from forecourt.plans.fact import (
    DATE_KEYS_PER_BLOCK,
    FactMode,
    MergeConflict,
    load_fact,
    overwrite_fact_from,
)
from forecourt.schemas import BOOKING_DATE, BRANCH
from forecourt.sources.sales import LowerBound
from tests.support import (
    row_counts,
    get_file_mtimes,
    with_failing_tasks,
    create_df,
    make_sale,
    create_sales_df,
    values,
)

NEXT_BLOCK_DATE_KEY = 1 + DATE_KEYS_PER_BLOCK


@pytest.fixture
def load(spark, warehouse):
    """Return a fact loader for a star schema seeded with two dates, one branch with two keys, and no dealers or models."""
    warehouse.dimension(BRANCH).overwrite(
        create_df(spark, [(9, "BR1", "b"), (4, "BR1", "a")], BRANCH.schema)
    )
    warehouse.dimension(BOOKING_DATE).overwrite(
        create_df(
            spark, [(1, "DT001"), (NEXT_BLOCK_DATE_KEY, "DT099")], BOOKING_DATE.schema
        )
    )
    return lambda mode, *sales: load_fact(
        warehouse, create_sales_df(spark, *sales), mode
    )


def fact_row_counts(warehouse) -> Counter:
    return row_counts(
        warehouse.spark.table(warehouse.sql_name("gold", "fact_sales")),
        BRANCH.key,
        BOOKING_DATE.key,
        "revenue",
    )


def test_overwrite_writes_one_row_per_sale_with_min_key_or_null(
    warehouse, load, large_tables
):
    load(FactMode.OVERWRITE, make_sale(date_id="DT099"))
    load(
        FactMode.OVERWRITE,
        make_sale(),
        make_sale(),
        make_sale(branch_id="br1"),
        make_sale(branch_id=None, date_id=None),
    )
    assert fact_row_counts(warehouse) == {
        (4, 1, 1000): 2,
        (None, 1, 1000): 1,
        (None, None, 1000): 1,
    }


def test_merge_upserts_aggregated_sales_without_rewriting_other_date_blocks(
    warehouse, load
):
    load(
        FactMode.OVERWRITE,
        make_sale(),
        make_sale(),
        make_sale(date_id="DT099"),
        make_sale(date_id="DT099"),
    )
    mtimes_before = get_file_mtimes(warehouse.fact.read()).items()
    incoming_sales = [
        make_sale(date_id="DT099", revenue=revenue) for revenue in (1, 2, None)
    ]
    for _ in range(2):
        load(
            FactMode.MERGE,
            *incoming_sales,
            make_sale(date_id="DT099", branch_id=None, revenue=None),
        )
        assert fact_row_counts(warehouse) == {
            (4, 1, 1000): 2,
            (4, NEXT_BLOCK_DATE_KEY, 3): 1,
            (None, NEXT_BLOCK_DATE_KEY, None): 1,
        }
    assert len(get_file_mtimes(warehouse.fact.read()).items() & mtimes_before) == 1
    assert values(warehouse.fact.read(), "revenue_per_unit") == [
        None,
        1.0,
        1000.0,
        1000.0,
    ]


@pytest.mark.parametrize("years", [1, 10])
def test_single_day_merge_rewrites_one_block_regardless_of_history_length(
    spark, warehouse, years
):
    dates = [(date_key, f"DT{date_key:05d}") for date_key in range(1, 365 * years)]
    warehouse.dimension(BOOKING_DATE).overwrite(
        create_df(spark, dates, BOOKING_DATE.schema)
    )
    load_fact(
        warehouse,
        create_sales_df(spark, *[make_sale(date_id=date_id) for _, date_id in dates]),
        FactMode.OVERWRITE,
    )
    mtimes_before = get_file_mtimes(warehouse.fact.read())
    load_fact(
        warehouse,
        create_sales_df(spark, make_sale(date_id="DT00100", revenue=1)),
        FactMode.MERGE,
    )

    new_files = get_file_mtimes(warehouse.fact.read()).keys() - mtimes_before.keys()
    assert (
        sum(pq.read_metadata(path).num_rows for path in new_files)
        == DATE_KEYS_PER_BLOCK
    )


def test_strict_merge_rejects_duplicate_keys(warehouse, load):
    load(FactMode.STRICT_MERGE, make_sale(revenue=1))
    with pytest.raises(MergeConflict) as exc_info:
        load(
            FactMode.STRICT_MERGE,
            make_sale(revenue=2),
            make_sale(revenue=2),
            make_sale(revenue=None),
            make_sale(date_id="DT099"),
        )
    assert row_counts(exc_info.value.conflicts) == {(4, None, None, 1, 3, 2, 1): 1}
    assert fact_row_counts(warehouse) == {(4, 1, 1): 1}

    load(FactMode.STRICT_MERGE, make_sale(revenue=2), make_sale(date_id="DT099"))
    assert fact_row_counts(warehouse) == {
        (4, 1, 2): 1,
        (4, NEXT_BLOCK_DATE_KEY, 1000): 1,
    }


def test_add_mode_increments_existing_totals(warehouse, load):
    load(FactMode.ADD, make_sale(revenue=1), make_sale(revenue=2))
    load(FactMode.ADD, make_sale(revenue=4))
    assert fact_row_counts(warehouse) == {(4, 1, 7): 1}


def test_partial_overwrite_preserves_earlier_and_null_date_rows(spark, warehouse, load):
    load(
        FactMode.OVERWRITE,
        make_sale(),
        make_sale(date_id=None),
        make_sale(date_id="DT099"),
        make_sale(date_id="DT099", branch_id=None),
    )
    overwrite_fact_from(
        warehouse,
        create_sales_df(spark, *[make_sale(date_id="DT099", revenue=8)] * 2),
        LowerBound.above("DT001"),
    )
    assert fact_row_counts(warehouse) == {
        (4, 1, 1000): 1,
        (4, None, 1000): 1,
        (4, NEXT_BLOCK_DATE_KEY, 8): 2,
    }


def test_failed_merge_leaves_fact_unchanged(spark, warehouse, load):
    load(FactMode.MERGE, make_sale())
    with pytest.raises(Exception, match="planned failure"):
        load_fact(
            warehouse,
            with_failing_tasks(create_sales_df(spark, make_sale(revenue=2))),
            FactMode.MERGE,
        )
    assert fact_row_counts(warehouse) == {(4, 1, 1000): 1}
