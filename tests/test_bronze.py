"""Tests for watermark-based incremental loads: row selection and failure recovery."""

from __future__ import annotations

import pytest
from forecourt.sources.sales import DataFrameSource, LowerBound
from forecourt.sources.snapshot import Snapshot
from tests.support import (
    row_counts,
    read_parquet_row_counts,
    get_physical_plan,
    make_sale,
    create_sales_df,
    values,
)


@pytest.fixture
def source_with(spark):
    return lambda *date_ids: DataFrameSource(
        create_sales_df(spark, *[make_sale(date_id=date_id) for date_id in date_ids])
    )


def loaded(warehouse) -> list[str]:
    """Return the date IDs in bronze, after asserting that a plain Parquet read matches ``bronze.read()``."""
    bronze_df = warehouse.bronze.read()
    assert read_parquet_row_counts(
        bronze_df, warehouse.bronze.folder.path
    ) == row_counts(bronze_df)
    return values(bronze_df, "date_id")


def test_both_window_bounds_are_pushed_down_to_scan(spark, sample_tables):
    source = DataFrameSource(Snapshot(spark, str(sample_tables / "sf0.001")).sales())
    assert (
        "GreaterThan(date_id,DT1), LessThanOrEqual(date_id,DT2)"
        in get_physical_plan(source.rows(LowerBound.above("DT1"), "DT2"))
    )
