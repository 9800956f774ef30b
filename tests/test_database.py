"""Tests for the JDBC source and sink, using a database embedded in the test JVM."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from forecourt.queries.rehearsal import embedded_database
from forecourt.schemas import SALES_SCHEMA, WATERMARK_SCHEMA
from forecourt.sources.sales import LowerBound
from tests.support import (
    row_counts,
    create_df,
    get_physical_plan,
    make_sale,
    create_sales_df,
    values,
)

# Synthetic IDs that expose incorrect bound comparisons caused by SQL space padding, UTF-16 ordering or unescaped quotes.
DATE_IDS = [
    "",
    " ",
    "DT1",
    "DT1 ",
    "DT1\t",
    "DT1' OR '1'='1",
    "DT1%",
    "DT2",
    "DT\ue000",
    "DT😀",
]
SALES_ROWS = [
    make_sale(date_id=date_id, revenue=revenue, branch_name=name)
    for date_id in [None, *DATE_IDS]
    for revenue, name in [
        (None, None),
        (-(2**63), ""),
        (1000, "Größe  "),
        (1000, "Größe  "),
        (7, "x" * 40_000),
    ]
]


@pytest.fixture(scope="module")
def database(spark):
    with embedded_database(
        create_sales_df(spark, *SALES_ROWS),
        create_df(spark, [("DT1",), (None,)], WATERMARK_SCHEMA),
    ) as seeded_database:
        yield seeded_database


@pytest.mark.parametrize("readers", [1, 7])
def test_read_preserves_values_and_duplicates_at_any_parallelism(database, readers):
    df = replace(database, readers=readers).rows(LowerBound.above(None))
    assert df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in SALES_SCHEMA
    ]
    assert row_counts(df) == Counter(
        tuple(row.values()) for row in SALES_ROWS if row["date_id"] is not None
    )


@pytest.mark.parametrize("bound", DATE_IDS)
def test_bounds_compare_by_code_point(database, bound):
    ids_above = set(values(database.rows(LowerBound.above(bound)), "date_id"))
    ids_at_or_below = set(
        values(database.rows(LowerBound.above(None), bound), "date_id")
    )
    assert ids_above == {date_id for date_id in DATE_IDS if date_id > bound}
    assert ids_at_or_below == set(DATE_IDS) - ids_above
    assert database.greatest_date_id(LowerBound.above(bound)) == max(
        ids_above, default=None
    )


def test_window_filter_is_pushed_down_to_database(database):
    plan = get_physical_plan(database.rows(LowerBound.above("DT1"), "DT2"))
    (pushed_filters,) = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert "GreaterThan(DATE_ID,DT0)" in pushed_filters
    assert "Not(EqualTo(DATE_ID,DT1))" in pushed_filters
    assert "LessThanOrEqual(DATE_ID,DT2)" in pushed_filters
