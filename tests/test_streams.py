"""Test streaming jobs with late-arriving data and failures between a batch write and its checkpoint commit."""

from __future__ import annotations

import os
import re
from collections import Counter
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.operators.merge import unseen_rows
from forecourt.schemas import BRONZE_SCHEMA, DEALER, DIMENSIONS
from forecourt.sources.tables import TableStore
from forecourt.streaming import ingest, star, totals
from forecourt.streaming.runner import read_parquet_stream
from tests.support import (
    HEADER,
    create_arrow_table,
    row_counts,
    make_csv_line,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    make_sale,
    values,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def stream(spark, inbox):
    return read_parquet_stream(spark, str(inbox), BRONZE_SCHEMA)


@pytest.fixture
def arrive(inbox):
    return lambda *sales: pq.write_table(
        create_arrow_table(sales, BRONZE_SCHEMA), inbox / f"{uuid4().hex}.parquet"
    )


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a stream after it publishes the given table, then reruns it to completion."""
    original_publish = TableStore.publish

    def run(start_query, table) -> None:
        def publish_then_fail(store, *versions):
            original_publish(store, *versions)
            if any(version.name == table.name for version in versions):
                raise RuntimeError("planned stop")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planned stop"
        ):
            patch.setattr(TableStore, "publish", publish_then_fail)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_ingests_and_quarantines_exactly_once_regardless_of_file_age(
    warehouse, inbox, run_with_a_stop
):
    source_table = warehouse.source_table()

    def start_query():
        return ingest.land_arriving_files(warehouse, str(inbox), source_table)

    (inbox / "first.csv").write_text("\n".join([HEADER, make_csv_line()]))
    start_query().awaitTermination()
    (inbox / "second.csv").write_text(
        "\n".join([HEADER, make_csv_line(), "made-up bad line"])
    )
    os.utime(inbox / "second.csv", (1_000_000_000, 1_000_000_000))
    run_with_a_stop(start_query, source_table)

    assert values(source_table.read(), "file_name") == ["first.csv", "second.csv"]
    assert row_counts(warehouse.quarantine.read(), "file_name", "line_no") == {
        ("second.csv", 3): 1
    }


def test_silver_stream_resumes_from_checkpoint(spark, warehouse, stream, arrive):
    for revenue in (1, 2):
        arrive(make_sale(revenue=revenue), make_sale(revenue=revenue))
        ingest.enrich_arriving_batches(warehouse, stream).awaitTermination()
    silver_df = spark.read.parquet(ingest.get_streamed_silver_folder(warehouse))
    assert row_counts(silver_df, "model_category", "revenue_per_unit") == {
        ("Van", 1.0): 2,
        ("Van", 2.0): 2,
    }


def test_deduplication_prunes_partitions_to_batch_dates(
    warehouse, stream, arrive, monkeypatch
):
    scans = []

    def unseen_rows_spy(incoming_df, existing_df):
        scans.append((get_physical_plan(existing_df), existing_df.count()))
        return unseen_rows(incoming_df, existing_df)

    monkeypatch.setattr(ingest, "unseen_rows", unseen_rows_spy)
    for date_numbers in (range(1000), [0, *range(750, 1000)]):
        arrive(*[make_sale(date_id=f"DT{i:04d}") for i in date_numbers])
        ingest.pass_on_distinct_sales(warehouse, stream).awaitTermination()
    plan, row_count = scans[-1]
    assert re.search(r"PartitionFilters: \[.*date_block", plan) and row_count == 251


def test_deduplicates_sales_across_restarts(warehouse, stream, arrive, run_with_a_stop):
    table = ingest.distinct_sales(warehouse)
    arrive(
        make_sale(), make_sale(), make_sale(date_id=None), make_sale(date_id="DT003")
    )
    ingest.pass_on_distinct_sales(warehouse, stream).awaitTermination()
    arrive(
        make_sale() | {"batch_name": "run_2"},
        make_sale(date_id=None),
        make_sale(date_id="DT002"),
    )
    run_with_a_stop(lambda: ingest.pass_on_distinct_sales(warehouse, stream), table)
    assert values(table.read(), "date_id") == [None, "DT001", "DT002", "DT003"]


def test_late_sale_does_not_overwrite_newer_dealer_name(
    spark, warehouse, stream, arrive, run_with_a_stop
):
    table = warehouse.dimension(DEALER)
    table.overwrite(create_df(spark, [(7, "DL1", "Stored")], DEALER.schema))
    arrive(
        make_sale(date_id="DT005", dealer_name="Current"),
        make_sale(dealer_id="DL9", dealer_name="Early"),
    )
    star.maintain_dimension(warehouse, stream, DEALER).awaitTermination()
    arrive(
        make_sale(date_id="DT001", dealer_name="Outdated"),
        make_sale(dealer_id="DL2", dealer_name="Late"),
    )
    run_with_a_stop(lambda: star.maintain_dimension(warehouse, stream, DEALER), table)
    assert row_counts(table.read()) == Counter(
        [(7, "DL1", "Current"), (8, "DL9", "Early"), (9, "DL2", "Late")]
    )


def test_replayed_batch_is_not_double_counted_in_fact_table(
    warehouse, stream, arrive, run_with_a_stop
):
    arrive(make_sale(revenue=1), make_sale(branch_id=None, revenue=10))
    star.maintain_star(warehouse, stream).awaitTermination()
    arrive(
        make_sale(revenue=2),
        make_sale(branch_id=None, revenue=20),
        make_sale(branch_id="BR0", revenue=None),
    )
    run_with_a_stop(lambda: star.maintain_star(warehouse, stream), warehouse.fact)

    fact_df = warehouse.star().fact_with_ids(*DIMENSIONS)
    assert row_counts(fact_df, "branch_id", "revenue", "units_sold") == Counter(
        [("BR1", 3, 2), (None, 30, 2), ("BR0", None, 1)]
    )


def test_late_sale_updates_weekly_totals(warehouse, stream, arrive, run_with_a_stop):
    table = totals.category_weeks(warehouse)
    arrive(
        make_sale(sale_day=12),
        make_sale(sale_year=2024, model_id=None),
        make_sale(sale_day=31),
    )
    totals.maintain_category_weeks(warehouse, stream).awaitTermination()
    arrive(make_sale(sale_day=18))
    run_with_a_stop(lambda: totals.maintain_category_weeks(warehouse, stream), table)
    expected = [
        (date(2023, 6, 12), "Van", 2, 2000, 2),
        (date(2024, 6, 10), None, 1, 1000, 1),
    ]
    assert row_counts(table.read()) == Counter(expected)


def test_late_sale_merges_sessions_across_quarters_without_rewriting_old_partitions(
    warehouse, stream, arrive, run_with_a_stop
):
    table = totals.selling_spells(warehouse)
    arrive(
        make_sale(sale_year=2021),
        *[
            make_sale(sale_month=month, sale_day=day)
            for month, day in [(3, 2), (5, 1), (6, 1)]
        ],
    )
    totals.maintain_selling_spells(warehouse, stream).awaitTermination()
    assert table.read().count() == 4
    mtimes_before = get_file_mtimes(table.read())

    arrive(make_sale(sale_month=4, sale_day=1))
    run_with_a_stop(lambda: totals.maintain_selling_spells(warehouse, stream), table)
    arrive(make_sale(sale_month=13))
    totals.maintain_selling_spells(warehouse, stream).awaitTermination()

    assert row_counts(table.read(), "first_date", "last_date", "row_count") == {
        (date(2021, 6, 15), date(2021, 6, 15), 1): 1,
        (date(2023, 3, 2), date(2023, 5, 1), 3): 1,
        (date(2023, 6, 1), date(2023, 6, 1), 1): 1,
    }
    assert len(get_file_mtimes(table.read()).items() & mtimes_before.items()) == 1
    nearby_filter = totals.near_spells(table.read().filter("year(first_date) = 2023"))
    assert re.search(
        r"PartitionFilters: \[.*last_quarter#\d+ >= ",
        get_physical_plan(table.read().filter(nearby_filter)),
    )
