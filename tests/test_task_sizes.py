"""Test that jobs that sort or group nearly all sales split a large file across tasks, even on a single core."""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from forecourt.audits.loads import find_missed_rows
from forecourt.models.anomalies import score_dealer_weeks
from forecourt.operators.sizing import small_tasks
from forecourt.runtime.session import session_settings, get_shuffle_partitions
from forecourt.schemas import LONG, SALES_SCHEMA, build_schema
from forecourt.streaming.runner import read_parquet_stream
from forecourt.streaming.star import maintain_star
from tests.metrics import task_metrics
from tests.support import create_arrow_table, row_counts, make_sale

ROWS = 3_000


@pytest.fixture
def large_file(spark, tmp_path_factory) -> Iterator[str]:
    """Yield a directory with one 18 MB file, padded with random names, that Spark would read in a single task."""
    input_dir = tmp_path_factory.mktemp("sales")
    rng = Random(0)
    sales = [
        make_sale(revenue=i, branch_name=rng.randbytes(3_000).hex())
        for i in range(ROWS)
    ]
    pq.write_table(
        create_arrow_table(sales, SALES_SCHEMA),
        input_dir / "sales.parquet",
        row_group_size=100,
        compression="none",
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield str(input_dir)


def max_rows_per_task(tasks: list[dict]) -> int:
    """Return the maximum number of rows read from files by any sort, aggregation or join task."""
    return max(
        task["Input Metrics"]["Records Read"]
        for task in tasks
        if task["Peak Execution Memory"]
    )


def test_scales_shuffle_partitions_with_input_and_keeps_smaller_split_size(
    spark, large_file
):
    sales_df = spark.read.parquet(large_file)
    unknown_size_df = spark.createDataFrame([(1,)], "no long")
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.files.maxPartitionBytes": "1m",
        },
    ):
        with small_tasks(sales_df.crossJoin(sales_df), unknown_size_df):
            assert get_shuffle_partitions(spark) == 5
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == str(1 << 20)
        assert get_shuffle_partitions(spark) == 2


def test_restores_settings_when_overlapping_contexts_exit_out_of_order(spark):
    original_partitions = get_shuffle_partitions(spark)
    first_context, second_context = (
        session_settings(spark, {"spark.sql.shuffle.partitions": count})
        for count in ("101", "102")
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert get_shuffle_partitions(spark) == 102
    assert get_shuffle_partitions(spark) == original_partitions


def test_star_stream_splits_batch_across_tasks(spark, warehouse, large_file, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        maintain_star(
            warehouse, read_parquet_stream(spark, large_file, SALES_SCHEMA)
        ).awaitTermination()
    assert max_rows_per_task(tasks) < ROWS
    assert row_counts(warehouse.fact.read(), "revenue", "units_sold") == {
        (sum(range(ROWS)), ROWS): 1
    }


def test_finding_affected_folders_uses_constant_memory(spark, warehouse, tmp_path):
    def measure_peak_memory(row_count: int) -> int:
        df = spark.range(row_count, numPartitions=1)
        table = warehouse.table(
            "streamed", f"rows_{row_count}", build_schema(id=LONG), appendable=True
        )
        table.append(df)
        with task_metrics(spark, tmp_path) as tasks:
            table.rewrite(
                lambda existing_df: existing_df.filter("id = 0"), affected=col("id") > 0
            )
        assert row_counts(table.read()) == {(0,): 1}
        return max(task["Peak Execution Memory"] for task in tasks)

    assert measure_peak_memory(400_000) == measure_peak_memory(10)


def test_score_dealer_weeks_splits_input_across_tasks(spark, large_file, tmp_path):
    with task_metrics(spark, tmp_path) as tasks:
        assert row_counts(
            score_dealer_weeks(spark.read.parquet(large_file)), "dealer_id", "row_count"
        ) == {("DL1", ROWS): 1}
    assert max_rows_per_task(tasks) <= ROWS / 2


def test_find_missed_rows_splits_input_across_tasks(spark, large_file, tmp_path):
    sales_df = spark.read.parquet(large_file)
    with task_metrics(spark, tmp_path) as tasks:
        assert row_counts(
            find_missed_rows(sales_df, sales_df.filter("revenue != 7"), "DT001"),
            "revenue",
            "missing_count",
        ) == {(7, 1): 1}
    assert max_rows_per_task(tasks) <= ROWS / 2
