"""End-to-end pipeline runs, from the source to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from forecourt.functions.sales import row_count, sum_columns
from forecourt.plans.dimensions import RunMode
from forecourt.plans.fact import FactMode
from forecourt.plans.landing import land_files
from forecourt.plans.star import StarLoad, import_star, list_star_tables
from forecourt.queries.rehearsal import (
    create_csv_inbox,
    create_scratch_warehouse,
    reopen_warehouse,
    restore_warehouse,
)
from forecourt.reports.star import (
    compute_dealer_totals,
    compute_totals_by_date_id,
    wide_sales,
)
from forecourt.schemas import (
    BOOKING_DATE,
    DEALER,
    DIMENSIONS,
    MEASURES,
    WATERMARK_SCHEMA,
)
from forecourt.sources.control import StoredControlTable
from forecourt.sources.sales import DataFrameSource, LowerBound
from forecourt.sources.snapshot import Snapshot

REPLAY_WATERMARK = "DT30395"


def warehouse_setup(spark: SparkSession, folder: str) -> DataFrame:
    """Import the stored star schema into a new warehouse and list each layer's tables and row counts."""
    warehouse = create_scratch_warehouse(spark)
    import_star(warehouse, Snapshot(spark, folder).star())

    reopened_warehouse = reopen_warehouse(warehouse)
    reopened_warehouse.set_up()
    return list_star_tables(reopened_warehouse)


def star_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load and return the denormalized fact table."""
    warehouse = create_scratch_warehouse(spark)
    StarLoad(
        warehouse, DataFrameSource(Snapshot(spark, folder).sales()), RunMode.INITIAL
    ).run()
    return wide_sales(warehouse.star())


def star_incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load incrementally from the stored watermark, bronze and dimensions, and return the denormalized fact table."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, bronze=True, dimensions=DIMENSIONS)
    StarLoad(warehouse, DataFrameSource(snapshot.sales())).run()
    return wide_sales(warehouse.star())


def star_append_run(spark: SparkSession, folder: str) -> DataFrame:
    """Process only the new batch through silver and gold, and return the denormalized fact table.

    Snapshots have no silver layer, so the warehouse is first rebuilt from the committed bronze batches.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, bronze=True, dimensions=DIMENSIONS)
    warehouse.bronze.discard(LowerBound.above(warehouse.watermark()))
    load = StarLoad(warehouse, DataFrameSource(snapshot.sales()), only_new=True)
    load.build_from_bronze()

    load.run()
    return wide_sales(warehouse.star())


def star_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return merged fact totals per date id after restarting an interrupted run.

    The run is interrupted twice: after advancing the watermark and after building two dimensions.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(
        snapshot, bronze=True, dimensions=DIMENSIONS, fact=True
    )

    def create_load() -> StarLoad:
        return StarLoad(
            reopen_warehouse(warehouse),
            DataFrameSource(snapshot.sales()),
            fact_mode=FactMode.MERGE,
        )

    create_load().load_bronze()

    second_attempt = create_load()
    second_attempt.load_bronze()
    second_attempt.build_silver()
    second_attempt.build_dimensions(DIMENSIONS[:2])

    create_load().run()
    return compute_totals_by_date_id(warehouse.star())


def star_control_table_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new star schema from the control table's watermark, then replay from an earlier one.

    Return the fact totals per date id after each run.
    """
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    control = StoredControlTable(
        create_scratch_warehouse(spark).table(
            "source", snapshot.CONTROL_TABLE, WATERMARK_SCHEMA
        )
    )
    control.table.adopt(snapshot.path(snapshot.CONTROL_TABLE))

    def run_and_summarize(run_no: int) -> DataFrame:
        StarLoad(warehouse, DataFrameSource(snapshot.sales()), control=control).run()
        grouped_by_date = (
            warehouse.star().fact_with_ids(BOOKING_DATE, DEALER).groupBy("date_id")
        )
        totals = grouped_by_date.agg(
            row_count(),
            count_distinct("dealer_id").alias("dealer_count"),
            *sum_columns(*MEASURES),
        )
        last_load = lit(control.last_load()).cast("string")
        return totals.select(
            lit(run_no).alias("run_no"), "*", last_load.alias("last_load")
        )

    first_run_totals = run_and_summarize(1)
    control.set_last_load(REPLAY_WATERMARK)
    return first_run_totals.unionByName(run_and_summarize(2))


def csv_to_star_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load a new star schema from the CSV files only and return sales totals per dealer."""
    warehouse = create_scratch_warehouse(spark)
    source = warehouse.source_table()
    land_files(warehouse, create_csv_inbox(Snapshot(spark, folder).csv_lines()), source)
    StarLoad(warehouse, DataFrameSource(source.read())).run()
    return compute_dealer_totals(warehouse.star())
