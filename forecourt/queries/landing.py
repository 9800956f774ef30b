"""Queries that validate and ingest a snapshot's CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from forecourt.audits.deliveries import detect_header_drift, find_duplicate_files
from forecourt.functions.sales import row_count, sum_columns
from forecourt.plans.landing import land_files, land_lines, land_new_files
from forecourt.queries.rehearsal import create_csv_inbox, create_scratch_warehouse
from forecourt.schemas import SALES_COLUMNS
from forecourt.sources.csv_files import from_line_table
from forecourt.sources.snapshot import Snapshot


def land_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid lines of all CSV files to the source table and return the table."""
    snapshot = Snapshot(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    source = warehouse.source_table(snapshot.SALES_TABLE)
    source.adopt(snapshot.path(snapshot.SALES_TABLE))
    land_files(warehouse, create_csv_inbox(snapshot.csv_lines()), source)
    return source.read().select(SALES_COLUMNS)


def land_csv_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load an empty source table, rejecting any file with an invalid line, and return per-file status and totals."""
    warehouse = create_scratch_warehouse(spark)
    source = warehouse.source_table()
    file_results = land_files(
        warehouse,
        create_csv_inbox(Snapshot(spark, folder).csv_lines()),
        source,
        all_or_nothing=True,
    )
    loaded_totals = (
        source.read()
        .groupBy("file_name")
        .agg(row_count("rows_landed"), *sum_columns("revenue"))
    )
    status = when(col("is_clean"), "loaded").otherwise("failed")
    return (
        file_results.withColumn("status", status)
        .drop("is_clean")
        .join(loaded_totals, "file_name", "left")
        .fillna(0)
    )


def land_csv_skip_redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV files into an empty source table, skipping duplicate files, and return the table."""
    warehouse = create_scratch_warehouse(spark)
    source = warehouse.source_table()
    land_new_files(
        warehouse, create_csv_inbox(Snapshot(spark, folder).csv_lines()), source
    )
    return source.read()


def land_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return every quarantined line with its file name, line number and rejection reason."""
    warehouse = create_scratch_warehouse(spark)
    land_lines(
        warehouse,
        from_line_table(Snapshot(spark, folder).csv_lines()),
        warehouse.source_table(),
    )
    return warehouse.quarantine.read()


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, extra and reordered columns in each CSV file."""
    return detect_header_drift(Snapshot(spark, folder).csv_lines())


def csv_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate files redelivered under another name, which would double-count their sales."""
    return find_duplicate_files(Snapshot(spark, folder).csv_lines())
