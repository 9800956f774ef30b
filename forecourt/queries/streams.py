"""Queries that run the streaming jobs to completion over a snapshot, in several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.star import with_prior_keys
from forecourt.queries.rehearsal import (
    read_bronze_stream,
    create_csv_inbox,
    create_scratch_warehouse,
    files_per_batch,
    restore_warehouse,
    read_sales_stream,
)
from forecourt.runtime import files
from forecourt.schemas import (
    BRONZE_SCHEMA,
    DEALER,
    DIMENSIONS,
    ENRICHMENT_SCHEMA,
    ID_COLUMNS,
    MEASURES,
    SALES_COLUMNS,
    build_schema,
)
from forecourt.sources.snapshot import Snapshot
from forecourt.streaming import ingest, star, totals


def stream_land_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all CSV files into the source table and return its rows."""
    warehouse = create_scratch_warehouse(spark)
    inbox = create_csv_inbox(Snapshot(spark, folder).csv_lines())
    source = warehouse.source_table()
    file_count = len(files.glob_paths(spark, f"{inbox}/*/*"))
    ingest.land_arriving_files(
        warehouse, inbox, source, files_per_batch(file_count)
    ).awaitTermination()
    return source.read()


def stream_bronze_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the bronze batches into silver and return the enriched rows."""
    warehouse = create_scratch_warehouse(spark)
    ingest.enrich_arriving_batches(
        warehouse, read_bronze_stream(Snapshot(spark, folder))
    ).awaitTermination()
    return spark.read.schema(build_schema(BRONZE_SCHEMA, ENRICHMENT_SCHEMA)).parquet(
        ingest.get_streamed_silver_folder(warehouse)
    )


def stream_distinct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the bronze stream and return the distinct sales."""
    warehouse = create_scratch_warehouse(spark)
    ingest.pass_on_distinct_sales(
        warehouse, read_bronze_stream(Snapshot(spark, folder))
    ).awaitTermination()
    return ingest.distinct_sales(warehouse).read().select(SALES_COLUMNS)


def stream_dim_dealer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert dealers from the sales stream into the stored dimension and return it with its prior keys."""
    snapshot = Snapshot(spark, folder)
    warehouse = restore_warehouse(snapshot, dimensions=[DEALER])
    star.maintain_dimension(
        warehouse, read_sales_stream(snapshot), DEALER
    ).awaitTermination()
    return with_prior_keys(
        warehouse.dimension(DEALER).read(), snapshot.dimension(DEALER), DEALER
    )


def stream_star_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all sales into an empty star schema and return the fact table with natural keys."""
    warehouse = create_scratch_warehouse(spark)
    star.maintain_star(
        warehouse, read_sales_stream(Snapshot(spark, folder))
    ).awaitTermination()
    return (
        warehouse.star()
        .fact_with_ids(*DIMENSIONS)
        .select(*ID_COLUMNS, *MEASURES, "revenue_per_unit")
    )


def stream_weekly_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sales stream into weekly totals per model category."""
    warehouse = create_scratch_warehouse(spark)
    totals.maintain_category_weeks(
        warehouse, read_sales_stream(Snapshot(spark, folder))
    ).awaitTermination()
    return totals.category_weeks(warehouse).read()


def stream_branch_selling_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize the sales stream and return each branch's selling sessions."""
    warehouse = create_scratch_warehouse(spark)
    totals.maintain_selling_spells(
        warehouse, read_sales_stream(Snapshot(spark, folder))
    ).awaitTermination()
    return (
        totals.selling_spells(warehouse)
        .read()
        .select(totals.SELLING_SESSIONS_SCHEMA.fieldNames())
    )
