"""Streaming ingestion from CSV files to the source table, and from bronze to silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.sales import with_derived_columns
from forecourt.functions.text import embedded_number
from forecourt.operators.merge import covering, unseen_rows
from forecourt.plans.landing import land_lines
from forecourt.schemas import (
    ENRICHMENT_SCHEMA,
    LONG,
    SALES_SCHEMA,
    SALES_COLUMNS,
    build_schema,
)
from forecourt.sources.csv_files import add_line_numbers, scan_text
from forecourt.sources.tables import LoadMarker, Table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import (
    append_to_folder,
    create_stream_reader,
    for_each_batch,
)

# Date ids count days, so a partition holds 2 ** 6 of them: about two months.
_DATE_BLOCK_BITS = 6


def land_arriving_files(
    warehouse: Warehouse,
    inbox: str,
    target: Table,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each new CSV file under ``inbox`` exactly once. Files must be fully written before being moved in."""

    def ingest_batch(batch_df: DataFrame, mark: LoadMarker) -> None:
        if not target.has(mark):
            land_lines(warehouse, add_line_numbers(batch_df, inbox), target, mark=mark)

    stream_df = scan_text(create_stream_reader(warehouse.spark, files_per_batch), inbox)
    return for_each_batch(
        warehouse, f"landing_{target.name}", stream_df, ingest_batch, every
    )


def get_streamed_silver_folder(warehouse: Warehouse) -> str:
    """Return the output path of :func:`enrich_arriving_batches`."""
    return f"{warehouse.root}/streamed/silver"


def enrich_arriving_batches(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich new bronze rows and append them to silver with their batch name, instead of rebuilding silver.

    The warehouse's bronze folder exposes only committed batches, so interrupted loads cause no duplicates. However,
    a replay, lookback or compaction writes old rows to new files; after those, rebuild silver or deduplicate
    with :func:`pass_on_distinct_sales`.
    """
    enriched_df = with_derived_columns(bronze, *ENRICHMENT_SCHEMA.fieldNames())
    return append_to_folder(
        warehouse, "silver", enriched_df, get_streamed_silver_folder(warehouse), every
    )


def distinct_sales(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`pass_on_distinct_sales`, partitioned by ranges of the numeric date id."""
    schema = build_schema(SALES_SCHEMA, date_block=LONG)
    return warehouse.table(
        "streamed", "distinct_sales", schema, ["date_block"], appendable=True
    )


def pass_on_distinct_sales(
    warehouse: Warehouse, bronze: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate sales by appending only the first occurrence of each, however late its duplicates arrive.

    The target table serves as the deduplication state, and each batch reads only the partitions for its date
    ids. A streaming ``dropDuplicates`` would keep a second copy of all sales in its state store indefinitely,
    and would shuffle all duplicates of a sale to the same task.
    """
    table = distinct_sales(warehouse)

    def append_new_sales(batch_df: DataFrame, mark: LoadMarker) -> None:
        existing_df = (
            table.read().filter(covering(batch_df, ["date_block", "date_id"]))
            if table.exists()
            else table.read()
        )
        table.append(unseen_rows(batch_df, existing_df), mark)

    date_block = shiftright(embedded_number(col("date_id")), _DATE_BLOCK_BITS).alias(
        "date_block"
    )
    return for_each_batch(
        warehouse,
        table.name,
        bronze.select(*SALES_COLUMNS, date_block),
        append_new_sales,
        every,
    )
