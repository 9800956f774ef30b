"""Silver layer: all bronze rows, enriched with model category and revenue per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.sales import with_derived_columns
from forecourt.schemas import ENRICHMENT_SCHEMA, SALES_COLUMNS, SILVER_SCHEMA
from forecourt.sources.catalog import quote_identifier
from forecourt.sources.sales import LowerBound
from forecourt.sources.tables import LoadMarker, Table
from forecourt.sources.warehouse import Warehouse


def enrich_sales(sales: DataFrame) -> DataFrame:
    """Select the sales columns and add the derived silver columns. No rows are filtered or cleaned."""
    return with_derived_columns(
        sales.select(SALES_COLUMNS), *ENRICHMENT_SCHEMA.fieldNames()
    )


def rebuild_silver(warehouse: Warehouse, mark: LoadMarker | None = None) -> None:
    """Overwrite silver with the enriched rows of all bronze batches. Requires no shuffle."""
    warehouse.silver.overwrite(enrich_sales(warehouse.bronze.read()), mark)


def refresh_silver(
    warehouse: Warehouse, start: LowerBound, mark: LoadMarker | None = None
) -> None:
    """Sync silver with bronze from ``start`` onward. Directories with only earlier sales are not rewritten."""
    incoming = enrich_sales(warehouse.bronze.read_from(start))
    warehouse.silver.rewrite(
        lambda stored: stored.filter(start.not_reached()).unionByName(incoming),
        mark,
        start.reached(),
    )


def read_silver_by_path(warehouse: Warehouse) -> DataFrame:
    """Query the silver directory by path in SQL, as a consumer without catalog access would."""
    columns = ", ".join(SILVER_SCHEMA.fieldNames())
    return warehouse.spark.sql(
        f"SELECT {columns} FROM parquet.{quote_identifier(warehouse.silver.path)}"
    )


def cast_units_to_string(silver: DataFrame) -> DataFrame:
    """Cast ``units_sold`` to string for consumers that expect that type."""
    return silver.withColumn("units_sold", col("units_sold").cast("string"))


def preview_rows(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows. They are not sorted, so the scan can stop early."""
    return df.limit(num_rows)


def get_monthly_silver_table(warehouse: Warehouse) -> Table:
    """Return the silver table partitioned by raw sale year and month, for single-period queries."""
    return warehouse.table(
        "silver_monthly",
        "car_sales",
        SILVER_SCHEMA,
        ["sale_year", "sale_month"],
        appendable=True,
    )


def append_to_monthly_silver(
    warehouse: Warehouse, sales: DataFrame, load_no: int
) -> None:
    """Append one load as new files in its monthly partitions. Load numbers must increase; a replay is a no-op."""
    get_monthly_silver_table(warehouse).append(
        enrich_sales(sales), LoadMarker("load", load_no)
    )
