"""A warehouse snapshot exported between loads as a single folder of named Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from forecourt.functions.sales import with_derived_columns
from forecourt.schemas import (
    BRONZE_SCHEMA,
    CSV_LINES_SCHEMA,
    DIMENSIONS,
    FACT_SCHEMA,
    SALES_SCHEMA,
    WATERMARK_SCHEMA,
    Dimension,
)
from forecourt.sources.star import StarSchema


@dataclass(frozen=True)
class Snapshot:
    """Read-only access to the exported tables, with their declared schemas."""

    spark: SparkSession
    folder: str

    SALES_TABLE = "car_source"
    BRONZE_TABLE = "bronze_rows"
    FACT_TABLE = "prior_fact"
    CONTROL_TABLE = "load_watermark"

    @staticmethod
    def dimension_table(dimension: Dimension) -> str:
        """Return the exported table name for a dimension."""
        return f"prior_{dimension.table}"

    def path(self, table: str) -> str:
        """Return the path to a table's file or folder."""
        return f"{self.folder}/{table}.parquet"

    def sales(self) -> DataFrame:
        """Read the operational sales table."""
        return self._read(self.SALES_TABLE, SALES_SCHEMA)

    def partner_sales(self) -> DataFrame:
        """Read the partner network's sales, which use separate dealer and branch ids and are never ingested."""
        return self._read("partner_sales", SALES_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the CSV deliveries awaiting ingestion, one row per line."""
        return self._read("csv_lines", CSV_LINES_SCHEMA)

    def watermark_table(self) -> DataFrame:
        """Read the control table, whose maximum ``last_load`` is the watermark."""
        return self._read(self.CONTROL_TABLE, WATERMARK_SCHEMA)

    def watermark(self) -> str | None:
        """Return the maximum date id of the last completed load, or None before the first load."""
        latest_row = self.watermark_table().orderBy(desc("last_load")).first()
        return latest_row.last_load if latest_row else None

    def bronze(self) -> DataFrame:
        """Read all bronze batches, including those from incomplete loads."""
        return self._read(self.BRONZE_TABLE, BRONZE_SCHEMA)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table and compute its derived attributes, which exports omit."""
        return with_derived_columns(
            self._read(self.dimension_table(dimension), dimension.schema),
            *dimension.derived,
        )

    def dimensions(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the given dimension tables, or all four by default."""
        return {
            dimension: self.dimension(dimension)
            for dimension in dimensions or DIMENSIONS
        }

    def star(self, *dimensions: Dimension) -> StarSchema:
        """Read the fact table and the given dimensions (all four by default) as a star schema."""
        return StarSchema(
            with_derived_columns(
                self._read(self.FACT_TABLE, FACT_SCHEMA), "revenue_per_unit"
            ),
            self.dimensions(*dimensions),
        )

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
