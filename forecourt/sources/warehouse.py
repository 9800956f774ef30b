"""Table names, schemas and storage locations for a warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.runtime import files
from forecourt.schemas import (
    BOOKING_DATE,
    CSV_QUARANTINE_SCHEMA,
    DIMENSIONS,
    FACT_SCHEMA,
    LANDED_SCHEMA,
    SILVER_SCHEMA,
    STORED_FACT_SCHEMA,
    Dimension,
)
from forecourt.sources import catalog
from forecourt.sources.bronze import BronzeBatch, BronzeLayer
from forecourt.sources.layers import WRITE_ID
from forecourt.sources.manifest import Manifest
from forecourt.sources.star import StarSchema
from forecourt.sources.tables import Table, TableStore

SQL_LAYERS = ("silver", "gold")
SOURCE_TABLE = "car_sales"


class Warehouse:
    """A handle to the warehouse under ``root``, which need not exist yet.

    All state is persisted under ``root``, so a new session can resume where a previous one stopped.
    The catalog schemas are named ``silver`` and ``gold``, prefixed with ``schema_prefix``.
    """

    def __init__(self, spark: SparkSession, root: str, schema_prefix: str = ""):
        self.spark = spark
        self.schema_prefix = schema_prefix
        self._manifest = Manifest(spark, root)
        self.root = self._manifest.root
        self.store = TableStore(
            self._manifest, {layer: schema_prefix + layer for layer in SQL_LAYERS}
        )
        self.quarantine = self.table(
            "landing", "rejected_lines", CSV_QUARANTINE_SCHEMA, appendable=True
        )
        self.bronze = BronzeLayer(self._manifest)
        self.silver = Table(
            self.store,
            "silver",
            "car_sales",
            SILVER_SCHEMA,
            appendable=True,
            read_by_path=True,
        )
        self.fact = Table(
            self.store,
            "gold",
            "fact_sales",
            STORED_FACT_SCHEMA,
            ["date_block"],
            appendable=True,
            sort_by=[BOOKING_DATE.key],
        )

    def set_up(self) -> None:
        """Create missing schemas and sync the folders and catalog with the manifest. This is idempotent."""
        for layer, schema_name in self.store.sql_schemas.items():
            # Dropping a schema deletes its location, so keep it separate from the table folders.
            catalog.create_schema(
                self.spark, schema_name, f"{self.root}/_schemas/{layer}"
            )
        self.bronze.arrange()
        self.store.arrange(self.store.all_current())
        self.store.register(self.store.all_current())

    def sql_name(self, layer: str, table: str) -> str:
        """Return the qualified SQL name of a silver or gold table."""
        return f"{catalog.quote_identifier(self.store.sql_schemas[layer])}.{catalog.quote_identifier(table)}"

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        appendable: bool = False,
    ) -> Table:
        """Return a handle to a warehouse table, whether or not it exists yet."""
        return Table(self.store, layer, name, schema, partition_by, appendable)

    def source_table(self, name: str = SOURCE_TABLE) -> Table:
        """Return a table of landed sales, in which each row records its source file."""
        return self.table("source", name, LANDED_SCHEMA, appendable=True)

    def dimension(self, dimension: Dimension) -> Table:
        """Return the gold table for a dimension."""
        return self.table("gold", dimension.table, dimension.schema)

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Read the current rows of all four dimensions."""
        return {dimension: self.dimension(dimension).read() for dimension in DIMENSIONS}

    def star(self) -> StarSchema:
        """Return the current fact table and its dimensions as a star schema."""
        return StarSchema(
            self.fact.read().select(FACT_SCHEMA.fieldNames()), self.dimensions()
        )

    def save(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Create or overwrite a table with ``df`` and return a DataFrame that reads the saved table."""
        table = self.table(layer, name, df.schema.toNullable())
        table.overwrite(df)
        return table.read()

    def watermark(self) -> str | None:
        """Return the maximum date id of the last completed load, or None if no load has completed."""
        return self._manifest.read().get("watermark")

    def advance_watermark(self, date_id: str | None) -> None:
        """Store a new watermark. It never moves backwards and never becomes null."""
        current_watermark = self.watermark()
        if date_id is not None and (
            current_watermark is None or date_id > current_watermark
        ):
            self._manifest.update({"watermark": date_id})

    def finish_load(self, batch: BronzeBatch) -> None:
        """Publish a staged bronze batch and advance the watermark in one atomic commit."""
        self.bronze.publish(
            batch, {"watermark": max(batch.last, self.watermark() or "")}
        )

    def unused_folders(self) -> list[str]:
        """List the written folders that no table or batch references any more.

        Call this between runs, as in-progress writes are also unreferenced. Deletion is left to the
        owner, who knows how long readers may still need old versions.
        """
        referenced = {
            folder
            for version in self.store.all_current()
            for folder in self.store.locate(version)
        }
        referenced.update(
            self.bronze.folder.locate([batch.path for batch in self.bronze.batches()])
        )
        referenced_parents = {
            parent
            for folder in referenced
            for parent in files.strip_scheme(folder).parents
        }
        unused = []
        pending = files.glob_paths(self.spark, f"{self.root}/*/*/{WRITE_ID}=*")
        while pending:
            folder = pending.pop()
            if files.strip_scheme(folder) in referenced_parents:
                pending += files.glob_paths(self.spark, f"{folder}/*=*")
            elif folder not in referenced:
                unused.append(folder)
        return sorted(unused)
