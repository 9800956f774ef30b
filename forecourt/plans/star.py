"""End-to-end pipeline: source to bronze to silver to the four dimensions and the fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.functions.sales import row_count
from forecourt.operators.merge import union_by_name
from forecourt.plans.bronze import load_increment
from forecourt.plans.dimensions import RunMode, stage_dimension, upsert_dimension
from forecourt.plans.fact import (
    FactMode,
    load_fact,
    overwrite_fact_from,
    stored_form,
    with_dimension_keys,
)
from forecourt.plans.silver import enrich_sales, rebuild_silver, refresh_silver
from forecourt.runtime.session import run_concurrently
from forecourt.schemas import DIMENSIONS, Dimension
from forecourt.sources.control import ControlTable
from forecourt.sources.sales import SalesSource, LowerBound
from forecourt.sources.star import StarSchema
from forecourt.sources.tables import LoadMarker, Table, empty_dataframe
from forecourt.sources.warehouse import Warehouse

FACT_MODES = (FactMode.OVERWRITE, FactMode.MERGE, FactMode.STRICT_MERGE)
"""Idempotent fact write modes, which can safely reprocess previously loaded sales."""

_FEED_NAME = "bronze"
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StarLoad:
    """A single pipeline run. Call :meth:`run`, or have a scheduler call the stages in the same order.

    Every table records the bronze revision it was built from, and each stage skips tables that are up to
    date. After an interruption, the next run completes only the remaining work, even if the watermark has
    already advanced. A run with no new data is a no-op.
    """

    warehouse: Warehouse
    source: SalesSource
    mode: RunMode = RunMode.INCREMENTAL
    fact_mode: FactMode = FactMode.OVERWRITE
    lookback: int = 0
    """Number of previously loaded date ids to reload; see :func:`~forecourt.plans.bronze.load_increment`."""
    only_new: bool = False
    """Process only newly loaded or reloaded date ids, so cost scales with the load rather than the full history.

    The result matches a full run, except that a member whose reloaded sales have all been deleted
    keeps the name from those sales. Compacting bronze still triggers a full rebuild.
    """
    force: bool = False
    """Fully rebuild silver and gold even if they are up to date, for example to apply a different mode."""
    control: ControlTable | None = None
    """Control table that supplies the lower bound instead of the warehouse. The run keeps it up to date."""

    def __post_init__(self) -> None:
        if self.fact_mode not in FACT_MODES:
            raise ValueError(
                "A load may pass all of silver to the fact; adding it would count old sales again."
            )
        if self.mode is RunMode.INITIAL and (
            self.only_new or self.fact_mode is not FactMode.OVERWRITE
        ):
            raise ValueError(
                "An initial run assigns new keys, so the whole fact has to be overwritten."
            )

    def run(self) -> None:
        """Create the schemas if needed and run every stage."""
        self.warehouse.set_up()
        self.load_bronze()
        self.build_from_bronze()

    def build_from_bronze(self) -> None:
        """Refresh silver and gold without reading the source, for example after a backfill."""
        self.build_silver()
        self.build_dimensions()
        self.build_fact()

    def load_bronze(self) -> None:
        """Copy the source's new rows to bronze, then advance the watermark."""
        load_increment(self.warehouse, self.source, self.lookback, self.control)
        if self.force:
            self.warehouse.bronze.mark_as_changed()

    def build_silver(self) -> None:
        """Enrich bronze rows and write them to silver."""
        if not self._is_due(self.warehouse.silver):
            return
        start = self._outdated_from(self.warehouse.silver)
        if start is None:
            rebuild_silver(self.warehouse, self._mark())
        else:
            refresh_silver(self.warehouse, start, self._mark())

    def build_dimensions(self, dimensions: Sequence[Dimension] = DIMENSIONS) -> None:
        """Upsert the dimensions concurrently. Each reads only the one to three sales columns it needs.

        An initial run defers to :meth:`build_fact`, since new keys must not be visible before the fact table uses them.
        """
        self._require(self.warehouse.silver)
        if self.mode is RunMode.INCREMENTAL:
            run_concurrently(
                self.warehouse.spark,
                *[partial(self._build_dimension, dim) for dim in dimensions],
            )

    def build_fact(self) -> None:
        """Look up surrogate keys and write the fact table. All four dimensions must be up to date."""
        if self.mode is RunMode.INITIAL and self._is_due(self.warehouse.fact):
            self._build_new_star()
        self._require(self.warehouse.silver, *map(self.warehouse.dimension, DIMENSIONS))
        if not self._is_due(self.warehouse.fact):
            return
        start = self._outdated_from(self.warehouse.fact)
        if start is not None and self.fact_mode is FactMode.OVERWRITE:
            overwrite_fact_from(
                self.warehouse, self._sales_from(start), start, self._mark()
            )
        else:
            load_fact(
                self.warehouse, self._sales_from(start), self.fact_mode, self._mark()
            )

    def _build_new_star(self) -> None:
        """Stage four new dimensions and then the fact table, and publish all five atomically."""
        warehouse, mark = self.warehouse, self._mark()
        self._require(warehouse.silver)
        sales = warehouse.silver.read()
        jobs = [
            partial(stage_dimension, warehouse, dim, sales, RunMode.INITIAL, mark)
            for dim in DIMENSIONS
        ]
        staged = run_concurrently(warehouse.spark, *jobs)
        dimensions = {
            dim: warehouse.dimension(dim).read(version)
            for dim, version in zip(DIMENSIONS, staged)
        }
        warehouse.store.publish(
            *staged,
            warehouse.fact.stage(
                stored_form(with_dimension_keys(sales, dimensions)), mark
            ),
        )

    def _build_dimension(self, dimension: Dimension) -> None:
        table = self.warehouse.dimension(dimension)
        if self._is_due(table):
            sales = self._sales_from(self._outdated_from(table))
            upsert_dimension(self.warehouse, dimension, sales, self.mode, self._mark())

    def _outdated_from(self, table: Table) -> LowerBound | None:
        """Return the date id lower bound for rebuilding ``table``, or None for a full rebuild."""
        start = (
            self.warehouse.bronze.changed_from(table.last_load(_FEED_NAME))
            if self.only_new
            else None
        )
        _log.info(
            "Building %s.%s from %s", table.layer, table.name, start or "all sales"
        )
        return start

    def _sales_from(self, start: LowerBound | None) -> DataFrame:
        """Return all of silver, or the enriched sales from ``start`` onward, read from bronze to skip older files.

        Sales from ``start`` onward are newer than all others, so they carry the latest names and share no
        fact keys with earlier sales.
        """
        return (
            self.warehouse.silver.read()
            if start is None
            else enrich_sales(self.warehouse.bronze.read_from(start))
        )

    def _require(self, *tables: Table) -> None:
        """Raise if any upstream table is stale, since the output would wrongly be marked as up to date."""
        if stale := [table.name for table in tables if not table.has(self._mark())]:
            raise RuntimeError(
                f"Run the earlier stages first; not up to date: {', '.join(stale)}."
            )

    def _mark(self) -> LoadMarker:
        return LoadMarker(_FEED_NAME, self.warehouse.bronze.revision())

    def _is_due(self, table: Table) -> bool:
        return not table.has(self._mark())


def import_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Import an externally built star schema into gold, preserving its keys and publishing all tables atomically."""
    table_data = [(warehouse.dimension(dim), df) for dim, df in star.dimensions.items()]
    table_data.append((warehouse.fact, stored_form(star.fact)))
    warehouse.set_up()
    staged = run_concurrently(
        warehouse.spark, *[partial(table.stage, df) for table, df in table_data]
    )
    # Reset the load markers, which describe the replaced tables rather than the imported data.
    warehouse.store.publish(*[replace(version, marks={}) for version in staged])


def list_star_tables(warehouse: Warehouse) -> DataFrame:
    """Look up each dimension and fact table by SQL name in every schema, and report its existence and row count."""
    spark = warehouse.spark

    def get_table_status(layer: str, table: Table) -> DataFrame:
        name = warehouse.sql_name(layer, table.name)
        exists = spark.catalog.tableExists(name)
        df = spark.table(name) if exists else empty_dataframe(spark, table.schema)
        return df.select(
            lit(layer).alias("layer"),
            lit(table.name).alias("table_name"),
            lit(exists).alias("table_exists"),
            row_count(),
        )

    tables = [*map(warehouse.dimension, DIMENSIONS), warehouse.fact]
    return union_by_name(
        get_table_status(layer, table)
        for layer in warehouse.store.sql_schemas
        for table in tables
    )
