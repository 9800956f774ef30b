"""Queries that build, merge and audit the fact table, using bronze sales and keys from the stored dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.star import measure_join_fanout, find_orphan_keys
from forecourt.plans.fact import (
    CONFLICTS_SCHEMA,
    FactMode,
    MergeConflict,
    load_fact,
    compute_merge_changes,
    with_dimension_keys,
)
from forecourt.queries.rehearsal import create_scratch_warehouse, restore_warehouse
from forecourt.schemas import DIMENSIONS
from forecourt.sources.snapshot import Snapshot
from forecourt.sources.tables import empty_dataframe


def fact_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Fully rebuild the fact table, with one row per sale."""
    return _run_fact_load(Snapshot(spark, folder), FactMode.OVERWRITE)


def fact_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge sales into the stored fact table on the four dimension keys and return the result."""
    return _run_fact_load(Snapshot(spark, folder), FactMode.MERGE)


def fact_merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key combinations that fail a strict merge, or an empty DataFrame if it succeeds."""
    try:
        _run_fact_load(Snapshot(spark, folder), FactMode.STRICT_MERGE)
    except MergeConflict as exc:
        return exc.conflicts
    return empty_dataframe(spark, CONFLICTS_SCHEMA)


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change feed for the next fact merge: inserts and updates, excluding no-op updates."""
    snapshot = Snapshot(spark, folder)
    star = snapshot.star()
    changes = compute_merge_changes(
        with_dimension_keys(snapshot.bronze(), star.dimensions), star.fact
    )
    return create_scratch_warehouse(spark).save("gold", "fact_sales_changes", changes)


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that are null or missing from their dimension, with the affected revenue."""
    return find_orphan_keys(Snapshot(spark, folder).star())


def fact_lookup_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much join fan-out from duplicate dimension IDs would inflate each dealer's rows and revenue."""
    snapshot = Snapshot(spark, folder)
    return measure_join_fanout(snapshot.bronze(), snapshot.dimensions())


def _run_fact_load(snapshot: Snapshot, mode: FactMode) -> DataFrame:
    warehouse = restore_warehouse(snapshot, dimensions=DIMENSIONS, fact=True)
    load_fact(warehouse, snapshot.bronze(), mode)
    return warehouse.star().fact
