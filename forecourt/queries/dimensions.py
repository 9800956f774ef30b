"""Queries that create, upsert, audit and repair the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.audits.star import (
    audit_dimension_keys,
    get_candidate_members,
    preview_dimension_changes,
    with_prior_keys,
)
from forecourt.functions.sales import row_count
from forecourt.operators.joins import lookup, materialize_for_size_estimate
from forecourt.plans.calendar import build_calendar
from forecourt.plans.dimensions import RunMode, upsert_dimension
from forecourt.plans.history import get_history_table, merge_history
from forecourt.plans.rekey import rekey_dimension
from forecourt.queries.rehearsal import create_scratch_warehouse, restore_warehouse
from forecourt.schemas import BOOKING_DATE, BRANCH, DEALER, MODEL, Dimension
from forecourt.sources.sales import LowerBound
from forecourt.sources.snapshot import Snapshot


def dim_branch_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial branch dimension: one row per ID, with its latest name."""
    return _run_initial_load(Snapshot(spark, folder), BRANCH)


def dim_dealer_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial dealer dimension: one row per ID, with its latest name."""
    return _run_initial_load(Snapshot(spark, folder), DEALER)


def dim_model_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial model dimension: one row per ID, with its category."""
    return _run_initial_load(Snapshot(spark, folder), MODEL)


def dim_date_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Build the initial date dimension: one row per date ID."""
    return _run_initial_load(Snapshot(spark, folder), BOOKING_DATE)


def dim_branch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the branch dimension, overwriting changed names (SCD Type 1) and inserting new members."""
    return _run_upsert(Snapshot(spark, folder), BRANCH)


def dim_dealer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the dealer dimension, overwriting changed names (SCD Type 1) and inserting new members."""
    return _run_upsert(Snapshot(spark, folder), DEALER)


def dim_model_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the model dimension, inserting new models."""
    return _run_upsert(Snapshot(spark, folder), MODEL)


def dim_date_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the date dimension, inserting new date IDs."""
    return _run_upsert(Snapshot(spark, folder), BOOKING_DATE)


def dim_branch_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 branch name history in two loads: sales up to the watermark, then the rest."""
    return _history(Snapshot(spark, folder), BRANCH)


def dim_dealer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 dealer name history in two loads: sales up to the watermark, then the rest."""
    return _history(Snapshot(spark, folder), DEALER)


def dim_branch_rekey(spark: SparkSession, folder: str) -> DataFrame:
    """Map each old branch key to its new dense key, with the new key's fact row count after rekeying."""
    warehouse = restore_warehouse(
        Snapshot(spark, folder), dimensions=[BRANCH], fact=True
    )
    key_map = rekey_dimension(warehouse, BRANCH)
    fact_counts = (
        warehouse.fact.read()
        .groupBy(col(BRANCH.key).alias("new_key"))
        .agg(row_count("fact_rows"))
    )
    return lookup(
        key_map, materialize_for_size_estimate(fact_counts), "new_key"
    ).fillna({"fact_rows": 0})


def dim_date_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar date, year, quarter, month and weekday of each date ID."""
    return build_calendar(
        create_scratch_warehouse(spark), Snapshot(spark, folder).sales()
    )


def dim_distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct (ID, attribute) pairs in silver for each dimension."""
    return get_candidate_members(Snapshot(spark, folder).bronze())


def dim_change_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next upsert, classifying branches and dealers as new, renamed, unchanged or absent."""
    snapshot = Snapshot(spark, folder)
    return preview_dimension_changes(
        snapshot.sales(), snapshot.dimensions(BRANCH, DEALER)
    )


def dim_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each stored dimension's next surrogate key, null and duplicate IDs, and unused members."""
    return audit_dimension_keys(Snapshot(spark, folder).star())


def _run_initial_load(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    warehouse = create_scratch_warehouse(snapshot.spark)
    upsert_dimension(warehouse, dimension, snapshot.sales(), RunMode.INITIAL)
    return warehouse.dimension(dimension).read()


def _run_upsert(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    warehouse = restore_warehouse(snapshot, dimensions=[dimension])
    upsert_dimension(warehouse, dimension, snapshot.sales(), RunMode.INCREMENTAL)
    return with_prior_keys(
        warehouse.dimension(dimension).read(), snapshot.dimension(dimension), dimension
    )


def _history(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    warehouse = create_scratch_warehouse(snapshot.spark)
    lower_bound = LowerBound.above(snapshot.watermark())
    for load_filter in (lower_bound.not_reached(), lower_bound.reached()):
        merge_history(warehouse, dimension, snapshot.sales().filter(load_filter))
    return get_history_table(warehouse, dimension).read()
