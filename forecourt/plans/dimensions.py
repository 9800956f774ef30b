"""Type 1 slowly changing dimensions (SCD): surrogate keys are preserved and names are overwritten with the latest."""

from __future__ import annotations

from dataclasses import replace
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, isnotnull, min_by, struct

from forecourt.functions.sales import with_derived_columns
from forecourt.operators.grouping import aggregate_text
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import NumberedRows, number_rows
from forecourt.runtime.scratch import materialise, scratch_scope
from forecourt.schemas import Dimension
from forecourt.sources.tables import LoadMarker, TableVersion
from forecourt.sources.warehouse import Warehouse


class RunMode(Enum):
    """How a run handles an existing dimension table. The modes are equivalent if it is missing or empty."""

    INCREMENTAL = "incremental"
    """Preserve all existing rows and surrogate keys."""
    INITIAL = "initial"
    """Rebuild the dimension. New keys start above the previous maximum, so old keys are never reused."""


def get_latest_names(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each id's latest name by ``date_id``, breaking ties by the largest name. Nulls sort lowest in both.

    The result contains the id, ``date_id`` and name, so it can be combined with later sales and passed in again.
    """
    latest = F.max(struct("date_id", dimension.label)).alias("latest")
    return aggregate_text(
        sales.dropna(subset=dimension.id), [dimension.id], latest
    ).select(dimension.id, "latest.*")


def extract_members(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per non-null id, with its latest name if the dimension has a label column."""
    if dimension.label:
        return get_latest_names(sales, dimension).drop("date_id")
    return sales.select(dimension.id).dropna().distinct()


def deduplicate_stored_members(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate a stored dimension by id, keeping the smallest surrogate key and dropping null ids."""
    label_aggregates = (
        [min_by(dimension.label, dimension.key).alias(dimension.label)]
        if dimension.label
        else []
    )
    by_id = stored.filter(isnotnull(dimension.id)).groupBy(dimension.id)
    return by_id.agg(F.min(dimension.key).alias(dimension.key), *label_aggregates)


def get_max_used_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the maximum surrogate key across the dimension and fact tables, with a floor of 0.

    A legacy fact table may contain orphaned keys, and reusing one would attribute its sales to a new member.
    The filter lets Parquet statistics skip the fact table's row groups that contain no higher key.
    """
    max_key = 0
    for table in (warehouse.dimension(dimension), warehouse.fact):
        if table.exists():
            higher_keys_df = table.read().filter(col(dimension.key) > max_key)
            max_key = higher_keys_df.agg(F.max(dimension.key)).first()[0] or max_key
    return max_key


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, after: int
) -> NumberedRows:
    """Assign consecutive surrogate keys in id order, so they are deterministic across reruns and task retries."""
    return number_rows(members, [dimension.id], dimension.key, after)


def find_new_members(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the members whose id is not in the stored dimension."""
    return members.join(
        stored.select(dimension.id).distinct(), dimension.id, "left_anti"
    )


def with_current_names(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return all stored rows with their keys, updating names from ``members`` where the id matches."""
    existing_df = stored.select(dimension.key, *dimension.base_columns)
    if not dimension.label:
        return existing_df
    # The struct distinguishes a member whose latest name is null from one with no incoming sales.
    incoming_names = members.select(
        dimension.id, struct(dimension.label).alias("incoming")
    )
    current_name = coalesce("incoming", struct(dimension.label))[dimension.label]
    return (
        lookup(existing_df, incoming_names, dimension.id)
        .withColumn(dimension.label, current_name)
        .drop("incoming")
    )


def has_name_changes(
    stored: DataFrame, members: DataFrame, dimension: Dimension
) -> bool:
    """Return whether :func:`with_current_names` would change any stored row."""
    if not dimension.label:
        return False
    incoming_names = members.select(
        dimension.id, col(dimension.label).alias("incoming")
    )
    matched_df = lookup(stored, incoming_names, dimension.id, how="inner")
    return not matched_df.filter(~equal_null(dimension.label, "incoming")).isEmpty()


def stage_members(
    warehouse: Warehouse,
    dimension: Dimension,
    members: DataFrame,
    mode: RunMode = RunMode.INCREMENTAL,
    mark: LoadMarker | None = None,
) -> TableVersion:
    """Stage a gold dimension for publishing, by building it from ``members`` or merging them into the stored table.

    The write is skipped if no member is new or renamed. The maximum surrogate key is stored with the table, so
    only the first merge into a legacy star schema has to scan for it.
    """
    table = warehouse.dimension(dimension)
    current = table.current()
    has_max_key = current is not None and current.greatest_key is not None
    previous_max_key = (
        current.greatest_key if has_max_key else get_max_used_key(warehouse, dimension)
    )

    if current is None or mode is RunMode.INITIAL:
        dimension_df, max_key = assign_surrogate_keys(
            members, dimension, previous_max_key
        )
        is_unchanged = False
    else:
        stored = table.read()
        new_members, max_key = assign_surrogate_keys(
            find_new_members(stored, members, dimension), dimension, previous_max_key
        )
        dimension_df = with_current_names(stored, members, dimension).unionByName(
            new_members
        )
        is_unchanged = (
            has_max_key
            and max_key == previous_max_key
            and not has_name_changes(stored, members, dimension)
        )

    dimension_df = with_derived_columns(dimension_df, *dimension.derived)
    version = (
        table.made_of(current.folders, mark)
        if is_unchanged
        else table.stage(dimension_df, mark)
    )
    return replace(version, greatest_key=max_key)


def stage_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    sales: DataFrame,
    mode: RunMode,
    mark: LoadMarker | None,
) -> TableVersion:
    """Extract members from ``sales`` in a single scan and stage them with :func:`stage_members`."""
    with scratch_scope(warehouse.spark):
        members = extract_members(sales, dimension)
        if dimension.label and warehouse.dimension(dimension).exists():
            members = materialise(members)
        return stage_members(warehouse, dimension, members, mode, mark)


def upsert_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    sales: DataFrame,
    mode: RunMode = RunMode.INCREMENTAL,
    mark: LoadMarker | None = None,
) -> None:
    """Upsert the members in ``sales`` into a gold dimension and publish it."""
    warehouse.store.publish(stage_dimension(warehouse, dimension, sales, mode, mark))
