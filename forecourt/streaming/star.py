"""Streaming jobs that maintain the gold dimension and fact tables from sales that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.joins import lookup
from forecourt.operators.sizing import small_tasks
from forecourt.plans.dimensions import get_latest_names, extract_members, stage_members
from forecourt.plans.fact import FactMode, load_fact
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import run_concurrently
from forecourt.schemas import DIMENSIONS, TEXT, Dimension, build_schema
from forecourt.sources.tables import LoadMarker
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import for_each_batch

_BATCHES_BETWEEN_COMPACTIONS = 32


def maintain_dimension(
    warehouse: Warehouse,
    sales: DataFrame,
    dimension: Dimension,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch into a dimension. A late-arriving sale never overwrites a newer name."""
    projected_df = sales.select(*dict.fromkeys([*dimension.base_columns, "date_id"]))
    return for_each_batch(
        warehouse,
        dimension.table,
        projected_df,
        partial(_upsert_batch, warehouse, dimension),
        every,
    )


def maintain_star(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert all dimensions from each micro-batch, then add its sales to the fact table's totals."""

    def merge_batch(batch: DataFrame, mark: LoadMarker) -> None:
        if warehouse.fact.has(mark):
            return
        # Materialise the batch: five jobs each read a few columns, and micro-batches do not support column pruning.
        with small_tasks(batch):
            batch = materialise(batch)
        with small_tasks(batch, *warehouse.dimensions().values()):
            run_concurrently(
                warehouse.spark,
                *[
                    partial(_upsert_batch, warehouse, dim, batch, mark)
                    for dim in DIMENSIONS
                ],
            )
        load_fact(warehouse, batch, FactMode.ADD, mark)

    return for_each_batch(
        warehouse,
        "star",
        sales.drop("sale_day", "sale_month", "sale_year"),
        merge_batch,
        every,
    )


def _upsert_batch(
    warehouse: Warehouse, dimension: Dimension, batch: DataFrame, mark: LoadMarker
) -> None:
    members_df = (
        _track_latest_names(warehouse, dimension, batch)
        if dimension.label
        else extract_members(batch, dimension)
    )
    warehouse.store.publish(stage_members(warehouse, dimension, members_df, mark=mark))


def _track_latest_names(
    warehouse: Warehouse, dimension: Dimension, batch: DataFrame
) -> DataFrame:
    """Return each dimension member in the batch with its latest name across the whole stream.

    The dimension does not record how recent a name is, so each batch appends its names and date ids to a
    state table that is compacted periodically. Taking the maximum is idempotent, so replaying a batch
    is safe.
    """
    schema = build_schema(
        **dict.fromkeys([dimension.id, "date_id", dimension.label], TEXT)
    )
    table = warehouse.table(
        "streamed", f"{dimension.name}_names", schema, appendable=True
    )
    if len(table.folders()) > _BATCHES_BETWEEN_COMPACTIONS:
        table.overwrite(get_latest_names(table.read(), dimension))
    new_folders = table.write(get_latest_names(batch, dimension))
    warehouse.store.publish(table.extended_by(new_folders))
    history_df = lookup(
        table.read(),
        table.read(table.made_of(new_folders)).select(dimension.id),
        dimension.id,
        how="left_semi",
    )
    return materialise(get_latest_names(history_df, dimension).drop("date_id"))
