"""Repair a legacy dimension with gaps in its surrogate keys and possibly duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.functions.sales import with_derived_columns
from forecourt.operators.joins import lookup
from forecourt.plans.dimensions import deduplicate_stored_members, assign_surrogate_keys
from forecourt.plans.fact import stored_form
from forecourt.schemas import Dimension
from forecourt.sources.warehouse import Warehouse


def rekey_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Deduplicate members by id, reassign surrogate keys from 1 in id order, and update the fact's foreign keys.

    Fact rows whose key does not resolve to an id get a null key. Returns the mapping from each ``old_key``
    to its member and ``new_key``, which is also stored for consumers that hold old keys. All three tables
    are staged and then published atomically, so readers never see a mix of old and new keys.
    """
    table = warehouse.dimension(dimension)
    key_column = dimension.key
    stored = table.read()
    members = assign_surrogate_keys(
        deduplicate_stored_members(stored, dimension).drop(key_column),
        dimension,
        after=0,
    ).rows
    staged_dimension = table.stage(with_derived_columns(members, *dimension.derived))

    old_keys = stored.select(col(key_column).alias("old_key"), dimension.id)
    key_map = lookup(
        old_keys,
        table.read(staged_dimension).withColumnRenamed(key_column, "new_key"),
        dimension.id,
    )
    key_map_table = warehouse.table(
        "repairs", f"{dimension.table}_key_map", key_map.schema.toNullable()
    )
    staged_key_map = key_map_table.stage(key_map)

    fact = lookup(
        warehouse.fact.read(),
        key_map_table.read(staged_key_map).select(
            col("old_key").alias(key_column), "new_key"
        ),
        key_column,
    )
    staged_fact = warehouse.fact.stage(
        stored_form(fact.withColumn(key_column, col("new_key")))
    )
    warehouse.store.publish(staged_dimension, staged_key_map, staged_fact)
    return key_map_table.read()
