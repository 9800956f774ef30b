"""Name history as a type 2 slowly changing dimension (SCD2).

A late-arriving sale can split or shift any version, and the versions alone are not enough to work out how. Each
load therefore appends its names per member and date id to an auxiliary table and rebuilds the affected members' versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, isnull, lag, lead, row_number
from pyspark.sql.types import BooleanType

from forecourt.operators.grouping import aggregate_text
from forecourt.operators.joins import lookup
from forecourt.runtime.scratch import materialise, scratch_scope
from forecourt.schemas import INT, TEXT, Dimension, build_schema
from forecourt.sources.tables import Table
from forecourt.sources.warehouse import Warehouse


def get_history_table(warehouse: Warehouse, dimension: Dimension) -> Table:
    """Return the SCD2 table, with one row per name version. ``valid_to`` is exclusive, and null for the current version."""
    columns = {dimension.id: TEXT, "version_no": INT, dimension.label: TEXT}
    schema = build_schema(
        **columns, valid_from=TEXT, valid_to=TEXT, is_current=BooleanType()
    )
    return warehouse.table("gold", f"{dimension.table}_history", schema)


def get_names_by_date(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one name per member and date id, taking the maximum. The result can safely be re-aggregated."""
    non_null_names = sales.select(dimension.id, "date_id", dimension.label).dropna()
    return aggregate_text(
        non_null_names,
        [dimension.id, "date_id"],
        F.max(dimension.label).alias(dimension.label),
    )


def build_name_versions(names_by_date: DataFrame, dimension: Dimension) -> DataFrame:
    """Build SCD2 versions from :func:`get_names_by_date`. Each window partition has at most one row per booking date."""
    member_window = Window.partitionBy(dimension.id).orderBy("valid_from")
    return (
        names_by_date.withColumnRenamed("date_id", "valid_from")
        .withColumn("previous_name", lag(dimension.label).over(member_window))
        .filter(~equal_null(dimension.label, "previous_name"))
        .withColumns(
            {
                "version_no": row_number().over(member_window),
                "valid_to": lead("valid_from").over(member_window),
            }
        )
        .withColumn("is_current", isnull("valid_to"))
        .drop("previous_name")
    )


def merge_history(warehouse: Warehouse, dimension: Dimension, sales: DataFrame) -> None:
    """Merge one load into the branch or dealer history table, creating the table if needed.

    The history depends only on the sales seen so far, regardless of batching, load order or replays.
    """
    history = get_history_table(warehouse, dimension)
    id_column = dimension.id
    schema = build_schema(
        **dict.fromkeys([id_column, "date_id", dimension.label], TEXT)
    )
    names_table = warehouse.table(
        "history", f"{dimension.name}_named_days", schema, appendable=True
    )
    new_paths = names_table.write(get_names_by_date(sales, dimension))
    staged_names = names_table.extended_by(new_paths)
    with scratch_scope(warehouse.spark):
        affected_ids = materialise(
            names_table.read(names_table.made_of(new_paths))
            .select(id_column)
            .distinct()
        )
        affected_names = lookup(
            names_table.read(staged_names), affected_ids, id_column, how="left_semi"
        )
        unaffected_history = lookup(
            history.read(), affected_ids, id_column, how="left_anti"
        )
        versions = unaffected_history.unionByName(
            build_name_versions(get_names_by_date(affected_names, dimension), dimension)
        )
        warehouse.store.publish(staged_names, history.stage(versions))
