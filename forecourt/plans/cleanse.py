"""Normalize ids and fill missing names so that entry errors do not create spurious or unnamed dimension members."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    some,
    struct,
    trim,
    when,
)

from forecourt.functions.sales import row_count
from forecourt.functions.text import ascii_lower
from forecourt.operators.grouping import aggregate_text
from forecourt.operators.joins import lookup, lookup_all
from forecourt.operators.merge import union_by_name
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import run_concurrently
from forecourt.schemas import DIMENSIONS, ID_COLUMNS, SALES_COLUMNS, Dimension

_LABELLED_DIMENSIONS = [dimension for dimension in DIMENSIONS if dimension.label]


def cleanse_sales(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return all sales with cleansed ids and names, plus a ``repaired`` flag marking the rows that changed.

    Null, empty and space-only strings count as missing, and missing ids become null. Ids that differ only in
    surrounding spaces or ASCII case map to one canonical spelling: the smallest in the stored dimension, or else
    the most frequent in ``sales``, with ties going to the smallest. Missing names are filled with the latest name
    for the corrected id, or null if there is none. Cleansing is idempotent.
    """
    spark = sales.sparkSession
    id_corrections = run_concurrently(
        spark,
        *[
            partial(_find_id_corrections, sales, dimensions[dim], dim.id)
            for dim in DIMENSIONS
        ],
    )
    canonical_ids = {
        name: coalesce(f"right_{name}", _null_if_blank(name)) for name in ID_COLUMNS
    }
    corrected_df = materialise(
        _apply_repairs(
            lookup_all(sales, dict(zip(ID_COLUMNS, id_corrections))),
            canonical_ids,
            lit(False),
        )
    )

    # Only the few sales with a missing name are joined to the name lookups.
    has_names = isnotnull(_null_if_blank(_LABELLED_DIMENSIONS[0].label)) & isnotnull(
        _null_if_blank(_LABELLED_DIMENSIONS[1].label)
    )
    name_lookups = run_concurrently(
        spark,
        *[partial(_get_fill_names, corrected_df, dim) for dim in _LABELLED_DIMENSIONS],
    )
    missing_names_df = lookup_all(
        corrected_df.filter(~has_names),
        {dim.id: table for dim, table in zip(_LABELLED_DIMENSIONS, name_lookups)},
    )
    filled_names = {
        dim.label: coalesce(_null_if_blank(dim.label), f"right_{dim.label}")
        for dim in _LABELLED_DIMENSIONS
    }
    return corrected_df.filter(has_names).unionByName(
        _apply_repairs(missing_names_df, filled_names, col("repaired"))
    )


def _null_if_blank(column: str) -> Column:
    return when(trim(column) != "", col(column))


def _apply_repairs(
    sales: DataFrame, replacements: Mapping[str, Column], is_repaired: Column
) -> DataFrame:
    for name, value in replacements.items():
        is_repaired |= ~value.eqNullSafe(col(name))
    return sales.withColumns({**replacements, "repaired": is_repaired}).select(
        *SALES_COLUMNS, "repaired"
    )


def _find_id_corrections(sales: DataFrame, stored: DataFrame, column: str) -> DataFrame:
    """Map each non-canonical id in ``column`` to its canonical spelling."""
    normalized_id = ascii_lower(trim(_null_if_blank(column)))
    id_counts = materialise(
        sales.groupBy(column)
        .agg(row_count("uses"))
        .withColumn("plain", normalized_id)
        .dropna()
    )
    # Stored spellings take precedence because their count is null and nulls sort first.
    canonical_id = F.min(struct(-col("uses"), column))[column].alias(f"right_{column}")
    canonical_df = aggregate_text(
        union_by_name([id_counts, stored.select(column, normalized_id.alias("plain"))]),
        ["plain"],
        canonical_id,
    )
    corrections = lookup(id_counts, canonical_df, "plain").filter(
        col(column) != col(f"right_{column}")
    )
    return materialise(corrections.select(column, f"right_{column}"))


def _get_fill_names(sales: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest non-blank name for each id that has a sale with a missing name."""
    name = _null_if_blank(dimension.label)
    latest_name = F.max(when(name.isNotNull(), struct("date_id", dimension.label)))[
        dimension.label
    ]
    aggregates = latest_name.alias(f"right_{dimension.label}"), some(
        name.isNull()
    ).alias("is_wanted")
    names = aggregate_text(
        sales.dropna(subset=dimension.id), [dimension.id], *aggregates
    )
    return materialise(names.filter("is_wanted").drop("is_wanted"))
