"""The sales fact table: measures with branch, dealer, model and date surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    equal_null,
    every,
    expr,
    isnull,
    lit,
    when,
)

from forecourt.functions.sales import row_count, sum_columns, with_derived_columns
from forecourt.operators.joins import fits_broadcast, lookup, lookup_all
from forecourt.operators.merge import covering, union_by_name, upsert
from forecourt.operators.sizing import small_tasks
from forecourt.plans.dimensions import deduplicate_stored_members
from forecourt.runtime.scratch import materialise
from forecourt.schemas import (
    BOOKING_DATE,
    FACT_KEYS,
    LONG,
    MEASURES,
    Dimension,
    build_schema,
)
from forecourt.sources.sales import LowerBound
from forecourt.sources.tables import LoadMarker, Table
from forecourt.sources.warehouse import Warehouse

# Maximum date ids per date_block partition, regardless of history length. New date ids get consecutive keys,
# so a load touches one or two partitions. Changing this value changes the table layout and requires an overwrite.
DATE_KEYS_PER_BLOCK = 32

CONFLICTS_SCHEMA = build_schema(
    **dict.fromkeys(
        [*FACT_KEYS, "incoming_rows", "distinct_measures", "stored_rows"], LONG
    )
)


class FactMode(Enum):
    """Write mode for the fact table. Every mode creates the table if it does not exist."""

    OVERWRITE = "overwrite"
    """Replace the entire table with one row per sale."""
    MERGE = "merge"
    """Aggregate sales by the four dimension keys and upsert the totals."""
    STRICT_MERGE = "strict_merge"
    """Like ``MERGE``, but fail if multiple incoming sales share all four keys."""
    ADD = "add"
    """Add the sales to the stored totals. Intended for feeds with exactly-once delivery."""


class MergeConflict(ValueError):
    """A strict merge failed. ``conflicts`` holds the :func:`find_duplicate_keys` result plus ``stored_rows`` counts."""

    def __init__(self, conflicts: DataFrame):
        super().__init__(
            "Several incoming sales share all four keys; the fact was left unchanged."
        )
        self.conflicts = conflicts


def with_dimension_keys(
    sales: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Return each sale's measures and four surrogate keys. A null or unmatched id yields a null key."""
    key_lookups = {
        dim.id: deduplicate_stored_members(df, dim).select(dim.id, dim.key)
        for dim, df in dimensions.items()
    }
    return lookup_all(sales.select(*MEASURES, *key_lookups), key_lookups).select(
        *MEASURES, *FACT_KEYS
    )


def aggregate_by_keys(keyed_sales: DataFrame) -> DataFrame:
    """Sum the measures for each combination of the four dimension keys."""
    return keyed_sales.groupBy(FACT_KEYS).agg(*sum_columns(*MEASURES))


def stored_form(keyed_sales: DataFrame) -> DataFrame:
    """Select the measures and keys, and add the fact table's derived and partition columns."""
    return with_derived_columns(
        keyed_sales.select(*MEASURES, *FACT_KEYS, _date_block_expr()),
        "revenue_per_unit",
    )


def load_fact(
    warehouse: Warehouse,
    sales: DataFrame,
    mode: FactMode = FactMode.MERGE,
    mark: LoadMarker | None = None,
) -> None:
    """Look up surrogate keys for ``sales`` in the gold dimensions and write the result to the gold fact table."""
    dimensions = warehouse.dimensions()
    with small_tasks(sales, *dimensions.values()):
        _write_fact_rows(
            warehouse.fact, with_dimension_keys(sales, dimensions), mode, mark
        )


def _write_fact_rows(
    fact: Table, keyed_sales: DataFrame, mode: FactMode, mark: LoadMarker | None
) -> None:
    if mode is FactMode.OVERWRITE:
        fact.overwrite(stored_form(keyed_sales), mark)
        return
    if mode is FactMode.STRICT_MERGE:
        conflicts = materialise(find_duplicate_keys(keyed_sales))
        if not conflicts.isEmpty():
            raise MergeConflict(_add_stored_row_counts(conflicts, fact.read()))
    merge_fn = _accumulate_fact_rows if mode is FactMode.ADD else _upsert_fact_rows
    fact.merge(
        stored_form(aggregate_by_keys(keyed_sales)),
        merge_fn,
        mark,
        _matching_dates_filter,
        by_lookup=merge_fn is _upsert_fact_rows,
    )


def overwrite_fact_from(
    warehouse: Warehouse,
    sales: DataFrame,
    start: LowerBound,
    mark: LoadMarker | None = None,
) -> None:
    """Overwrite the fact rows for date ids from ``start`` onward with one row per sale in ``sales``."""
    dimensions = warehouse.dimensions()
    date_keys = (
        dimensions[BOOKING_DATE].filter(start.reached()).select(BOOKING_DATE.key)
    )
    incoming = stored_form(with_dimension_keys(sales, dimensions)).hint(
        "rebalance", "date_block"
    )

    def replace_date_range(stored: DataFrame) -> DataFrame:
        return lookup(stored, date_keys, BOOKING_DATE.key, how="left_anti").unionByName(
            incoming
        )

    warehouse.fact.rewrite(
        replace_date_range,
        mark,
        _matching_dates_filter(date_keys),
        is_grouped=fits_broadcast(date_keys),
    )


def _date_block_expr() -> Column:
    """Build the partition column. Null date keys get their own partition because they accumulate across all loads."""
    return expr(f"coalesce({BOOKING_DATE.key} div {DATE_KEYS_PER_BLOCK}, -1)").alias(
        "date_block"
    )


def _matching_dates_filter(rows: DataFrame) -> Column:
    """Build a filter covering the dates in ``rows``. Other dates are unaffected, so loading new dates rewrites nothing."""
    return covering(
        rows.select(_date_block_expr(), BOOKING_DATE.key),
        ["date_block", BOOKING_DATE.key],
    )


def _upsert_fact_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored_form(upsert(stored, incoming, FACT_KEYS))


def _accumulate_fact_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored_form(aggregate_by_keys(stored.unionByName(incoming)))


def find_duplicate_keys(keyed_sales: DataFrame) -> DataFrame:
    """Return the composite keys with ``incoming_rows`` > 1, which make a row-level merge ambiguous.

    ``distinct_measures`` is 1 when the rows are exact duplicates.
    """
    return (
        keyed_sales.groupBy(*FACT_KEYS, *MEASURES)
        .agg(row_count("copies"))
        .groupBy(FACT_KEYS)
        .agg(F.sum("copies").alias("incoming_rows"), row_count("distinct_measures"))
        .filter(col("incoming_rows") > 1)
    )


def _add_stored_row_counts(conflicts: DataFrame, stored: DataFrame) -> DataFrame:
    matches = lookup(
        stored.select(FACT_KEYS),
        conflicts.select(FACT_KEYS),
        FACT_KEYS,
        "left_semi",
        null_safe=True,
    )
    stored_row_count = count_if(isnull("incoming_rows")).alias("stored_rows")
    return (
        union_by_name([conflicts, matches])
        .groupBy(FACT_KEYS)
        .agg(*sum_columns("incoming_rows", "distinct_measures"), stored_row_count)
    )


def compute_merge_changes(keyed_sales: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the inserts and updates from merging ``keyed_sales`` into ``stored``, with old and new values.

    No-op updates are excluded. Stored rows for other dates are filtered at the scan, so a small load does not
    shuffle the entire fact table.
    """
    stored = stored.filter(covering(keyed_sales, [BOOKING_DATE.key]))
    old = stored.select(*FACT_KEYS, *MEASURES, lit(True)).toDF(
        *FACT_KEYS, "old_revenue", "old_units", "is_old"
    )
    new = keyed_sales.select(*FACT_KEYS, *MEASURES, lit(False)).toDF(
        *FACT_KEYS, "new_revenue", "new_units", "is_old"
    )
    value_columns = ["old_revenue", "old_units", "new_revenue", "new_units"]
    totals_match = equal_null("old_revenue", "new_revenue") & equal_null(
        "old_units", "new_units"
    )
    change_type = when(col("old_rows") == 0, "insert").when(
        (col("old_rows") > 1) | ~totals_match, "update"
    )
    return (
        union_by_name([old, new])
        .groupBy(FACT_KEYS)
        .agg(
            count_if("is_old").alias("old_rows"),
            every("is_old").alias("only_stored"),
            *sum_columns(*value_columns),
        )
        .filter(~col("only_stored") & change_type.isNotNull())
        .select(
            *FACT_KEYS, change_type.alias("change_type"), "old_rows", *value_columns
        )
    )
