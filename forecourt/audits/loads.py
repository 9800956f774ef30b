"""Audits of watermark-based incremental loads: loaded, pending and permanently skipped rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from forecourt.functions.sales import (
    checksum,
    row_count,
    sum_or_zero,
    sum_columns,
    sales_totals,
)
from forecourt.functions.text import embedded_number
from forecourt.operators.merge import union_by_name
from forecourt.operators.sizing import small_tasks
from forecourt.reports.star import compute_totals_by_date_id
from forecourt.runtime.scratch import materialise
from forecourt.schemas import SALES_COLUMNS
from forecourt.sources.sales import LowerBound
from forecourt.sources.star import StarSchema


def get_next_load_bounds(sales: DataFrame, watermark: str | None) -> DataFrame:
    """Return one row with the next load's bounds and size, and the count of unloadable rows (null date id)."""
    is_pending = LowerBound.above(watermark).reached()
    rows_per_date_id = col("row_count")
    return (
        sales.groupBy("date_id")
        .agg(row_count())
        .agg(
            lit(watermark).cast("string").alias("last_load"),
            F.max("date_id").alias("max_date"),
            sum_or_zero(when(is_pending, rows_per_date_id)).alias("pending_rows"),
            count_if(is_pending).alias("pending_date_ids"),
            sum_or_zero(when(isnull("date_id"), rows_per_date_id)).alias(
                "null_date_rows"
            ),
        )
    )


def find_misordered_date_ids(sales: DataFrame, watermark: str | None) -> DataFrame:
    """Find date ids whose string and numeric comparisons with the watermark disagree, or that have no number."""
    is_above_as_string = LowerBound.above(watermark).reached()
    is_above_as_number = col("id_number") > embedded_number(
        lit(watermark).cast("string")
    )
    problem = (
        when(isnull("id_number"), "no_number")
        .when(is_above_as_number & ~is_above_as_string, "skipped")
        .when(is_above_as_string & ~is_above_as_number, "reloaded")
    )
    # Making id_number depend on an aggregate keeps Spark from evaluating it for every input row.
    return (
        sales.filter(isnotnull("date_id"))
        .groupBy("date_id")
        .agg(row_count())
        .withColumn(
            "id_number", when(col("row_count") > 0, embedded_number(col("date_id")))
        )
        .select("date_id", problem.alias("problem"), "id_number", "row_count")
        .filter(isnotnull("problem"))
    )


def find_missed_rows(
    sales: DataFrame, bronze: DataFrame, watermark: str | None
) -> DataFrame:
    """Find source rows that no future load will pick up, with the number of copies missing from bronze."""
    deltas = union_by_name(
        [
            sales.withColumn("missing_count", lit(1)),
            bronze.withColumn("missing_count", lit(-1)),
        ]
    )
    net_counts = (
        deltas.filter(LowerBound.above(watermark).not_reached())
        .groupBy(SALES_COLUMNS)
        .agg(*sum_columns("missing_count"))
    )
    with small_tasks(sales, bronze):
        return materialise(net_counts.filter(col("missing_count") > 0))


def find_drifted_date_ids(
    sales: DataFrame, bronze: DataFrame, watermark: str | None
) -> DataFrame:
    """Find loaded date ids whose bronze rows no longer match the source, with the type of ``drift``.

    Unlike :func:`find_missed_rows`, this shuffles one checksum per date id instead of the sales rows, so it is
    cheap enough to run after every load. The result shows how large the lookback window needs to be.
    """

    def summarise_layer(df: DataFrame, layer: str) -> DataFrame:
        loaded = df.filter(~LowerBound.above(watermark).reached()).groupBy("date_id")
        return loaded.agg(
            row_count(f"{layer}_rows"),
            checksum(*SALES_COLUMNS).alias(f"{layer}_checksum"),
        )

    drift = (
        when(isnull("bronze_rows"), "not_in_bronze")
        .when(isnull("source_rows"), "not_in_source")
        .when(col("source_rows") != col("bronze_rows"), "row_count")
        .when(col("source_checksum") != col("bronze_checksum"), "content")
    )
    joined = summarise_layer(sales, "source").join(
        summarise_layer(bronze, "bronze"), "date_id", "full"
    )
    return (
        joined.select("date_id", drift.alias("drift"), "source_rows", "bronze_rows")
        .dropna(subset="drift")
        .fillna(0)
    )


def reconcile_layers(
    sales: DataFrame, bronze: DataFrame, star: StarSchema
) -> DataFrame:
    """Compare row counts and revenue per date id across the source, bronze and the fact table."""
    layers = {
        "source": _aggregate_by_date_id(sales),
        "bronze": _aggregate_by_date_id(bronze),
        "fact": compute_totals_by_date_id(star),
    }
    counts = {f"{layer}_count": _sum_for_side(layer, "row_count") for layer in layers}
    revenues = {f"{layer}_revenue": _sum_for_side(layer, "revenue") for layer in layers}
    totals_match = (least(*counts) == greatest(*counts)) & (
        least(*revenues) == greatest(*revenues)
    )
    return _compare_by_date_id(layers, counts | revenues).withColumn(
        "agrees", totals_match
    )


def bronze_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts and revenue per date id between two bronze snapshots."""
    snapshots = {
        "before": _aggregate_by_date_id(before),
        "after": _aggregate_by_date_id(after),
    }
    counts = {f"rows_{label}": _sum_for_side(label, "row_count") for label in snapshots}
    revenues = {
        f"revenue_{label}": _sum_for_side(label, "revenue") for label in snapshots
    }
    return _compare_by_date_id(snapshots, counts | revenues)


def _aggregate_by_date_id(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date_id").agg(*sales_totals())


def _sum_for_side(side: str, column: str) -> Column:
    return sum_or_zero(when(col("side") == side, col(column)))


def _compare_by_date_id(
    totals_by_side: dict[str, DataFrame], columns: dict[str, Column]
) -> DataFrame:
    tagged = union_by_name(
        df.withColumn("side", lit(side)) for side, df in totals_by_side.items()
    )
    return tagged.groupBy("date_id").agg(
        *[agg_expr.alias(name) for name, agg_expr in columns.items()]
    )
