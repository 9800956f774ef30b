"""Streaming jobs that maintain running aggregates and correct them for late-arriving sales."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    isnotnull,
    lit,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.dates import quarter_number, sale_date, week_start
from forecourt.functions.sales import (
    model_category,
    row_count,
    sum_columns,
    sales_totals,
)
from forecourt.operators.merge import upsert
from forecourt.runtime.session import session_settings
from forecourt.schemas import DATE, INT, LONG, TEXT, build_schema
from forecourt.sources.tables import LoadMarker, Table
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import for_each_batch

CATEGORY_WEEKS_SCHEMA = build_schema(
    week_start=DATE, model_category=TEXT, row_count=LONG, revenue=LONG, units_sold=LONG
)
SELLING_SESSIONS_SCHEMA = build_schema(
    branch_id=TEXT, first_date=DATE, last_date=DATE, row_count=LONG, revenue=LONG
)
SESSION_GAP_DAYS = 30

# Week/category cardinality stays low at any sales volume, and every state store is checkpointed on every batch.
_WEEKLY_STATE_PARTITIONS = 8


def category_weeks(warehouse: Warehouse) -> Table:
    """Return the table of totals by sale week (starting on Monday) and model category."""
    return warehouse.table("gold", "category_weeks", CATEGORY_WEEKS_SCHEMA)


def maintain_category_weeks(
    warehouse: Warehouse, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update :func:`category_weeks`, excluding sales without a valid date.

    The stream emits the full updated totals for changed weeks, so upserting a batch is idempotent.
    """
    table = category_weeks(warehouse)
    keys = ["week_start", "model_category"]
    weekly_totals_df = (
        sales.withColumns(
            {"week_start": week_start(sale_date()), "model_category": model_category()}
        )
        .filter(isnotnull("week_start"))
        .groupBy(keys)
        .agg(*sales_totals())
    )

    def upsert_batch(batch_df: DataFrame, _: LoadMarker) -> None:
        table.merge(batch_df, partial(upsert, keys=keys))

    with session_settings(
        warehouse.spark, {"spark.sql.shuffle.partitions": str(_WEEKLY_STATE_PARTITIONS)}
    ):
        return for_each_batch(
            warehouse,
            table.name,
            weekly_totals_df,
            upsert_batch,
            every,
            output_mode="update",
        )


def selling_spells(warehouse: Warehouse) -> Table:
    """Return the table of each branch's selling sessions (periods of continuous sales), partitioned by end quarter."""
    schema = build_schema(SELLING_SESSIONS_SCHEMA, last_quarter=INT)
    return warehouse.table(
        "gold", "selling_spells", schema, ["last_quarter"], appendable=True
    )


def merge_sessions(spells: DataFrame, quiet_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Merge each branch's sessions that overlap or are at most ``quiet_days`` apart."""
    branch_window = Window.partitionBy("branch_id").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        branch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn(
            "follows_gap", datediff("first_date", max_previous_end) > quiet_days
        )
        .withColumn("spell_no", count_if("follows_gap").over(branch_window))
        .groupBy("branch_id", "spell_no")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns("row_count", "revenue"),
        )
        .withColumn("last_quarter", quarter_number("last_date"))
        .drop("spell_no")
    )


def maintain_selling_spells(
    warehouse: Warehouse,
    sales: DataFrame,
    every: str | None = None,
    quiet_days: int = SESSION_GAP_DAYS,
) -> StreamingQuery:
    """Incrementally update :func:`selling_spells`. A late-arriving sale may extend a session or merge two.

    The stored sessions are the only state, and a batch rewrites only the quarters with sessions near its
    dates. Each batch is pre-aggregated into one-day sessions, so a branch contributes at most one row per
    calendar day to its window partition, regardless of sales volume.
    """
    table = selling_spells(warehouse)

    def combine_sessions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
        return merge_sessions(target_df.unionByName(source_df), quiet_days)

    def merge_batch(batch_df: DataFrame, mark: LoadMarker) -> None:
        daily_totals_df = batch_df.groupBy("branch_id", "first_date").agg(
            row_count(), *sum_columns("revenue")
        )
        sessions_df = merge_sessions(
            daily_totals_df.withColumn("last_date", col("first_date")), quiet_days
        )
        table.merge(
            sessions_df,
            combine_sessions,
            mark,
            affected=partial(near_spells, quiet_days=quiet_days),
        )

    dated_df = sales.select("branch_id", sale_date().alias("first_date"), "revenue")
    return for_each_batch(
        warehouse,
        table.name,
        dated_df.dropna(subset=["branch_id", "first_date"]),
        merge_batch,
        every,
    )


def near_spells(spells: DataFrame, quiet_days: int = SESSION_GAP_DAYS) -> Column:
    """Build a predicate for stored sessions that may merge with ``spells``. Earlier quarter partitions are pruned."""
    (quarters,) = (
        spells.select(explode(_quarters_spanned(quiet_days)).alias("no"))
        .agg(collect_set("no"))
        .first()
    )
    return (col("last_quarter") >= min(quarters, default=0)) & arrays_overlap(
        _quarters_spanned(), lit(quarters)
    )


def _quarters_spanned(margin_days: int = 0) -> Column:
    """Return the quarters that a session spans when extended by ``margin_days`` at each end."""
    return sequence(
        quarter_number(date_sub("first_date", margin_days)),
        quarter_number(date_add("last_date", margin_days)),
    )
