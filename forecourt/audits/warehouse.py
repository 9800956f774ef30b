"""Data quality checks to run on a live warehouse after every load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from forecourt.audits.loads import (
    find_drifted_date_ids,
    find_misordered_date_ids,
    reconcile_layers,
)
from forecourt.audits.star import find_orphan_keys
from forecourt.sources.sales import SalesSource, LowerBound
from forecourt.sources.warehouse import Warehouse


def findings(warehouse: Warehouse, source: SalesSource) -> dict[str, DataFrame]:
    """Map each check's description to its failing rows. All results are empty for a healthy warehouse.

    Every check aggregates its inputs to one row per date id or key before shuffling.
    """
    sales = source.rows(LowerBound.above(None))
    bronze = warehouse.bronze.read()
    star = warehouse.star()
    revenue_mismatches = reconcile_layers(sales, bronze, star).filter(
        col("bronze_revenue") != col("fact_revenue")
    )
    return {
        "Date ids that changed in the source after loading": find_drifted_date_ids(
            sales, bronze, warehouse.watermark()
        ),
        "Date ids that the watermark cannot put in order": find_misordered_date_ids(
            sales, warehouse.watermark()
        ),
        "Date ids whose revenue differs between bronze and the fact": revenue_mismatches,
        "Fact keys that their dimension lacks": find_orphan_keys(star).filter(
            isnotnull("orphan_key")
        ),
    }
