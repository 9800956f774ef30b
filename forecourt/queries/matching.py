"""Entity resolution for branches and dealers with multiple IDs or name variants in a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.matching.branches import cluster_branch_ids, find_near_duplicate_names
from forecourt.matching.dealers import build_master_list, resolve_dealers
from forecourt.queries.rehearsal import create_scratch_warehouse
from forecourt.schemas import DEALER
from forecourt.sources.snapshot import Snapshot
from forecourt.sources.tables import empty_dataframe


def branch_name_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find branch name pairs at edit distance 1, which split a branch in reports grouped by name."""
    return find_near_duplicate_names(Snapshot(spark, folder).sales())


def branch_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster branch IDs into connected components linked by shared names."""
    return cluster_branch_ids(Snapshot(spark, folder).sales())


def dealer_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each dealer ID and name variant to its master record. Write the mapping and master list to gold."""
    snapshot = Snapshot(spark, folder)
    return _run_entity_resolution(snapshot.sales(), snapshot.dimension(DEALER))


def partner_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each dealer ID and name variant in the partner network to its master record."""
    return _run_entity_resolution(
        Snapshot(spark, folder).partner_sales(), empty_dataframe(spark, DEALER.schema)
    )


def _run_entity_resolution(sales: DataFrame, dealer_dim: DataFrame) -> DataFrame:
    warehouse = create_scratch_warehouse(sales.sparkSession)
    resolved = warehouse.save(
        "gold", "dealer_records", resolve_dealers(sales, dealer_dim)
    )
    warehouse.save("gold", "dealer_masters", build_master_list(resolved))
    return resolved
