"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each step every node merges into the neighbour, itself included, with the smallest hash, and the graph is
contracted to the edges between these representatives. The expected number of steps is logarithmic
in the size of a component, regardless of its diameter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from forecourt.functions.sales import row_count
from forecourt.operators.joins import KeyJoin, lookup
from forecourt.runtime.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (columns ``a`` and ``b``, never null or equal).

    Returns ``node``, ``component`` (its component's smallest node) and ``component_size``.
    """
    mappings: list[DataFrame] = []
    graph = materialise(_symmetrise_edges(edges))
    while not mappings or not graph.isEmpty():
        mappings.append(_choose_representatives(graph, seed=len(mappings)))
        graph = materialise(_symmetrise_edges(_contract_graph(graph, mappings[-1])))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("representative", "final")
        joined = lookup(mapping, final_labels, "representative")
        labels = materialise(
            joined.select(
                "node", coalesce("final", "representative").alias("representative")
            )
        )

    components = labels.groupBy("representative").agg(
        F.min("node").alias("component"), row_count("component_size")
    )
    return lookup(labels, components, "representative").drop("representative")


def group_by_shared_values(
    df: DataFrame, node_col: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return the :func:`connected_components` of nodes that share their ``key_cols`` values with another node.

    Each node is linked only to the smallest node with the same values. This gives the same components as
    linking all pairs, with one edge per row. Null values create no edges. ``df`` is read twice.
    """
    node_keys = df.select(col(node_col).alias("a"), *key_cols).dropna()
    hubs = node_keys.groupBy(*key_cols).agg(
        F.min("a").alias("b"), F.max("a").alias("greatest")
    )
    hubs = hubs.filter(col("b") != col("greatest")).drop("greatest")
    return connected_components(
        lookup(node_keys, hubs, key_cols, how="inner").filter(col("a") != col("b"))
    )


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reverse_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reverse_edge))).distinct()


def _choose_representatives(graph: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("node")
        )

    min_neighbour = F.min(least(sort_key("a"), sort_key("b")))
    return graph.groupBy(col("a").alias("node")).agg(
        min_neighbour["node"].alias("representative")
    )


def _contract_graph(graph: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their representatives and drop self-loops."""
    edges = graph.filter(col("a") < col("b"))
    for endpoint in ("a", "b"):
        mapping = representatives.toDF(endpoint, f"new_{endpoint}")
        edges = KeyJoin(graph, mapping, endpoint)(edges, mapping)
    return edges.select(col("new_a").alias("a"), col("new_b").alias("b")).filter(
        col("a") != col("b")
    )
