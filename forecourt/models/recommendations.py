"""Recommend models for a branch to add to its range, using item-to-item collaborative filtering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, inline, struct

from forecourt.functions.sales import has_units_sold
from forecourt.operators.cooccurrence import Baskets

PRIOR_BRANCHES = 5
"""Pseudo-count added to each model's branch count, to downweight evidence from rare models."""


def recommend_models(sales: DataFrame, before_year: int, top_n: int = 5) -> DataFrame:
    """Recommend for each branch the ``top_n`` models that it did not sell in the years before ``before_year``.

    A candidate's score sums, over the models that the branch does sell, the share of their branches
    that also sell the candidate. Branches with overlapping ranges therefore contribute the most.
    """
    baskets = Baskets.of(
        sales.filter(has_units_sold() & (col("sale_year") < before_year)),
        "branch_id",
        "model_id",
    )
    directed_edges = array_distinct(
        array(_edge_weight("a", "b"), _edge_weight("b", "a"))
    )
    recommendations = baskets.best_additions(
        baskets.together().select(inline(directed_edges)), top_n
    )
    return recommendations.select(
        col("basket").alias("branch_id"),
        "rank_no",
        col("item").alias("model_id"),
        "score",
    )


def _edge_weight(source: str, target: str) -> Column:
    confidence = col("baskets_both") / (col(f"baskets_{source}") + PRIOR_BRANCHES)
    endpoints = [
        col(f"item_{source}").alias("source"),
        col(f"item_{target}").alias("item"),
    ]
    return struct(*endpoints, confidence.alias("weight"))
