"""K-means segmentation of dealers by the mix of model categories they sell."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from forecourt.functions.sales import model_category, has_units_sold, sum_columns
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import number_rows
from forecourt.runtime.scratch import materialise
from forecourt.runtime.session import run_concurrently
from forecourt.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from forecourt.sources.tables import empty_dataframe

SEGMENTS_SCHEMA = build_schema(
    dealer_id=TEXT, units_sold=LONG, segment=INT, distance=DOUBLE
)


def compute_category_mixes(sales: DataFrame) -> DataFrame:
    """Compute each dealer's ``units_sold`` and ``mix``, an array of unit shares ordered by category name."""
    valid_sales = sales.filter(
        isnotnull("dealer_id") & isnotnull("model_id") & has_units_sold()
    )
    category_units = materialise(
        valid_sales.groupBy("dealer_id", model_category().alias("model_category")).agg(
            *sum_columns("units_sold")
        )
    )
    categories, category_count = number_rows(
        category_units.select("model_category").distinct(), ["model_category"], "place"
    )
    indices = sequence(lit(1).cast("long"), lit(max(category_count, 1)))
    mix = transform(
        indices,
        lambda index: coalesce(col("by_place")[index], lit(0)) / col("units_sold"),
    )
    return (
        lookup(category_units, categories, "model_category")
        .groupBy("dealer_id")
        .agg(
            *sum_columns("units_sold"),
            map_from_entries(collect_list(struct("place", "units_sold"))).alias(
                "by_place"
            ),
        )
        .select("dealer_id", "units_sold", mix.alias("mix"))
    )


def segment_dealers(
    sales: DataFrame, num_segments: int = 5, num_starts: int = 3, seed: int = 42
) -> DataFrame:
    """Return each dealer's zero-based ``segment`` and the Euclidean ``distance`` of its mix from the centroid.

    K-means can converge to a poor local optimum, so the best of ``num_starts`` runs is kept.
    """
    dealers = materialise(compute_category_mixes(sales)).withColumn(
        "features", array_to_vector("mix")
    )
    if dealers.isEmpty():
        return empty_dataframe(sales.sparkSession, SEGMENTS_SCHEMA)
    assignments = _fit_best_kmeans(dealers, num_segments, num_starts, seed).transform(
        dealers
    )
    # The k-means centres lag one iteration behind the assignments, so recompute the centroids.
    centroids = dict(
        assignments.groupBy("segment").agg(Summarizer.mean(col("features"))).collect()
    )
    centroid = coalesce(
        *[
            when(col("segment") == segment, np.array(mean))
            for segment, mean in centroids.items()
        ]
    )
    diffs = zip_with("mix", centroid, lambda share, mean: share - mean)
    distance = sqrt(aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff))
    return assignments.select(
        "dealer_id", "units_sold", "segment", distance.alias("distance")
    )


def _fit_best_kmeans(
    dealers: DataFrame, num_segments: int, num_starts: int, seed: int
) -> KMeansModel:
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed + i,
            maxIter=100,
            tol=1e-4,
            predictionCol="segment",
        )
        for i in range(num_starts)
    ]
    models = run_concurrently(
        dealers.sparkSession,
        *[lambda kmeans=kmeans: kmeans.fit(dealers) for kmeans in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
