"""A multiplicative price model: log price = model effect + dealer effect."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, log, percentile_approx

from forecourt.functions.sales import (
    model_category,
    row_count,
    sum_columns,
    with_derived_columns,
)
from forecourt.operators.joins import (
    KeyJoin,
    lookup,
    lookup_all,
    materialize_for_size_estimate,
)
from forecourt.reports.prices import OUTLIER_FACTOR, get_priced_sales
from forecourt.runtime.scratch import materialise

TREND_HALF_LIFE_YEARS = 3
"""Half-life of a year's weight in the trend. The decay keeps placeholder years such as 1900 from skewing the fit."""


def fit_effects(
    prices: DataFrame, iterations: int, shrinkage: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Fit ``log_price`` by backfitting, starting from dealer effects of 0.

    Each iteration sets the model effects to the mean residual after dealer effects, then updates the dealer
    effects likewise. ``shrinkage`` is a pseudo-count of sales with zero dealer effect. Returns the
    ``model_effect`` and ``dealer_effect`` tables, each with ``row_count``.

    The sales are scanned once and aggregated by dealer and model. The totals are partitioned by dealer and
    cached, so that with a small catalogue an iteration shuffles only one row per model and task.
    """
    totals = materialise(
        prices.groupBy("dealer_id", "model_id").agg(
            row_count(), F.sum("log_price").alias("total")
        )
    )
    # Spark does not size cached partitions adaptively, so use the number of files it wrote as the partition count.
    totals = (
        totals.repartition(len(totals.inputFiles()), "dealer_id")
        .sortWithinPartitions("dealer_id")
        .persist()
    )
    dealer_window = Window.partitionBy("dealer_id")
    total_rows = F.sum("row_count")

    def sum_residuals(effect_col: str) -> Column:
        return F.sum(col("total") - col("row_count") * col(effect_col))

    def estimate_model_effects(with_dealer_effects: DataFrame) -> DataFrame:
        effect = (sum_residuals("dealer_effect") / total_rows).alias("model_effect")
        return with_dealer_effects.groupBy("model_id").agg(
            effect, total_rows.alias("model_rows")
        )

    try:
        model_effects = materialize_for_size_estimate(
            estimate_model_effects(totals.withColumn("dealer_effect", lit(0.0)))
        )
        join = KeyJoin(totals, model_effects, "model_id")
        for _ in range(iterations - 1):
            dealer_effect = sum_residuals("model_effect").over(dealer_window) / (
                total_rows.over(dealer_window) + shrinkage
            )
            model_effects = estimate_model_effects(
                join(totals, model_effects).withColumn("dealer_effect", dealer_effect)
            )
        model_effects = materialise(model_effects)
        dealer_effect = (
            sum_residuals("model_effect") / (total_rows + shrinkage)
        ).alias("dealer_effect")
        dealer_effects = materialise(
            join(totals, model_effects)
            .groupBy("dealer_id")
            .agg(*sum_columns("row_count"), dealer_effect)
        )
    finally:
        totals.unpersist()
    return model_effects.withColumnRenamed("model_rows", "row_count"), dealer_effects


def dealer_price_factors(sales: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each dealer's price factor, controlling for model mix. A factor above 1 means higher prices."""
    _, dealer_effects = fit_effects(_log_prices(sales), iterations)
    return dealer_effects.select(
        "dealer_id", "row_count", exp("dealer_effect").alias("price_factor")
    )


@dataclass(frozen=True)
class PriceModel:
    """Predicts the price of each model at each dealer in a target year, fitted on earlier years."""

    model_effects: DataFrame
    dealer_effects: DataFrame
    overall_effect: float

    @classmethod
    def fit(
        cls, sales: DataFrame, year: int, iterations: int = 3, shrinkage: float = 1.0
    ) -> PriceModel:
        """Fit on the sales before ``year``; later sales are never read.

        Outliers far from their model's median are dropped as data entry errors. Every year has its own price
        level, and the trend across these levels is extrapolated to ``year``. Each price is adjusted from its
        year's level to the target level before the effects are fitted.
        """
        history = _log_prices(sales).filter(col("sale_year") < year)
        medians = history.groupBy("model_id").agg(
            percentile_approx("log_price", 0.5, 1000).alias("median")
        )
        deviation = col("log_price") - col("median")
        inliers = lookup(history, materialise(medians), "model_id").filter(
            F.abs(deviation) < math.log(OUTLIER_FACTOR)
        )

        yearly_levels = materialise(
            inliers.groupBy("sale_year").agg(
                avg(deviation).alias("level"), row_count("sales")
            )
        )
        adjustment = _predict_price_level(year, yearly_levels) - col("level")
        adjusted = lookup(inliers, yearly_levels, "sale_year").withColumn(
            "log_price", col("log_price") + adjustment
        )
        model_effects, dealer_effects = fit_effects(adjusted, iterations, shrinkage)
        return cls(
            model_effects,
            dealer_effects,
            model_effects.agg(_mean_model_effect()).first()[0] or 0.0,
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows with ``dealer_id`` and ``model_id``.

        An unseen model falls back to its category's mean effect, then the overall mean; an unseen dealer has no effect.
        """
        by_category = self.model_effects.groupBy(
            model_category().alias("model_category")
        )
        effects = {
            "model_id": self.model_effects.drop("row_count"),
            "model_category": by_category.agg(
                _mean_model_effect().alias("category_effect")
            ),
            "dealer_id": self.dealer_effects.drop("row_count"),
        }
        base_effect = coalesce(
            "model_effect", "category_effect", lit(self.overall_effect)
        )
        price = exp(base_effect + coalesce("dealer_effect", lit(0.0)))
        enriched = lookup_all(with_derived_columns(df, "model_category"), effects)
        return enriched.select(*df.columns, price.alias("predicted_price"))


def predict_prices_for_year(sales: DataFrame, year: int) -> DataFrame:
    """Predict the price of each dealer-model pair with sales in ``year``, training only on earlier years."""
    held_out = get_priced_sales(sales, "dealer_id", "model_id").filter(
        col("sale_year") == year
    )
    return PriceModel.fit(sales, year).predict(
        held_out.groupBy("dealer_id", "model_id").agg(row_count("test_rows"))
    )


def _predict_price_level(year: int, yearly_levels: DataFrame) -> float:
    """Predict the price ``level`` in ``year`` from a weighted least-squares line through ``yearly_levels``."""
    observations = np.array(
        yearly_levels.select("sale_year", "level", "sales").collect(), dtype=float
    ).reshape(-1, 3)
    if not len(observations):
        return 0.0
    years, levels, sale_counts = observations.T
    weights = sale_counts * 0.5 ** ((years.max() - years) / TREND_HALF_LIFE_YEARS)
    mean_year, mean_level = (
        np.average(values, weights=weights) for values in (years, levels)
    )
    sum_squares = np.sum(weights * (years - mean_year) ** 2)
    slope = (
        np.sum(weights * (years - mean_year) * (levels - mean_level)) / sum_squares
        if len(observations) > 1 and sum_squares
        else 0.0
    )
    return float(mean_level + slope * (year - mean_year))


def _log_prices(sales: DataFrame) -> DataFrame:
    priced = get_priced_sales(sales, "dealer_id", "model_id")
    return priced.select(
        "dealer_id", "model_id", "sale_year", log("revenue_per_unit").alias("log_price")
    )


def _mean_model_effect() -> Column:
    return F.sum(col("model_effect") * col("row_count")) / F.sum("row_count")
