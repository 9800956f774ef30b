"""Models fitted to a snapshot's sales. Predictive models are evaluated on a holdout period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.anomalies import score_dealer_weeks
from forecourt.models.demand import forecast_demand
from forecourt.models.lapse import predict_lapse_risk
from forecourt.models.prices import dealer_price_factors, predict_prices_for_year
from forecourt.models.recommendations import recommend_models
from forecourt.models.segments import segment_dealers
from forecourt.sources.snapshot import Snapshot

HOLDOUT_YEAR = 2024
CUTOFF_MONTH = 6
"""Six-month forecast horizons start after this month of ``HOLDOUT_YEAR``."""


def dealer_price_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each dealer's price premium or discount, controlling for model mix."""
    return dealer_price_factors(Snapshot(spark, folder).sales())


def unit_price_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict revenue per unit by dealer and model for the holdout year."""
    return predict_prices_for_year(Snapshot(spark, folder).sales(), HOLDOUT_YEAR)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual monthly units per model category for the six months after the cutoff."""
    return forecast_demand(Snapshot(spark, folder).sales(), HOLDOUT_YEAR, CUTOFF_MONTH)


def dealer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster dealers into five segments by their model category sales mix."""
    return segment_dealers(Snapshot(spark, folder).sales())


def branch_model_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend five models per branch that similar branches sell but it has not sold yet."""
    return recommend_models(Snapshot(spark, folder).sales(), HOLDOUT_YEAR)


def branch_lapse_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each active branch's churn probability (no sales in the six months after the cutoff)."""
    return predict_lapse_risk(
        Snapshot(spark, folder).sales(), HOLDOUT_YEAR, CUTOFF_MONTH
    )


def dealer_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly anomaly scores for each dealer from volume, price and model mix."""
    return score_dealer_weeks(Snapshot(spark, folder).sales())


def partner_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly anomaly scores for each dealer in the partner network."""
    return score_dealer_weeks(Snapshot(spark, folder).partner_sales())
