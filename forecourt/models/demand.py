"""A top-down forecast of monthly units per model category.

Most categories sell too little to estimate their own seasonality. Growth and seasonality are therefore fitted
on the whole market, and the market forecast is allocated to categories by their recent share.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, posexplode

from forecourt.functions.dates import has_month, month_number, sale_month_number
from forecourt.functions.sales import model_category, has_units_sold
from forecourt.runtime.scratch import materialise

LEVEL_HALF_LIFE = 9
"""Half-life, in months, of a sale's weight in the market level and its category's share."""
PATTERN_HALF_LIFE = 24
"""Half-life, in months, for growth and seasonality, which change more slowly."""

# Ridge penalties: annual growth and seasonal effects are expected to be a few times the monthly noise.
_GROWTH_PENALTY, _SEASON_PENALTY = 0.2, 0.1
# A month with a log residual of this size, such as a partially loaded one, gets half weight.
_OUTLIER_THRESHOLD = 0.3
_IRLS_ITERATIONS = 8


def monthly_units(sales: DataFrame) -> DataFrame:
    """Sum ``units`` by ``model_category`` and ``month_no``, excluding returns."""
    valid_sales = sales.filter(isnotnull("model_id") & has_month() & has_units_sold())
    by_month = valid_sales.groupBy(
        model_category().alias("model_category"), sale_month_number().alias("month_no")
    )
    return by_month.agg(F.sum("units_sold").alias("units"))


def forecast_market(units_by_age: Mapping[int, int]) -> np.ndarray:
    """Forecast the next twelve monthly totals from those of all months with sales, keyed by age in months.

    Growth and seasonality are fitted by robust ridge regression on log units, with older months downweighted.
    With little history both shrink towards zero, and the forecast becomes flat.
    """
    if not units_by_age:
        return np.zeros(12)
    ages, units = np.array(sorted(units_by_age.items()), dtype=float).T
    min_age = ages[0]

    def build_design_matrix(month_ages: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(month_ages)),
                (min_age - month_ages) / 12,
                np.eye(12)[month_ages.astype(int) % 12],
            ]
        )

    design = build_design_matrix(ages)
    penalties = np.diag([0, _GROWTH_PENALTY, *[_SEASON_PENALTY] * 12])
    weights = recency_weights = 0.5 ** ((ages - min_age) / PATTERN_HALF_LIFE)
    for _ in range(_IRLS_ITERATIONS):
        coefficients = np.linalg.solve(
            (design.T * weights) @ design + penalties,
            (design.T * weights) @ np.log(units),
        )
        residuals = np.log(units) - design @ coefficients
        robust_weights = 1 / (1 + (residuals / _OUTLIER_THRESHOLD) ** 2)
        weights = recency_weights * robust_weights
    level = np.average(
        residuals, weights=robust_weights * 0.5 ** ((ages - min_age) / LEVEL_HALF_LIFE)
    )
    return np.exp(build_design_matrix(-np.arange(1, 13)) @ coefficients + level)


def forecast_demand(
    sales: DataFrame, year: int, month: int, horizon: int = 6
) -> DataFrame:
    """Return forecast and actual units for the ``horizon`` months (at most 12) after ``year`` and ``month``.

    Sales after the cutoff month are used only for ``actual_units``.
    """
    if not 1 <= horizon <= 12:
        raise ValueError("The horizon must be from 1 to 12 months.")
    cutoff = month_number(year, month)
    monthly_sales = materialise(monthly_units(sales))
    history = monthly_sales.withColumn("age", cutoff - col("month_no")).filter(
        col("age") >= 0
    )
    units_by_age = dict(history.groupBy("age").agg(F.sum("units")).collect())
    market_forecast = forecast_market(units_by_age)

    decay = 0.5 ** (1 / LEVEL_HALF_LIFE)
    min_age = min(units_by_age, default=0)
    market_weight = (
        sum(units * decay ** (age - min_age) for age, units in units_by_age.items())
        or 1.0
    )
    category_weight = F.sum(col("units") * F.pow(lit(decay), col("age") - min_age))
    forecasts = (
        history.groupBy("model_category")
        .agg((category_weight / market_weight).alias("share"))
        .select(
            "*",
            posexplode(lit(market_forecast[:horizon].tolist())).alias(
                "step", "market_units"
            ),
        )
        .withColumn("month_no", col("step") + (cutoff + 1))
    )
    return forecasts.join(monthly_sales, ["model_category", "month_no"], "left").select(
        "model_category",
        (col("month_no") % 12 + 1).cast("int").alias("sale_month"),
        coalesce("units", lit(0)).alias("actual_units"),
        (col("share") * col("market_units")).alias("forecast_units"),
    )
