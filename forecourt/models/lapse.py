"""Predict the risk that an active branch lapses (churns), using logistic regression on its recent activity."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    every,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    when,
)

from forecourt.functions.dates import has_month, month_number, sale_month_number
from forecourt.functions.sales import row_count, has_units_sold
from forecourt.runtime.scratch import materialise

ACTIVE_MONTHS = 12
OUTCOME_MONTHS = 6
HALF_LIFE_MONTHS = 24
"""Half-life of a training example's weight, measured from the latest example."""


def build_branch_snapshots(sales: DataFrame, as_of_month: int) -> DataFrame:
    """Build activity features and a lapse label for each cutoff month and branch with sales in the trailing year.

    The cutoffs are ``as_of_month`` and every six months before it, as far back as there are sales. ``lapsed``
    is true if the branch sold nothing in the six months after the cutoff. No other column uses later data.
    """
    monthly_sales = (
        sales.filter(isnotnull("branch_id") & has_month() & has_units_sold())
        .groupBy("branch_id", sale_month_number().alias("month_no"))
        .agg(row_count())
    )
    age = col("cutoff") - col("month_no")
    is_past = age >= 0
    min_cutoff = col("month_no") - OUTCOME_MONTHS
    max_cutoff = col("month_no") + ACTIVE_MONTHS - 1
    cutoffs = sequence(
        min_cutoff + pmod(as_of_month - min_cutoff, lit(OUTCOME_MONTHS)),
        max_cutoff,
        lit(OUTCOME_MONTHS),
    )
    return (
        monthly_sales.withColumn("cutoff", explode(cutoffs))
        .filter(col("cutoff") <= as_of_month)
        .groupBy("branch_id", "cutoff")
        .agg(
            F.min(when(is_past, age)).cast("int").alias("idle_months"),
            (F.max(age) + 1).alias("known_months"),
            count_if(is_past).alias("selling_months"),
            F.sum(when(is_past, col("row_count"))).alias("sales"),
            every(is_past).alias("lapsed"),
        )
        .filter(col("selling_months") > 0)
    )


def predict_lapse_risk(sales: DataFrame, year: int, month: int) -> DataFrame:
    """Predict each active branch's ``risk`` of selling nothing in the six months after ``year`` and ``month``.

    The model is trained on all earlier cutoffs, whose outcomes were known by then, so later sales affect
    only the ``lapsed`` column, which is included for evaluation.
    """
    as_of_month = month_number(year, month)
    snapshots = materialise(build_branch_snapshots(sales, as_of_month)).withColumn(
        "features", _build_features()
    )
    training = snapshots.filter(col("cutoff") < as_of_month)
    current = snapshots.filter(col("cutoff") == as_of_month)

    example_count, lapse_count, latest_cutoff = training.agg(
        row_count(), count_if("lapsed"), F.max("cutoff")
    ).first()
    if 0 < lapse_count < example_count:
        weight = F.pow(lit(0.5), (latest_cutoff - col("cutoff")) / HALF_LIFE_MONTHS)
        labelled = training.withColumns(
            {"label": col("lapsed").cast("double"), "weight": weight}
        )
        model = LogisticRegression(
            weightCol="weight", regParam=0.001, maxIter=50, tol=1e-4
        ).fit(labelled)
        scored = model.transform(current).withColumn(
            "risk", vector_to_array("probability")[1]
        )
    else:
        # Fitting needs both classes, so fall back to the smoothed lapse rate, compounded over idle months.
        base_rate = (lapse_count + 1) / (example_count + 2)
        scored = current.withColumn(
            "risk", 1 - F.pow(lit(1 - base_rate), col("idle_months") + 1)
        )
    return scored.select("branch_id", "idle_months", "lapsed", "risk")


def _build_features() -> Column:
    """Build the feature vector, including sales missed while idle, as inactivity matters more at a busy branch."""
    idle_months = col("idle_months")
    monthly_sales = col("sales") / (col("known_months") - idle_months + 1)
    features = [
        idle_months,
        idle_months == 0,
        log1p(monthly_sales * idle_months),
        log("sales"),
        col("selling_months"),
    ]
    return array_to_vector(array(*[feature.cast("double") for feature in features]))
