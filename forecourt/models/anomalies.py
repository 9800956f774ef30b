"""Weekly anomaly detection for dealer volume, price and model mix.

Each week is compared with the same dealer's other weeks, and each score is scaled by that dealer's typical
dispersion. All three are therefore approximate z-scores, for large and small dealers alike. Baselines use
medians, which are robust to anomalous weeks; the scored week's own deviation is not dampened.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    log,
    median,
    nullif,
    percentile_approx,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from forecourt.functions.dates import sale_date, week_start
from forecourt.functions.sales import (
    has_price,
    model_category,
    revenue_per_unit,
    row_count,
    sum_or_zero,
)
from forecourt.operators.joins import lookup, materialize_for_size_estimate
from forecourt.operators.merge import union_by_name
from forecourt.operators.ranking import running_totals
from forecourt.operators.sizing import small_tasks
from forecourt.runtime.scratch import materialise

ALERT_SCORE = 4.0
UNKNOWN_DATE = date(1900, 1, 1)
"""The placeholder that the source writes when the sale date is unknown."""

_PRIOR_SALES = 10
_PRIOR_WEEKS = 4
# The median absolute standard normal score, and the approximate median of the maximum over a few dozen categories.
_MEDIAN_SCORE, _MEDIAN_LARGEST_SCORE = 0.6745, 2.0
# Counts below this are too coarse to estimate a dealer's dispersion.
_MIN_STABLE_SALES = 3
_MIN_PRICE_SPREAD = 1e-3
# Weekly totals compress well, and one task holds them in several sorts at once.
_SHUFFLE_BYTES_PER_TASK = 4 << 20
_DEALER_WEEK_KEYS = ["dealer_id", "week_start"]


class _Period(NamedTuple):
    """A dealer's ``sales`` and the total ``market`` sales over the same weeks."""

    sales: Column
    market: Column


def score_dealer_weeks(
    sales: DataFrame, alert_threshold: float = ALERT_SCORE, window_weeks: int = 26
) -> DataFrame:
    """Return anomaly scores for each dealer-week with sales and each run of consecutive ``weeks`` without any.

    ``volume_score`` compares the dealer's market share with that in the ``window_weeks`` on either side, so
    seasonality and trends raise no alert, and inactivity scores higher the longer it lasts. ``price_score``
    compares the week's median price with the dealer's baseline. Both are negative when below the baseline.
    ``mix_score`` measures the most over-represented category, ``unusual_category``. ``anomaly_score`` is the
    largest absolute score, ``main_signal`` names it, and ``is_alert`` is true if it reaches ``alert_threshold``.
    Sales without a dealer or a known, valid date are excluded.
    """
    with small_tasks(sales, shuffle_bytes=_SHUFFLE_BYTES_PER_TASK):
        return materialise(_compute_weekly_scores(sales, alert_threshold, window_weeks))


def _compute_weekly_scores(
    sales: DataFrame, alert_threshold: float, window_weeks: int
) -> DataFrame:
    dated_sales = sales.withColumn(
        "week_start", week_start(nullif(sale_date(), lit(UNKNOWN_DATE)))
    ).dropna(subset=_DEALER_WEEK_KEYS)
    dealer_weeks = _with_price_scores(
        materialise(
            _aggregate_weekly_prices(dated_sales).join(
                _compute_mix_scores(dated_sales), _DEALER_WEEK_KEYS
            )
        )
    )
    scored = _with_volume_scores(
        _with_inactive_periods(dealer_weeks, window_weeks)
    ).fillna(0, ["price_score", "mix_score"])

    signals = [
        struct(F.abs(f"{name}_score").alias("size"), lit(name).alias("name"))
        for name in ("volume", "price", "mix")
    ]
    strongest = greatest(*signals)
    return scored.select(
        *_DEALER_WEEK_KEYS,
        "weeks",
        col("sales").alias("row_count"),
        "expected_rows",
        "volume_score",
        "price_score",
        "mix_score",
        "unusual_category",
        strongest["size"].alias("anomaly_score"),
        strongest["name"].alias("main_signal"),
        (strongest["size"] >= alert_threshold).alias("is_alert"),
    )


def _over_dealer_window(aggregate: Column) -> Column:
    """Apply ``aggregate`` per dealer. Rows are weekly totals, so window size is bounded by weeks, not sales volume."""
    return aggregate.over(Window.partitionBy("dealer_id"))


def _dealer_dispersion(score: Column, expected_median: float = _MEDIAN_SCORE) -> Column:
    """Return a dealer's observed-to-expected dispersion ratio, floored at 1 and shrunk towards 1 for short histories."""
    week_count = _over_dealer_window(count(score))
    dispersion = _over_dealer_window(median(F.abs(score))) / expected_median
    return greatest(
        (week_count * dispersion + _PRIOR_WEEKS) / (week_count + _PRIOR_WEEKS), lit(1.0)
    )


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance, whose signed square root is approximately normal even for small counts."""
    return greatest(
        2
        * (
            when(observed > 0, observed * log(observed / expected)).otherwise(0)
            - observed
            + expected
        ),
        lit(0.0),
    )


def _aggregate_weekly_prices(dated_sales: DataFrame) -> DataFrame:
    """Compute sale counts and the median log-price residual against the market for each dealer and week."""
    priced = dated_sales.withColumn(
        "log_price", when(has_price(), log(revenue_per_unit()))
    )
    model_year_keys = ["model_id", "sale_year"]
    medians = priced.groupBy(model_year_keys).agg(
        percentile_approx("log_price", 0.5, 1000).alias("median")
    )
    residual = col("log_price") - col("median")
    by_week = lookup(
        priced, materialize_for_size_estimate(medians), model_year_keys
    ).groupBy(_DEALER_WEEK_KEYS)
    return by_week.agg(
        row_count("sales"),
        count(residual).alias("priced"),
        percentile_approx(residual, 0.5).alias("gap"),
    )


def _with_price_scores(dealer_weeks: DataFrame) -> DataFrame:
    deviations = dealer_weeks.withColumn(
        "deviation", (col("gap") - _over_dealer_window(median("gap"))) * sqrt("priced")
    )
    median_abs_deviation = (
        deviations.filter("deviation != 0")
        .agg(percentile_approx(F.abs("deviation"), 0.5))
        .first()[0]
    )
    score = col("deviation") / max(
        (median_abs_deviation or 0) / _MEDIAN_SCORE, _MIN_PRICE_SPREAD
    )
    return deviations.withColumn("price_score", score / _dealer_dispersion(score))


def _compute_mix_scores(dated_sales: DataFrame) -> DataFrame:
    """For each dealer and week, score the category that most exceeds its share in the dealer's other weeks.

    That share is smoothed with a market prior worth a few sales. When a category is in demand across the
    market, such as after its launch, its expected count for that week is scaled up accordingly.
    """
    category_counts = materialise(
        dated_sales.groupBy(*_DEALER_WEEK_KEYS, model_category().alias("category")).agg(
            row_count("sales")
        )
    )
    total_sales = F.sum("sales")
    observed = col("sales")
    market = (
        category_counts.groupBy("week_start", "category")
        .agg(total_sales.alias("sales"))
        .withColumn(
            "market_share",
            total_sales.over(Window.partitionBy("category"))
            / category_counts.agg(total_sales).scalar(),
        )
        .withColumn(
            "demand",
            observed
            / total_sales.over(Window.partitionBy("week_start"))
            / col("market_share"),
        )
        .drop("sales")
    )
    week_sales = total_sales.over(Window.partitionBy(_DEALER_WEEK_KEYS))
    baseline_sales = (
        total_sales.over(Window.partitionBy("dealer_id", "category"))
        - observed
        + _PRIOR_SALES * col("market_share")
    )
    score = when(
        observed > col("expected"), sqrt(_poisson_deviance(observed, col("expected")))
    ).otherwise(0)
    top_category = F.max(struct(score.alias("score"), "category"))
    return (
        lookup(
            category_counts,
            materialize_for_size_estimate(market),
            ["week_start", "category"],
            null_safe=True,
        )
        .withColumn("dealer_sales", _over_dealer_window(total_sales))
        .withColumn(
            "usual",
            week_sales
            * baseline_sales
            / (col("dealer_sales") - week_sales + _PRIOR_SALES),
        )
        .withColumn("expected", col("usual") * greatest("demand", lit(1.0)))
        .groupBy(_DEALER_WEEK_KEYS)
        .agg(
            top_category["score"].alias("mix_score"),
            top_category["category"].alias("unusual_category"),
        )
        .withColumn(
            "mix_score",
            col("mix_score")
            / _dealer_dispersion(col("mix_score"), _MEDIAN_LARGEST_SCORE),
        )
    )


def _aggregate_market_weeks(dealer_weeks: DataFrame, window_weeks: int) -> DataFrame:
    """Compute market sales for each week and the windows before and after it, plus a running total."""
    offset, sales = col("step"), col("sales")
    conditions = {
        "market": offset == 0,
        "market_before": offset > 0,
        "market_after": offset < 0,
    }
    market = (
        dealer_weeks.groupBy("week_start")
        .agg(F.sum("sales").alias("sales"))
        .withColumn("step", explode(sequence(lit(-window_weeks), lit(window_weeks))))
        .groupBy(date_add("week_start", 7 * offset).alias("week_start"))
        .agg(
            *[
                sum_or_zero(when(condition, sales)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return running_totals(
        market.filter("market > 0"), ["week_start"], {"market_so_far": col("market")}
    )


def _with_inactive_periods(dealer_weeks: DataFrame, window_weeks: int) -> DataFrame:
    """Add preceding and following sales totals to each week, and an equivalent row for each inactive period.

    An inactive period lasts until the dealer's next sale, or through the market's last week if there is none.
    """
    market = materialise(_aggregate_market_weeks(dealer_weeks, window_weeks))
    end_day, market_total = market.agg(
        unix_date(F.max("week_start")) + 7, F.sum("market")
    ).first()
    dealer_window = Window.partitionBy("dealer_id").orderBy("day")
    window_days = 7 * window_weeks
    active_weeks = materialise(
        lookup(dealer_weeks, market, "week_start")
        .withColumns({"day": unix_date("week_start"), "weeks": lit(1)})
        .withColumn(
            "sales_before",
            F.sum("sales").over(dealer_window.rangeBetween(-window_days, 0))
            - col("sales"),
        )
        .withColumn(
            "sales_after",
            F.sum("sales").over(dealer_window.rangeBetween(0, window_days))
            - col("sales"),
        )
    )

    def lead_or_default(expression: str, default: int | None) -> Column:
        return coalesce(lead(expr(expression)).over(dealer_window), lit(default))

    inactive_periods = active_weeks.select(
        "dealer_id",
        date_add("week_start", 7).alias("week_start"),
        ((lead_or_default("day", end_day) - col("day")) / 7 - 1)
        .cast("int")
        .alias("weeks"),
        lit(0).alias("sales"),
        (
            lead_or_default("market_so_far - market", market_total)
            - col("market_so_far")
        ).alias("market"),
        *[
            expr(f"{name}_before + {name}").alias(f"{name}_before")
            for name in _Period._fields
        ],
        *[
            lead_or_default(f"{name}_after + {name}", 0).alias(f"{name}_after")
            for name in _Period._fields
        ],
    )
    return union_by_name([active_weeks, inactive_periods.filter("market > 0")])


def _share_score(period: _Period, baseline: _Period) -> Column:
    """Return the signed root deviance of market share in ``period`` versus ``baseline``, or null without a baseline."""
    pooled_share = (period.sales + baseline.sales) / (period.market + baseline.market)
    deviance = _poisson_deviance(
        period.sales, pooled_share * period.market
    ) + _poisson_deviance(baseline.sales, pooled_share * baseline.market)
    return when(
        baseline.market > 0,
        signum(period.sales - pooled_share * period.market) * sqrt(deviance),
    )


def _with_volume_scores(periods: DataFrame) -> DataFrame:
    """Score volume against both adjacent windows, so that openings and weeks next to inactivity are not flagged."""
    current, before, after = (
        _Period(col(f"sales{suffix}"), col(f"market{suffix}"))
        for suffix in ("", "_before", "_after")
    )
    baseline = _Period(before.sales + after.sales, before.market + after.market)
    scores = [_share_score(current, before), _share_score(current, after)]
    zero = lit(0.0)
    conservative_score = greatest(least(*scores), zero) + least(greatest(*scores), zero)
    is_stable = col("expected_rows") >= _MIN_STABLE_SALES * col("weeks")
    return (
        periods.withColumn(
            "expected_rows",
            coalesce(current.market * try_divide(*baseline), current.sales),
        )
        .withColumn("steady_score", when(is_stable, _share_score(current, baseline)))
        .withColumn(
            "volume_score", conservative_score / _dealer_dispersion(col("steady_score"))
        )
    )
