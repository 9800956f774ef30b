"""Tests that models beat simple baselines on holdout data, avoid data leakage and detect injected patterns."""

from __future__ import annotations

from datetime import date, timedelta
from operator import itemgetter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from forecourt.models.anomalies import score_dealer_weeks
from forecourt.models.demand import forecast_demand, forecast_market
from forecourt.models.lapse import predict_lapse_risk
from forecourt.models.prices import PriceModel, dealer_price_factors
from forecourt.models.recommendations import recommend_models
from forecourt.queries import models
from forecourt.sources.snapshot import Snapshot
from tests.support import create_df, make_sale, create_sales_df

CUTOFF = 2024 * 12 + 6


@pytest.fixture(scope="module")
def folder(sample_tables) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="module")
def sold(folder) -> pd.DataFrame:
    """Load sample sales for the baselines, excluding returns. ``age`` is the number of months before June 2024."""
    sales_pdf = pd.read_parquet(f"{folder}/car_source.parquet").query("units_sold > 0")
    return sales_pdf.assign(
        category=sales_pdf.model_id.str.split("-").str[0],
        age=(CUTOFF - sales_pdf.sale_year * 12 - sales_pdf.sale_month).where(
            sales_pdf.sale_month.between(1, 12)
        ),
    )


@pytest.fixture(scope="module")
def sales_up_to_cutoff(spark, folder):
    return (
        Snapshot(spark, folder)
        .sales()
        .where(col("sale_year") * 12 + col("sale_month") <= CUTOFF)
    )


def test_price_predictions_beat_per_model_mean_baseline(spark, folder, sold):
    priced_pdf = sold.dropna(subset=["dealer_id", "model_id"]).query("revenue > 0")
    priced_pdf = priced_pdf.assign(
        log_price=np.log(priced_pdf.revenue / priced_pdf.units_sold)
    )
    train_pdf = priced_pdf.query("sale_year < 2024")
    test_pdf = priced_pdf.query("sale_year == 2024")
    predictions_pdf = models.unit_price_prediction(spark, folder).toPandas()
    eval_pdf = test_pdf.merge(
        predictions_pdf, on=["dealer_id", "model_id"], validate="many_to_one"
    )
    baseline = eval_pdf.model_id.map(
        train_pdf.groupby("model_id").log_price.mean()
    ).fillna(train_pdf.log_price.mean())

    assert len(eval_pdf) == len(test_pdf) == predictions_pdf.test_rows.sum()
    error = (np.log(eval_pdf.predicted_price) - eval_pdf.log_price).abs().median()
    assert error < (baseline - eval_pdf.log_price).abs().median()


def test_price_model_fits_trend_and_ignores_outliers_and_future_sales(spark):
    history = [
        make_sale(sale_year=2021 + i, revenue=price)
        for i, price in enumerate([1000, 1100, 1210])
    ] * 3
    ignored_sales = [
        make_sale(sale_year=2023, revenue=121_000),
        make_sale(sale_year=2024, revenue=2000),
        make_sale(units_sold=0),
    ]
    model = PriceModel.fit(create_sales_df(spark, *history, *ignored_sales), 2024)
    inputs = [
        ("DL1", "Van-M1"),
        ("unseen", "Van-M1"),
        ("DL1", "Van-M2"),
        ("DL1", "unseen"),
    ]
    predictions = model.predict(
        create_df(spark, inputs, "dealer_id string, model_id string")
    ).collect()
    assert [row.predicted_price for row in predictions] == pytest.approx([1331] * 4)


def test_price_trend_includes_oldest_year_but_ignores_placeholder_year(spark):
    def predict_price(*old_sales) -> float:
        sales_df = create_sales_df(
            spark,
            *old_sales,
            *[make_sale(sale_year=year) for year in range(2015, 2024)],
        )
        return (
            PriceModel.fit(sales_df, 2024)
            .predict(create_sales_df(spark, make_sale()))
            .first()
            .predicted_price
        )

    assert predict_price(make_sale(sale_year=2014, revenue=600)) > 1010
    assert predict_price(
        *[make_sale(sale_year=1900, revenue=600)] * 3
    ) == pytest.approx(1000)


def test_dealer_price_factors_control_for_model_mix(spark, large_tables):
    prices = {
        ("plain", "cheap"): [100],
        ("plain", "dear"): [1000] * 3,
        ("high", "cheap"): [120] * 3,
    }
    prices["high", "dear"] = [1200]
    sales = [
        make_sale(dealer_id=key[0], model_id=key[1], revenue=price)
        for key in prices
        for price in prices[key]
    ]
    factors = {
        row.dealer_id: row.price_factor
        for row in dealer_price_factors(create_sales_df(spark, *sales)).collect()
    }
    assert factors["high"] / factors["plain"] == pytest.approx(1.2, rel=1e-4)


def test_forecast_beats_prior_year_mean_without_leakage(
    spark, folder, sold, sales_up_to_cutoff
):
    key_cols = ["model_category", "sale_month"]
    forecasts_pdf = (
        models.category_demand_forecast(spark, folder)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    actual_units = (
        sold.query("-6 <= age < 0").groupby(["category", "sale_month"]).units_sold.sum()
    )
    prior_year_mean = (
        sold.query("0 <= age < 12").groupby("category").units_sold.sum() / 12
    )
    baseline = [prior_year_mean.get(category, 0) for category, _ in forecasts_pdf.index]

    assert len(forecasts_pdf) == 6 * sold.query("age >= 0").category.nunique()
    assert forecasts_pdf.actual_units.tolist() == [
        actual_units.get(key, 0) for key in forecasts_pdf.index
    ]
    error = (forecasts_pdf.actual_units - forecasts_pdf.forecast_units).abs().sum()
    assert error < (forecasts_pdf.actual_units - baseline).abs().sum()
    cutoff_forecasts_pdf = (
        forecast_demand(sales_up_to_cutoff, 2024, 6)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert cutoff_forecasts_pdf.forecast_units.tolist() == pytest.approx(
        forecasts_pdf.forecast_units.tolist()
    )


def test_forecast_includes_oldest_month(spark):
    def forecast_next_month(oldest_units: int) -> float:
        sales = [
            make_sale(sale_year=year, sale_month=month)
            for year in range(2019, 2024)
            for month in range(1, 13)
        ]
        history_df = create_sales_df(
            spark,
            *sales,
            make_sale(sale_year=2018, sale_month=1, units_sold=oldest_units),
        )
        return forecast_demand(history_df, 2023, 12, horizon=1).first().forecast_units

    assert forecast_next_month(1) == pytest.approx(1) and forecast_next_month(2) > 1.001


def test_market_forecast_extrapolates_sustained_steep_growth():
    units_by_age = {age: round(10**6 * 0.5 ** (age / 12)) for age in range(48)}
    assert forecast_market(units_by_age)[-1] == pytest.approx(2 * 10**6, rel=0.03)


def test_lapse_risk_includes_oldest_sales(spark):
    def predict_risk(*old_sales) -> float:
        monthly_sales = [
            make_sale(sale_year=year, sale_month=month)
            for year in range(2020, 2025)
            for month in range(1, 13)
        ]
        sales_df = create_sales_df(
            spark,
            *old_sales,
            *monthly_sales,
            make_sale(branch_id="gone", sale_year=2022),
        )
        return predict_lapse_risk(sales_df, 2024, 6).first().risk

    assert (
        predict_risk(
            *[
                make_sale(branch_id="old", sale_year=2017, sale_month=month)
                for month in range(1, 13)
            ]
        )
        > 2 * predict_risk()
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_lapse_risk_beats_idle_months_auc_without_leakage(
    spark, folder, sold, sales_up_to_cutoff
):
    risks_pdf = (
        models.branch_lapse_risk(spark, folder)
        .toPandas()
        .set_index("branch_id")
        .sort_index()
    )

    assert (
        risks_pdf.idle_months.to_dict()
        == sold.query("0 <= age < 12").groupby("branch_id").age.min().to_dict()
    )
    assert (
        risks_pdf.lapsed.tolist()
        == (~risks_pdf.index.isin(sold.query("-6 <= age < 0").branch_id)).tolist()
    )
    assert risks_pdf.risk.between(0, 1).all()
    assert area_under_roc(risks_pdf.risk, risks_pdf.lapsed) > area_under_roc(
        risks_pdf.idle_months, risks_pdf.lapsed
    )
    cutoff_risks_pdf = (
        predict_lapse_risk(sales_up_to_cutoff, 2024, 6)
        .toPandas()
        .set_index("branch_id")
        .sort_index()
    )
    assert cutoff_risks_pdf.risk.tolist() == pytest.approx(risks_pdf.risk.tolist())


def test_recommendations_beat_popularity_baseline_without_leakage(spark, folder, sold):
    valid_pdf = sold.dropna(subset=["branch_id", "model_id"])
    models_by_branch = (
        valid_pdf.query("sale_year < 2024").groupby("branch_id").model_id.agg(set)
    )
    holdout_pairs = set(
        valid_pdf.query("sale_year == 2024")[["branch_id", "model_id"]].itertuples(
            index=False
        )
    )
    branch_counts = models_by_branch.explode().value_counts()
    popular_models = sorted(
        branch_counts.index, key=lambda model: (-branch_counts[model], model)
    )
    baseline = {
        (branch, model)
        for branch, sold_models in models_by_branch.items()
        for model in [m for m in popular_models if m not in sold_models][:5]
    }
    rows = sorted(models.branch_model_recommendations(spark, folder).collect())
    recommended_pairs = {(row.branch_id, row.model_id) for row in rows}

    assert [row[:2] for row in rows] == [
        (branch, rank)
        for branch in sorted(models_by_branch.index)
        for rank in range(1, 6)
    ]
    assert len(recommended_pairs) == len(rows) and not any(
        model in models_by_branch[branch] for branch, model in recommended_pairs
    )
    assert all(
        row.score <= prev_row.score
        for prev_row, row in zip(rows, rows[1:])
        if row.rank_no > 1
    )
    assert len(recommended_pairs & holdout_pairs) > len(baseline & holdout_pairs)
    cutoff_recommendations_df = recommend_models(
        Snapshot(spark, folder).sales().where("sale_year < 2024"), 2024
    )
    assert sorted(cutoff_recommendations_df.collect()) == rows


def test_segments_are_compact_and_assign_dealers_to_nearest_centroid(
    spark, folder, sold
):
    units_pdf = sold.pivot_table(
        "units_sold", "dealer_id", "category", aggfunc="sum", fill_value=0
    )
    shares_pdf = units_pdf.div(units_pdf.sum(axis=1), axis=0)
    segments_pdf = (
        models.dealer_segments(spark, folder)
        .toPandas()
        .set_index("dealer_id")
        .sort_index()
    )
    centroids_pdf = shares_pdf.groupby(segments_pdf.segment).mean()
    distances = np.linalg.norm(
        shares_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )

    assert segments_pdf.units_sold.to_dict() == units_pdf.sum(axis=1).to_dict()
    assert centroids_pdf.index.tolist() == [0, 1, 2, 3, 4]
    assert segments_pdf.distance.tolist() == pytest.approx(
        distances[range(len(segments_pdf)), segments_pdf.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.97
    assert (segments_pdf.distance**2).sum() <= 0.8 * (
        (shares_pdf - shares_pdf.mean()) ** 2
    ).to_numpy().sum()


def test_alerts_only_on_injected_anomalies_with_correct_signal(spark):
    rng, first_monday = Random(1), date(2023, 1, 2)
    expected_alerts = {
        ("DL0", 10): "volume",
        ("DL1", 15): "price",
        ("DL2", 20): "mix",
        ("DL3", 25): "volume",
    }
    sales = []
    for dealer, week in ((f"DL{i}", week) for i in range(20) for week in range(30)):
        day = first_monday + timedelta(weeks=week)
        for i in range({("DL0", 10): 60, ("DL3", 25): 0}.get((dealer, week), 16)):
            price = int(
                rng.uniform(980, 1020) * (1.3 if (dealer, week) == ("DL1", 15) else 1)
            )
            model = "Cab-M2" if (dealer, week) == ("DL2", 20) or i == 0 else "Van-M1"
            sales.append(
                make_sale(
                    dealer_id=dealer,
                    model_id=model,
                    revenue=price,
                    sale_month=day.month,
                    sale_day=day.day,
                )
            )
    edge_cases = [
        make_sale(dealer_id=None),
        make_sale(sale_day=31),
        make_sale(revenue=None),
        make_sale(units_sold=-1, revenue=-1000),
    ]

    alerts = (
        score_dealer_weeks(create_sales_df(spark, *sales, *edge_cases))
        .where("is_alert")
        .collect()
    )
    assert {
        (row.dealer_id, (row.week_start - first_monday).days // 7): row.main_signal
        for row in alerts
    } == expected_alerts


def make_weekly_sales(dealer: str, counts, **overrides) -> list[dict]:
    """Generate ``counts[n]`` sales for the n-th week of 2023."""
    days = [
        date(2023, 1, 2) + timedelta(weeks=week)
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    return [
        make_sale(dealer_id=dealer, sale_month=day.month, sale_day=day.day, **overrides)
        for day in days
    ]


def test_anomaly_scores_scale_with_inactivity_and_price_deviation_and_skip_placeholder_dates(
    spark,
):
    sales = make_weekly_sales("market", [60] * 40) + [
        make_sale(dealer_id="short", sale_year=1900, sale_month=1, sale_day=1)
    ]
    sales += make_weekly_sales("short", [5] * 15 + [0] + [5] * 24) + make_weekly_sales(
        "long", [5] * 15 + [0] * 10 + [5] * 15
    )
    for dealer, revenue in [("dear", 1650), ("absurd", 100_000)]:
        sales += make_weekly_sales(dealer, [0] + [3] * 39) + make_weekly_sales(
            dealer, [3], revenue=revenue
        )
    noisy_sales = [
        row | {"revenue": row["revenue"] + i * 37 % 41} for i, row in enumerate(sales)
    ]
    scores = sorted(
        score_dealer_weeks(create_sales_df(spark, *noisy_sales)).collect(),
        key=lambda row: row.anomaly_score,
    )
    top_anomalies = {row.dealer_id: row for row in scores}

    assert (top_anomalies["short"].weeks, top_anomalies["long"].weeks) == (1, 10)
    assert (
        top_anomalies["long"].volume_score < 2 * top_anomalies["short"].volume_score < 0
    )
    assert (
        top_anomalies["absurd"].price_score > 5 * top_anomalies["dear"].price_score > 0
    )
    assert min(row.week_start for row in scores).year == 2023


def test_false_positive_rate_is_low_for_large_and_small_dealers(spark):
    rng, sales = np.random.default_rng(1), []
    for size, mean in [("small", 2), ("large", 80)]:
        for i in range(12):
            sales += make_weekly_sales(
                f"{size}{i}", rng.poisson(mean * rng.lognormal(0, 0.3, 50))
            )
    price_levels = {
        key: rng.lognormal(0, 0.02)
        for key in map(itemgetter("dealer_id", "sale_month", "sale_day"), sales)
    }
    for row in sales:
        price_level = price_levels[row["dealer_id"], row["sale_month"], row["sale_day"]]
        row.update(
            revenue=int(1000 * price_level * rng.lognormal(0, 0.05)),
            model_id=f"C{rng.integers(8)}-M",
        )

    scores_pdf = score_dealer_weeks(create_sales_df(spark, *sales)).toPandas()
    assert scores_pdf.groupby(scores_pdf.dealer_id.str[:5]).is_alert.mean().max() < 0.01
