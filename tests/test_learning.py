"""Tests for the ML models: accuracy on holdout and synthetic data, data leakage, and robustness to edge cases."""

import math
import random
import time
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from chainmart.learning.attribution import attribute_sales, marketing_sales_attribution
from chainmart.learning.delivery_risk import (
    label_late_shipments,
    late_delivery_risk,
    score_shipments,
    train_risk_model,
)
from chainmart.learning.demand import forecast_demand, pos_demand_forecast
from chainmart.learning.response_fit import PRIOR_WEEKS, solve_nonnegative_ridge
from chainmart.models.catalog import Models
from chainmart.plain_sql import expand_query
from chainmart.session import materialize, create_summary_df
from tests.comparing import assert_matches_sql, assert_same_rows

POS_SCHEMA = "retailer_id string, product_sku string, week_start_date date, pos_units decimal(18,4)"
RESULTS_SCHEMA = "campaign_id string, performance_date date, platform string, spend decimal(18,4), currency string"


def test_forecast_beats_naive_baseline(spark, sample_build):
    rows = (
        pos_demand_forecast(spark, sample_build.warehouse.path)
        .dropna(subset="actual_units")
        .collect()
    )
    assert len(rows) >= 400
    absolute_error = sum(
        abs(row.forecast_units - float(row.actual_units)) for row in rows
    )
    assert absolute_error < 0.8 * float(
        sum(abs(row.naive_units - row.actual_units) for row in rows)
    )


def test_forecast_covers_active_series_without_data_leakage(spark):
    cutoff = date(2025, 11, 3)

    def make_pos_row(retailer, days_ago, units):
        return (
            retailer,
            "P",
            cutoff - timedelta(days=days_ago),
            None if units is None else Decimal(units),
        )

    history = [
        make_pos_row("just active", 56, 8),
        make_pos_row("just active", 700_000, 3),
        make_pos_row("delisted", 57, 9),
        make_pos_row("delisted", 7, None),
        make_pos_row("returns only", 7, -4),
        make_pos_row(None, 7, 5),
    ]
    future = [make_pos_row("just active", 0, 1000), make_pos_row("new", -7, 2)]
    history_only_df = forecast_demand(
        create_summary_df(spark, history, POS_SCHEMA), cutoff
    )
    with_future_df = forecast_demand(
        create_summary_df(spark, history + future, POS_SCHEMA), cutoff
    )
    assert_same_rows(
        history_only_df.drop("actual_units").collect(),
        with_future_df.drop("actual_units").collect(),
    )
    assert all(0 <= row.forecast_units < math.inf for row in history_only_df.collect())

    expected = [
        (
            retailer,
            "P",
            cutoff + timedelta(weeks=horizon),
            naive,
            1000 if (naive, horizon) == (8, 0) else None,
        )
        for retailer, naive in [("just active", 8), ("returns only", -4)]
        for horizon in range(4)
    ]
    assert_same_rows(with_future_df.drop("forecast_units").collect(), expected)


def test_forecast_is_robust_to_extreme_outlier(spark):
    cutoff = date(2025, 11, 3)
    pos_rows = [
        (
            f"R{retailer}",
            "P",
            cutoff - timedelta(weeks=weeks_ago),
            Decimal(10**12 if (retailer, weeks_ago) == (0, 20) else 50),
        )
        for retailer in range(50)
        for weeks_ago in range(1, 30)
    ]
    forecasts = forecast_demand(
        create_summary_df(spark, pos_rows, POS_SCHEMA), cutoff
    ).collect()
    assert all(40 < row.forecast_units < 200 for row in forecasts)


def test_forecast_preserves_mean_of_intermittent_demand(spark):
    cutoff = date(2025, 11, 3)
    pos_rows = [
        (
            f"R{retailer}",
            "P",
            cutoff - timedelta(weeks=weeks_ago),
            Decimal(100 if (weeks_ago + retailer) % 4 == 0 else 0),
        )
        for retailer in range(8)
        for weeks_ago in range(1, 5 if retailer < 4 else 25)
    ]
    forecasts = forecast_demand(
        create_summary_df(spark, pos_rows, POS_SCHEMA), cutoff
    ).collect()
    assert fmean(row.forecast_units for row in forecasts) == pytest.approx(25)


def test_delivery_risk_model_beats_base_rate_and_can_be_reloaded(
    spark, sample_build, tmp_path
):
    models = Models(spark, sample_build.warehouse.path)
    scored_df = late_delivery_risk(
        spark, sample_build.warehouse.path, str(tmp_path / "model")
    )
    holdout_rows = scored_df.dropna(subset="was_late").collect()
    labeled_df = label_late_shipments(
        models["fact_shipment_fulfillment"], models["dim_carriers"]
    )
    base_rate = (
        labeled_df.filter("delivered_ts < '2025-07-01'")
        .selectExpr("avg(int(was_late))")
        .first()[0]
    )
    assert len(holdout_rows) >= 500
    brier_score = fmean(
        (row.late_probability - row.was_late) ** 2 for row in holdout_rows
    )
    assert brier_score < 0.85 * fmean(
        (base_rate - row.was_late) ** 2 for row in holdout_rows
    )

    at_dispatch_df = (
        models["stg_shipments"]
        .drop("delivery_date", "shipment_status")
        .join(scored_df, "shipment_id", "semi")
    )
    rescored_df = score_shipments(
        at_dispatch_df, PipelineModel.load(str(tmp_path / "model"))
    )
    assert_same_rows(
        *[
            df.select("shipment_id", "late_probability").collect()
            for df in (rescored_df, scored_df)
        ]
    )


def test_delivery_risk_scores_every_contracted_shipment(spark, hostile_dir):
    scored_df = late_delivery_risk(spark, hostile_dir, cutoff=date(2025, 12, 1))
    expected_sql = """
        SELECT
            shipment_id, carrier_id,
            if(fulfillment_duration_days >= 0, fulfillment_duration_days > days, NULL) AS was_late
        FROM fact_shipment_fulfillment
        JOIN (SELECT carrier_id, max(contracted_transit_days) AS days FROM dim_carriers GROUP BY ALL) USING (carrier_id)
        WHERE shipment_id IS NOT NULL AND days IS NOT NULL AND ship_date >= DATE '2025-12-01'
    """
    assert_matches_sql(
        scored_df.drop("late_probability"), expand_query(expected_sql), hostile_dir
    )
    assert all(0 < row.late_probability < 1 for row in scored_df.collect())


def test_training_excludes_shipments_in_transit_at_cutoff(spark, hostile_dir):
    models = Models(spark, hostile_dir)
    labeled_df = label_late_shipments(
        models["fact_shipment_fulfillment"], models["dim_carriers"]
    )
    in_transit_df = materialize(
        labeled_df.filter("ship_date < '2025-12-01' AND delivered_ts >= '2025-12-01'")
    )
    scores = score_shipments(
        in_transit_df, train_risk_model(in_transit_df, date(2025, 12, 1))
    ).collect()
    assert scores and all(row.late_probability == pytest.approx(0.5) for row in scores)


def test_attribution_recovers_simulated_effects(spark):
    """Simulate sales with a year-end peak: one platform causes lift, while the other only coincides with the peak."""
    rng = random.Random(0)
    week_starts = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(52)]
    pos_rows = []
    performance_rows = []
    true_incremental_units = 0.0
    for product_index in range(40):
        sku, start_week = f"P{product_index}", rng.randrange(45)
        weekly_spend = {
            week: rng.choice([20, 100, 180])
            for week in range(start_week, start_week + 4)
        }
        performance_rows += [
            (sku, week_starts[week], "Works", Decimal(amount), "USD")
            for week, amount in weekly_spend.items()
        ]
        if product_index < 12:
            performance_rows += [
                (sku, week_starts[week], "Idle", Decimal(100), "USD")
                for week in range(46, 50)
            ]
        base_demand, adstock = rng.uniform(200, 900), 0.0
        for week, week_start in enumerate(week_starts):
            adstock = weekly_spend.get(week, 0) / 100 + 0.3 * adstock
            baseline = base_demand * (2 if 46 <= week < 50 else 1)
            incremental_units = baseline * 0.8 * adstock / (adstock + 1)
            true_incremental_units += incremental_units
            pos_rows += [
                (
                    f"R{retailer}",
                    sku,
                    week_start,
                    Decimal(
                        round((baseline + incremental_units) / 4 * rng.gauss(1, 0.05))
                    ),
                )
                for retailer in range(4)
            ]

    products_df = create_summary_df(
        spark,
        [(f"P{n}", "Brand") for n in range(40)],
        "product_sku string, brand_family string",
    )
    campaigns_df = products_df.withColumn("campaign_id", col("product_sku"))
    attribution_df = attribute_sales(
        create_summary_df(spark, pos_rows, POS_SCHEMA),
        products_df,
        create_summary_df(spark, performance_rows, RESULTS_SCHEMA),
        campaigns_df,
    )
    ineffective, effective = attribution_df.orderBy("platform").collect()
    assert (effective.carry_over, effective.half_saturation) == (0.3, 1.0)
    assert effective.attributed_units == pytest.approx(true_incremental_units, rel=0.1)
    assert ineffective.attributed_units < 0.05 * true_incremental_units


def test_attribution_credits_always_advertised_products_and_is_null_for_unsold_products(
    spark,
):
    """Simulate sales with a 50% advertising lift."""
    week_starts = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(40)]
    ad_weeks_by_sku = {
        "quiet": (),
        "sometimes": range(10, 30),
        "always": range(40),
        "alone": range(40),
        "unsold": range(9),
    }
    product_rows = [
        (sku, sku if sku in ("alone", "unsold") else "mixed") for sku in ad_weeks_by_sku
    ]
    pos_rows = [
        ("R", sku, week_start, Decimal(3000 if week in ad_weeks else 2000))
        for sku, ad_weeks in ad_weeks_by_sku.items()
        for week, week_start in enumerate(week_starts)
        if sku != "unsold"
    ]
    performance_rows = [
        (sku, week_starts[week], "Ads", Decimal(100), "USD")
        for sku, ad_weeks in ad_weeks_by_sku.items()
        for week in ad_weeks
    ]
    products_df = create_summary_df(
        spark, product_rows, "product_sku string, brand_family string"
    )
    campaigns_df = products_df.withColumn("campaign_id", col("product_sku"))
    attribution_df = attribute_sales(
        create_summary_df(spark, pos_rows, POS_SCHEMA),
        products_df,
        create_summary_df(spark, performance_rows, RESULTS_SCHEMA),
        campaigns_df,
    )
    single_sku_brand, mixed_brand, unsold_brand = attribution_df.orderBy(
        "brand_family"
    ).collect()
    assert (
        mixed_brand.fitted_on,
        mixed_brand.advertised_units - mixed_brand.fitted_units,
    ) == ("brand", 40 * 3000)
    assert mixed_brand.attributed_units == pytest.approx(60 * 1000, rel=0.1)
    assert (single_sku_brand.fitted_on, single_sku_brand.attributed_units) == (
        "all brands",
        pytest.approx(40 * 1000, rel=0.1),
    )
    assert (unsold_brand.attributed_units, unsold_brand.advertised_units) == (None, 0)


def test_attribution_invariants_hold_on_dirty_data(spark, hostile_dir):
    rows = marketing_sales_attribution(spark, hostile_dir).collect()
    assert rows and len({row[:2] for row in rows}) == len(rows)
    assert all(
        (row.attributed_units is None) == (row.max_lift is None)
        for row in rows
        if row.advertised_units
    )
    assert all(
        row.spend > 0 and 0 <= (row.attributed_units or 0) <= row.brand_units
        for row in rows
    )


def test_nonnegative_ridge_is_optimal():
    rng = np.random.default_rng(0)
    features = rng.random((200, 5))
    gram = features.T @ features
    moments = features.T @ features @ [1.0, -0.5, 0.3, 0.0, 2.0]
    coefficients = solve_nonnegative_ridge(gram, moments)
    gradient = gram @ coefficients + PRIOR_WEEKS * coefficients - moments
    assert (coefficients >= 0).all() and (coefficients == 0).any()
    assert (
        np.allclose(gradient[coefficients > 0], 0, atol=1e-5)
        and (gradient[coefficients == 0] > 0).all()
    )


def test_nonnegative_ridge_converges_quickly_for_collinear_platforms():
    start_time = time.thread_time()
    coefficients = solve_nonnegative_ridge(np.full((3, 3), 1e9), np.full(3, 0.6e9))
    assert coefficients == pytest.approx([0.2] * 3, rel=1e-5)
    assert time.thread_time() - start_time < 0.1
