"""Compare sketch-based estimates against exact results."""

import math
import random
from collections import defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest

from chainmart.analytics.customers import approx_distinct_buyers, estimate_brand_reach
from chainmart.analytics.logistics import (
    TRANSIT_QUANTILES,
    approx_transit_percentiles,
    estimate_transit_percentiles,
)
from chainmart.models.catalog import Models
from chainmart.quality.profile import approx_raw_column_profile
from chainmart.session import create_summary_df
from chainmart.sources.schemas import EXTRACTS


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= 0.05 * exact


@pytest.mark.parametrize("extracts", ["hostile_dir", "sample_dir", "empty_dir"])
def test_column_profile(spark, request, extracts):
    location = request.getfixturevalue(extracts)
    profile = {
        row[:2]: row for row in approx_raw_column_profile(spark, location).collect()
    }
    assert len(profile) == sum(map(len, EXTRACTS.values()))
    for table in EXTRACTS:
        for column, values in (
            pq.read_table(f"{location}/{table}.parquet").to_pydict().items()
        ):
            non_empty_values = list(filter(None, values))
            assert profile[table, column].filled_rows == len(non_empty_values)
            assert is_within_tolerance(
                profile[table, column].distinct_values, len(set(non_empty_values))
            )


def assert_reach_within_tolerance(estimates, orders, products) -> None:
    brand_by_sku = {
        row.product_sku: row.brand_family
        for row in products.collect()
        if row.product_sku is not None
    }
    groups = defaultdict(list)
    for line in orders.dropna(subset="order_date").collect():
        for period in (f"{line.order_date:%Y-%m}", f"{line.order_date:%Y}", "all"):
            groups[brand_by_sku.get(line.product_sku), period].append(line)
    rows = estimates.collect()
    assert len(rows) == len(groups)
    for brand, period, line_count, buyer_count, order_count in rows:
        lines = groups[brand, period]
        assert line_count == len(lines)
        assert is_within_tolerance(
            buyer_count, len({line.customer_id for line in lines} - {None})
        )
        assert is_within_tolerance(
            order_count, len({line.order_id for line in lines} - {None})
        )


def test_brand_reach_counts_empty_ids_but_not_nulls(spark, hostile_dir):
    models = Models(spark, hostile_dir)
    assert_reach_within_tolerance(
        approx_distinct_buyers(spark, hostile_dir),
        models["stg_sales_orders"],
        models["stg_products"],
    )


def test_brand_reach_counts_returning_customer_once(spark):
    lines = [
        ("P", date(2025, 1 + i % 3, 1), f"C{i % 20_000}", f"O{i}")
        for i in range(60_000)
    ]
    orders = create_summary_df(
        spark,
        lines,
        "product_sku string, order_date date, customer_id string, order_id string",
    )
    products = create_summary_df(
        spark, [("P", "Brand")], "product_sku string, brand_family string"
    )
    assert_reach_within_tolerance(
        estimate_brand_reach(orders, products), orders, products
    )


def assert_quantiles_within_tolerance(estimates, fulfillment) -> None:
    groups = defaultdict(list)
    for row in (
        fulfillment.filter("fulfillment_duration_days >= 0")
        .orderBy("fulfillment_duration_days")
        .collect()
    ):
        groups[row.carrier_id, row.warehouse_id].append(row.fulfillment_duration_days)
    rows = estimates.collect()
    assert len(rows) == len(groups)
    for row in rows:
        durations = groups[row.carrier_id, row.warehouse_id]
        assert row.shipments == len(durations)
        for name, quantile in TRANSIT_QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(durations)))
            max_rank = min(
                len(durations), math.ceil((quantile + 0.005) * len(durations))
            )
            assert durations[min_rank - 1] <= row[name] <= durations[max_rank - 1]


def test_transit_percentiles_for_small_groups(spark, hostile_dir):
    fulfillment = Models(spark, hostile_dir)["fact_shipment_fulfillment"]
    assert_quantiles_within_tolerance(
        approx_transit_percentiles(spark, hostile_dir), fulfillment
    )


def test_transit_percentiles_for_large_group(spark):
    rng = random.Random(0)
    rows = [("CAR-1", None, rng.expovariate(0.3) - 0.1) for _ in range(50_000)]
    fulfillment = create_summary_df(
        spark,
        rows,
        "carrier_id string, warehouse_id string, fulfillment_duration_days double",
    )
    assert_quantiles_within_tolerance(
        estimate_transit_percentiles(fulfillment), fulfillment
    )
