"""Fact tables for sales, inventory positions, fulfillment, inbound supply and marketing performance."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from chainmart.functions.measures import days_between, zero_if_null, weeks_of_supply
from chainmart.operators.lookup import lookup_join
from chainmart.settings import utc_today

# Values of source_type in the sales fact.
WHOLESALE = "SALES_ORDER"
RETAIL = "POS"

# Event types that mark the start and end of a shipment's transit.
PICKED_UP = "PICKED_UP"
DELIVERED = "DELIVERED"

# Lookback window for average daily sales.
DEMAND_WINDOW_DAYS = 30


def build_wholesale_sales(orders: DataFrame) -> DataFrame:
    """Map staged order lines to the sales fact schema."""
    return orders.selectExpr(
        "order_id AS transaction_id",
        f"'{WHOLESALE}' AS source_type",
        "customer_id",
        "product_sku",
        "order_date AS transaction_date",
        "ordered_units AS units",
        "double(ordered_units * unit_price) AS gross_amount",
        "currency",
    )


def build_retail_sales(pos: DataFrame, *extra_columns: str) -> DataFrame:
    """Map staged weekly POS records to the sales fact schema, appending `extra_columns`."""
    return pos.selectExpr(
        "retailer_id AS transaction_id",
        f"'{RETAIL}' AS source_type",
        "retailer_id AS customer_id",
        "product_sku",
        "week_start_date AS transaction_date",
        "pos_units AS units",
        "double(pos_sales) AS gross_amount",
        "currency",
        *extra_columns,
    )


def commercial_sales(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Union order lines and weekly POS records, without filtering or currency conversion."""
    return build_wholesale_sales(orders).unionByName(build_retail_sales(pos))


def get_demand_window_start(as_of: date) -> date:
    """Return the inclusive start date of the sales lookback window for `as_of`."""
    return as_of - timedelta(days=DEMAND_WINDOW_DAYS)


def inventory_position(
    snapshots: DataFrame, sales: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add the SKU's current average daily sales and weeks of supply to each inventory snapshot.

    The average includes all sales dated no earlier than `DEMAND_WINDOW_DAYS` before `as_of`, which defaults to the
    current UTC date. The same average applies to all of a SKU's warehouses and snapshot dates.
    """
    window_start = get_demand_window_start(as_of or utc_today())
    demand = (
        sales.filter(col("transaction_date") >= window_start)
        .groupBy("product_sku")
        .agg(F.sum("units").alias("units"))
    )
    return (
        lookup_join(snapshots, demand, ["product_sku"])
        .withColumn(
            "avg_daily_sales", zero_if_null("units").cast("double") / DEMAND_WINDOW_DAYS
        )
        .withColumn(
            "weeks_of_supply", weeks_of_supply("available_qty", "avg_daily_sales")
        )
        .drop("units")
    )


def event_time_if_type(event_type: str) -> Column:
    """Return the event timestamp if the event's type exactly matches `event_type`, otherwise null."""
    return when(col("event_type") == event_type, col("event_timestamp"))


def shipment_fulfillment(shipments: DataFrame, events: DataFrame) -> DataFrame:
    """Add the first pickup timestamp, last delivery timestamp and days between them to each shipment."""
    event_times = (
        events.filter(col("event_type").isin(PICKED_UP, DELIVERED))
        .groupBy("shipment_id")
        .agg(
            F.min(event_time_if_type(PICKED_UP)).alias("picked_up_ts"),
            F.max(event_time_if_type(DELIVERED)).alias("delivered_ts"),
        )
    )
    # Both sides are unique on shipment_id, so a regular join is safe and reuses their existing shuffle partitioning.
    joined = shipments.join(event_times, "shipment_id", "left")
    return joined.withColumn(
        "fulfillment_duration_days", days_between("picked_up_ts", "delivered_ts")
    )


def inbound_supply(purchase_orders: DataFrame) -> DataFrame:
    """Add quantity variance (received - ordered) and delivery lag in days (received - requested) to each PO line."""
    return purchase_orders.withColumns(
        {
            "qty_variance": col("received_qty") - col("ordered_qty"),
            "delivery_lag_days": datediff(
                "received_date", "requested_delivery_date"
            ).cast("double"),
        }
    )


def marketing_performance(performance: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Join daily marketing metrics to campaign attributes, producing one row per matching staged campaign row."""
    attributes = (
        "campaign_name",
        "product_sku",
        "channel",
        "region",
        "objective",
        "budget",
    )
    return lookup_join(
        performance, campaigns.select("campaign_id", *attributes), ["campaign_id"]
    )
