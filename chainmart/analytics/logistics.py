"""Logistics reports: supplier and carrier scorecards, transit and cycle times, and shipment reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    percentile,
    percentile_approx,
    when,
)

from chainmart.functions.calendar import epoch_hours, month_start
from chainmart.functions.measures import (
    safe_divide,
    reported,
    seconds_between,
    sum_columns,
)
from chainmart.functions.text import is_non_empty
from chainmart.models.catalog import Models
from chainmart.operators.lookup import lookup_join
from chainmart.operators.sequences import with_adjacent_rows
from chainmart.operators.stacking import union_by_name
from chainmart.settings import Settings

SECONDS_PER_HOUR = 3600

TRANSIT_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def score_suppliers(supply: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute on-time and on-time-in-full (OTIF) line counts and actual versus quoted lead time per supplier.

    A line counts as received if it has all three dates and didn't arrive before it was ordered. The median is exact.
    It is computed from line counts per lead time, which avoids collecting all of a supplier's lines in one task.
    """
    lead_days = datediff("received_date", "po_create_date")
    is_received = (lead_days >= 0) & col("delivery_lag_days").isNotNull()
    is_on_time = is_received & (col("delivery_lag_days") <= 0)
    per_lead_time = (
        supply.dropna(subset="supplier_id")
        .groupBy("supplier_id", when(is_received, lead_days).alias("lead_days"))
        .agg(
            count("*").alias("po_lines"),
            count_if(is_received).alias("received_lines"),
            count_if(is_on_time).alias("on_time_lines"),
            count_if(is_on_time & (col("qty_variance") >= 0)).alias(
                "on_time_in_full_lines"
            ),
            F.sum(when(is_received, col("delivery_lag_days"))).alias("lag_days"),
        )
    )
    scores = per_lead_time.groupBy("supplier_id").agg(
        *sum_columns(
            "po_lines", "received_lines", "on_time_lines", "on_time_in_full_lines"
        ),
        safe_divide(F.sum("lag_days"), F.sum("received_lines")).alias("avg_lag_days"),
        percentile("lead_days", 0.5, col("received_lines")).alias("median_lead_days"),
    )
    quoted_lead_times = suppliers.groupBy("supplier_id").agg(
        F.max("lead_time_days").alias("quoted_lead_days")
    )
    return scores.join(quoted_lead_times, "supplier_id", "left")


def supplier_scorecard(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report delivery performance per supplier; see `score_suppliers`."""
    models = Models(spark, location, settings)
    return score_suppliers(models["fact_inbound_supply"], models["dim_suppliers"])


def contracted_days(carriers: DataFrame) -> DataFrame:
    """Return each carrier's contracted transit days, using the maximum if its records conflict."""
    return carriers.groupBy("carrier_id").agg(
        F.max("contracted_transit_days").alias("contracted_days")
    )


def score_carriers(fulfillment: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute actual versus contracted transit times and tracking data completeness per carrier and ship month."""
    duration = col("fulfillment_duration_days")
    transit_days = when(duration >= 0, duration)
    return (
        lookup_join(fulfillment, contracted_days(carriers), ["carrier_id"])
        .groupBy(
            "carrier_id", month_start("ship_date").alias("month"), "contracted_days"
        )
        .agg(
            count("*").alias("shipments"),
            count_if(~is_non_empty("tracking_number")).alias("untracked"),
            count(transit_days).alias("timed"),
            avg(transit_days).alias("avg_transit_days"),
            avg((transit_days <= col("contracted_days")).cast("int")).alias(
                "on_time_share"
            ),
        )
    )


def carrier_scorecard(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report carrier performance against contracted transit times; see `score_carriers`."""
    models = Models(spark, location, settings)
    return score_carriers(models["fact_shipment_fulfillment"], models["dim_carriers"])


def estimate_transit_percentiles(fulfillment: DataFrame) -> DataFrame:
    """Estimate the `TRANSIT_QUANTILES` per carrier and origin warehouse, using sketches that merge across tasks."""
    quantiles = percentile_approx(
        "fulfillment_duration_days", list(TRANSIT_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fulfillment.filter("fulfillment_duration_days >= 0")
        .groupBy("carrier_id", "warehouse_id")
        .agg(count("*").alias("shipments"), quantiles.alias("quantiles"))
        .withColumns(
            {
                name: col("quantiles")[index]
                for index, name in enumerate(TRANSIT_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def approx_transit_percentiles(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report approximate median and tail transit times; see `estimate_transit_percentiles`."""
    return estimate_transit_percentiles(
        Models(spark, location, settings)["fact_shipment_fulfillment"]
    )


def reconcile_shipments(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order and SKU whose shipped units differ between the order system and the shipment records.

    Orders without any shipments are treated as customer pickups and excluded.
    """
    key_columns = ["order_id", "product_sku"]
    shipment_lines = shipments.dropna(subset=key_columns).selectExpr(
        *key_columns, "1 AS shipments", "shipped_units AS shipment_units"
    )
    order_lines = orders.dropna(subset=key_columns).selectExpr(
        *key_columns, "1 AS order_lines", "shipped_units AS order_units"
    )
    matched_order_lines = lookup_join(
        order_lines,
        shipment_lines.select("order_id").distinct(),
        ["order_id"],
        "left_semi",
    )
    mismatch_type = (
        when(col("order_lines") == 0, "no_order_line")
        .when(col("shipments") == 0, "no_shipment")
        .otherwise("units_differ")
    )
    return (
        union_by_name([matched_order_lines, shipment_lines])
        .groupBy(*key_columns)
        .agg(*sum_columns("order_lines", "shipments", "order_units", "shipment_units"))
        .filter("order_units != shipment_units")
        .select(
            *key_columns,
            "order_lines",
            "shipments",
            reported("order_units"),
            reported("shipment_units"),
        )
        .withColumn("finding", mismatch_type)
    )


def order_shipment_reconciliation(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report mismatches between orders and shipments; see `reconcile_shipments`."""
    models = Models(spark, location, settings)
    orders, shipments = (
        models.upto(name, "shipped_units")
        for name in ("stg_sales_orders", "stg_shipments")
    )
    return reconcile_shipments(orders, shipments)


def compute_lane_times(events: DataFrame) -> DataFrame:
    """Compute transit hours for each lane, defined as a pair of consecutive scan locations.

    A placeholder shipment ID can cause heavy data skew, so each shipment's scans are sorted in hourly buckets.
    """
    scan_columns = ["event_timestamp", "event_location"]
    is_valid = (
        is_non_empty("shipment_id")
        & is_non_empty("event_location")
        & col("event_timestamp").isNotNull()
    )
    scans = events.filter(is_valid).select("shipment_id", *scan_columns).distinct()
    legs = (
        with_adjacent_rows(
            scans,
            ["shipment_id"],
            order=scan_columns,
            block=epoch_hours("event_timestamp"),
            columns=scan_columns,
        )
        .filter("previous IS NOT NULL")
        .select(
            col("previous.event_location").alias("from_location"),
            col("event_location").alias("to_location"),
            "shipment_id",
            seconds_between("previous.event_timestamp", "event_timestamp").alias(
                "seconds"
            ),
        )
    )
    return legs.groupBy("from_location", "to_location").agg(
        count("*").alias("legs"),
        count_distinct("shipment_id").alias("shipments"),
        (avg("seconds") / SECONDS_PER_HOUR).alias("avg_hours"),
        (F.max("seconds") / SECONDS_PER_HOUR).alias("max_hours"),
    )


def shipment_lane_times(spark: SparkSession, location: str) -> DataFrame:
    """Report transit times between scan locations to identify slow lanes and hubs; see `compute_lane_times`."""
    return compute_lane_times(Models(spark, location)["stg_shipment_events"])


def compute_cycle_times(orders: DataFrame, fulfillment: DataFrame) -> DataFrame:
    """Break down order-to-delivery cycle time by stage, per origin warehouse and delivery month.

    The three stages are order to dispatch, dispatch to pickup scan and pickup to delivery scan, in calendar days. A
    shipment's order date is that of the earliest line for its order and SKU. Shipments with any of the four dates
    missing or out of sequence are excluded so that the stages sum to the total cycle time.
    """
    join_keys = ["order_id", "product_sku"]
    order_dates = orders.groupBy(*join_keys).agg(
        F.min("order_date").alias("order_date")
    )
    pickup_date = col("picked_up_ts").cast("date")
    delivery_date = col("delivered_ts").cast("date")
    stage_durations = {
        "handling": datediff("ship_date", "order_date"),
        "dock": datediff(pickup_date, "ship_date"),
        "transit": datediff(delivery_date, pickup_date),
    }
    cycle_days = datediff(delivery_date, "order_date")
    return (
        lookup_join(fulfillment, order_dates, join_keys, "inner")
        .withColumns(stage_durations)
        .filter(" AND ".join(f"{stage} >= 0" for stage in stage_durations))
        .groupBy("warehouse_id", month_start(delivery_date).alias("month"))
        .agg(
            count("*").alias("shipments"),
            *[avg(stage).alias(f"avg_{stage}_days") for stage in stage_durations],
            avg(cycle_days).alias("avg_cycle_days"),
            F.max(cycle_days).alias("max_cycle_days"),
        )
    )


def order_cycle_times(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report order cycle times split into warehouse and carrier stages; see `compute_cycle_times`."""
    models = Models(spark, location, settings)
    return compute_cycle_times(
        models.upto("stg_sales_orders", "order_date"),
        models["fact_shipment_fulfillment"],
    )
