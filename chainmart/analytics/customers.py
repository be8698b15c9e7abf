"""Customer reports: service levels, sales rollups by ownership hierarchy and brand reach."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from chainmart.functions.calendar import month_start
from chainmart.functions.measures import (
    zero_if_null,
    safe_divide,
    reported,
    total,
    sum_columns,
)
from chainmart.models.catalog import Models
from chainmart.operators.graphs import find_roots
from chainmart.operators.lookup import lookup_join
from chainmart.quality.rules import LATE_SHIPMENT_DAYS
from chainmart.session import materialize
from chainmart.settings import Settings

# A HyperLogLog sketch of 2^13 buckets takes 4 KB and has a standard error of 1.1%.
HLL_LG_CONFIG_K = 13


def compute_service_levels(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute fill rate and on-time shipping metrics per customer, excluding cancelled order lines."""
    days_late = datediff("ship_date", "requested_ship_date")
    per_order = (
        orders.filter(
            "customer_id IS NOT NULL AND order_status IS DISTINCT FROM 'CANCELLED'"
        )
        .withColumn("days_late", days_late)
        .groupBy("customer_id", "order_id")
        .agg(
            count("*").alias("order_lines"),
            *sum_columns("ordered_units", "shipped_units"),
            count_if(col("days_late") <= 0).alias("on_time_lines"),
            count_if(col("days_late") >= LATE_SHIPMENT_DAYS).alias("week_late_lines"),
        )
    )
    per_customer = per_order.groupBy("customer_id").agg(
        count("order_id").alias("order_count"),
        *sum_columns(
            "order_lines",
            "ordered_units",
            "shipped_units",
            "on_time_lines",
            "week_late_lines",
        ),
    )
    return per_customer.join(customers, "customer_id", "left").select(
        "customer_id",
        "channel",
        "tier",
        "order_count",
        "order_lines",
        reported("ordered_units"),
        reported("shipped_units"),
        safe_divide("shipped_units", "ordered_units").alias("fill_rate"),
        "on_time_lines",
        "week_late_lines",
    )


def customer_service_level(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report fill rate and on-time shipping per customer; see `compute_service_levels`."""
    models = Models(spark, location, settings)
    return compute_service_levels(
        models.upto("stg_sales_orders", "shipped_units"), models["dim_customers"]
    )


def roll_up_customer_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's root account, its own units sold and the total including all of its descendants.

    A customer with an empty or unknown parent is a root. Rollup values are null if the parent chain leads to a cycle.
    """
    parents = customers.selectExpr(
        "customer_id AS parent_customer_id", "nullif(customer_id, '') AS parent"
    )
    customer_units = sales.groupBy("customer_id").agg(total("units").alias("own_units"))
    accounts = materialize(
        lookup_join(
            customers.dropna(subset="customer_id"), parents, ["parent_customer_id"]
        )
        .join(customer_units, "customer_id", "left")
        .select(
            col("customer_id").alias("node"),
            "parent",
            zero_if_null("own_units").alias("own_units"),
        )
    )
    hierarchy = find_roots(
        accounts.withColumnRenamed("own_units", "family_units"),
        subtree_sum="family_units",
    )
    return hierarchy.join(accounts, "node").selectExpr(
        "node AS customer_id",
        "root AS root_customer_id",
        "depth",
        "double(own_units) AS own_units",
        "double(family_units) AS family_units",
    )


def customer_family_sales(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report units sold, rolled up through the customer hierarchy; see `roll_up_customer_sales`."""
    models = Models(spark, location, settings)
    return roll_up_customer_sales(
        models.upto("fact_commercial_sales", "units"), models["dim_customers"]
    )


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of a string column's non-null values, hashed first because sketches skip empty strings."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_LG_CONFIG_K
    )


def estimate_brand_reach(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct customer and order counts per brand by month, by year and overall (period 'all').

    Order lines are scanned once to build monthly sketches. The yearly and overall counts merge those sketches, which
    deduplicates returning customers without shuffling any IDs.
    """
    monthly_sketches = (
        lookup_join(
            orders.dropna(subset="order_date"),
            products.select("product_sku", "brand_family"),
            ["product_sku"],
        )
        .groupBy("brand_family", month_start("order_date").alias("month"))
        .agg(
            count("*").alias("order_lines"),
            _build_hll_sketch("customer_id").alias("buyers"),
            _build_hll_sketch("order_id").alias("order_count"),
        )
    )
    periods = monthly_sketches.selectExpr(
        "*",
        "explode(array(left(string(month), 7), left(string(month), 4), 'all')) AS period",
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(column)).alias(column)
        for column in ("buyers", "order_count")
    ]
    return periods.groupBy("brand_family", "period").agg(
        *sum_columns("order_lines"), *estimates
    )


def approx_distinct_buyers(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report approximate distinct customer and order counts per brand; see `estimate_brand_reach`."""
    models = Models(spark, location, settings)
    return estimate_brand_reach(
        models.upto("stg_sales_orders", "order_date"),
        models.upto("stg_products", "brand_family"),
    )
