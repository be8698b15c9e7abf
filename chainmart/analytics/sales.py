"""Sales analytics by division, channel and product, including sell-in versus sell-through."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from chainmart.functions.calendar import month_start, quarter_start
from chainmart.functions.measures import (
    zero_if_null,
    safe_divide,
    reported,
    total,
    sum_columns,
)
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.models.dimensions import get_sales_date_range
from chainmart.models.staging_products import clean_product_hierarchy
from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name
from chainmart.operators.timeline import (
    as_of_join,
    explode_date_range,
    periods_to_changes,
)
from chainmart.session import materialize
from chainmart.settings import Settings

MOVING_AVERAGE_DAYS = 28

# 52 weeks, so that year-over-year comparisons fall on the same weekday.
YEAR_AGO_DAYS = 364

MARKET_KEY = ("source_type", "region", "channel", "quarter")


def aggregate_sales_by_division(sales: DataFrame, periods: DataFrame) -> DataFrame:
    """Aggregate monthly sales by each SKU's division as of the transaction date (null if it had none).

    If a SKU's effective periods overlap, the latest start date takes precedence, so each sale is counted exactly once.
    """
    division_changes = periods_to_changes(
        periods,
        "product_sku",
        "effective_start_date",
        "effective_end_date",
        "division",
        day="transaction_date",
    )
    daily_sales = sales.groupBy(
        "product_sku", "transaction_date", "source_type", "currency"
    ).agg(count("*").alias("row_count"), *sum_columns("units", "gross_amount"))
    return (
        as_of_join(daily_sales, division_changes, ["product_sku"], "transaction_date")
        .groupBy(
            "division",
            month_start("transaction_date").alias("month"),
            "source_type",
            "currency",
        )
        .agg(*sum_columns("row_count", "units", "gross_amount"))
        .withColumn("units", reported("units"))
    )


def sales_by_division_as_of(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return sales by division using the point-in-time product hierarchy; see `aggregate_sales_by_division`."""
    models = Models(spark, location, settings)
    periods = clean_product_hierarchy(models["product_hierarchy_raw"], models[TAXONOMY])
    return aggregate_sales_by_division(models["fact_commercial_sales"], periods)


def aggregate_daily_channel_sales(
    orders: DataFrame, pos: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate ordered units per channel for every calendar day, with a moving average and the prior-year value.

    The date range matches the date dimension, so it also covers the point-of-sale weeks. Unknown customers are grouped
    under a null channel.
    """
    dated_orders = orders.dropna(subset="order_date")
    daily_sales = materialize(
        lookup_join(
            dated_orders, customers.select("customer_id", "channel"), ["customer_id"]
        )
        .groupBy("channel", col("order_date").alias("date_key"))
        .agg(count("*").alias("order_lines"), total("ordered_units").alias("units"))
    )

    # Project each day's sales onto the later dates whose metrics include them. Unlike a window over the full calendar,
    # this does no work for the centuries of empty dates that a single mistyped year can add.
    window_end_dates = explode(
        sequence("date_key", date_add("date_key", MOVING_AVERAGE_DAYS - 1))
    )
    metrics = (
        union_by_name(
            [
                daily_sales,
                daily_sales.select(
                    "channel",
                    window_end_dates.alias("date_key"),
                    col("units").alias("recent_units"),
                ),
                daily_sales.selectExpr(
                    "channel",
                    f"date_add(date_key, {YEAR_AGO_DAYS}) AS date_key",
                    "units AS units_year_ago",
                ),
            ]
        )
        .groupBy("channel", "date_key")
        .agg(*sum_columns("order_lines", "units", "recent_units", "units_year_ago"))
    )

    date_range = (
        get_sales_date_range(daily_sales.selectExpr("date_key AS order_date"), pos)
        .select(struct("*"))
        .scalar()
    )
    channels = daily_sales.select("channel").distinct().withColumn("span", date_range)
    date_spine = explode_date_range(
        channels, "span.first_day", "span.last_day", "date_key"
    )
    days_since_start = datediff("date_key", "span.first_day")
    days_in_window = least(days_since_start + 1, lit(MOVING_AVERAGE_DAYS))
    return lookup_join(
        date_spine, metrics, ["channel", "date_key"], match_nulls=True
    ).select(
        "channel",
        "date_key",
        zero_if_null("order_lines").alias("order_lines"),
        reported("units"),
        safe_divide(zero_if_null("recent_units"), days_in_window).alias(
            "units_28_day_avg"
        ),
        when(days_since_start >= YEAR_AGO_DAYS, zero_if_null("units_year_ago"))
        .cast("double")
        .alias("units_year_ago"),
    )


def daily_channel_sales(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return a gap-filled daily series of wholesale demand per channel; see `aggregate_daily_channel_sales`."""
    models = Models(spark, location, settings)
    return aggregate_daily_channel_sales(
        models.upto("stg_sales_orders", "ordered_units"),
        models.upto("stg_retail_pos", "week_start_date"),
        models["dim_customers"],
    )


def find_best_sellers(
    sales: DataFrame, customers: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` SKUs by units per `MARKET_KEY`, with their market share. Ties are broken by ascending SKU."""
    valid_sales = sales.dropna(subset=["product_sku", "transaction_date", "units"])
    sku_totals = (
        lookup_join(
            valid_sales,
            customers.select("customer_id", "region", "channel"),
            ["customer_id"],
        )
        .withColumn("quarter", quarter_start("transaction_date"))
        .groupBy(*MARKET_KEY, "product_sku")
        .agg(*sum_columns("units"))
    )
    # Each task shuffles only its local top N. A window for the market total would need all its SKUs in one task.
    position = row_number().over(
        Window.partitionBy(*MARKET_KEY).orderBy(desc("units"), "product_sku")
    )
    top_skus = sku_totals.withColumn("position", position).filter(
        col("position") <= top_n
    )
    market_totals = sku_totals.groupBy(*MARKET_KEY).agg(
        F.sum("units").alias("market_units")
    )

    top_skus = lookup_join(
        top_skus, market_totals, MARKET_KEY, match_nulls=True
    ).withColumn("share", safe_divide("units", "market_units"))
    return lookup_join(
        top_skus, products.select("product_sku", "brand_family"), ["product_sku"]
    ).select(
        *MARKET_KEY,
        "position",
        "product_sku",
        "brand_family",
        reported("units"),
        "share",
    )


def top_products_by_market(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the top ten SKUs per source type, region, channel and quarter; see `find_best_sellers`."""
    models = Models(spark, location, settings)
    sales = models.upto("fact_commercial_sales", "units")
    brands = models.upto("stg_products", "brand_family")
    return find_best_sellers(sales, models["dim_customers"], brands)


def compute_channel_inventory(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Compute sell-in units, sell-through units and their cumulative difference per retailer, SKU and month.

    Only retailer-SKU pairs with POS data are included. A rising ``running_gap`` indicates retailer inventory build-up.
    """
    movements = union_by_name(
        [
            orders.selectExpr(
                "customer_id AS retailer_id",
                "product_sku",
                "ship_date AS day",
                "shipped_units AS sell_in_units",
            ),
            pos.selectExpr(
                "retailer_id",
                "product_sku",
                "week_start_date AS day",
                "pos_units AS sell_through_units",
                "true AS reports",
            ),
        ]
    )
    monthly_totals = (
        movements.dropna(subset=["retailer_id", "product_sku", "day"])
        .groupBy("retailer_id", "product_sku", month_start("day").alias("month"))
        .agg(
            *sum_columns("sell_in_units", "sell_through_units"),
            bool_or("reports").alias("reports"),
        )
    )
    running_window = Window.partitionBy("retailer_id", "product_sku").orderBy("month")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap = col("sell_in_units") - col("sell_through_units")
    return (
        monthly_totals.withColumns(
            {
                "running_gap": F.sum(gap).over(running_window),
                "reports": bool_or("reports").over(unbounded_window),
            }
        )
        .filter("reports")
        .withColumns(
            {
                column: reported(column)
                for column in ("sell_in_units", "sell_through_units", "running_gap")
            }
        )
        .drop("reports")
    )


def sell_in_vs_sell_through(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Compare units shipped to retailers with units sold to consumers; see `compute_channel_inventory`."""
    models = Models(spark, location, settings)
    return compute_channel_inventory(
        models.upto("stg_sales_orders", "shipped_units"),
        models.upto("stg_retail_pos", "pos_units"),
    )
