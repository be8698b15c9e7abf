"""Entry points that return all violations of a check, or a group of related checks, for investigation.

`location` is a directory of raw extracts or the output of a build.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from chainmart.models.catalog import Models
from chainmart.operators.stacking import unpivot_columns, union_by_name
from chainmart.quality.rules import (
    CHECKS,
    COMPOSITE_GRAINS,
    REQUIRED_COLUMNS,
    UNIQUE_COLUMNS,
    find_duplicates,
    find_rule_violations,
)
from chainmart.settings import Settings


def _find_model_violations(models: Models, model: str, *rule_names: str) -> DataFrame:
    return find_rule_violations(
        models[model], [CHECKS[f"{model}.{rule_name}"] for rule_name in rule_names]
    )


def check_not_null(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the null count for each required column of each model."""
    models = Models(spark, location, settings)
    count_dfs = []
    for model, columns in REQUIRED_COLUMNS.items():
        null_counts = models.upto(model, columns[-1]).selectExpr(
            *[f"count_if({name} IS NULL) AS {name}" for name in columns]
        )
        count_dfs.append(unpivot_columns(null_counts, columns, model=model))
    return union_by_name(count_dfs).withColumnRenamed("value", "null_rows")


def check_unique_keys(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the duplicate values in each model's unique key column."""
    models = Models(spark, location, settings)
    # Aggregate each model's keys before adding labels and unioning, so tasks hold neither labels nor other models' keys.
    return union_by_name(
        find_duplicates(models.upto(model, column).select(column).dropna()).selectExpr(
            f"'{model}' AS model",
            f"'{column}' AS column_name",
            f"string({column}) AS key_value",
            "row_count",
        )
        for model, column in UNIQUE_COLUMNS.items()
    )


def check_composite_grain(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return duplicate composite keys in staged weekly point-of-sale and daily marketing performance data."""
    models = Models(spark, location, settings)
    keys = union_by_name(
        models.upto(model, columns[-1])
        .select(lit(model), *columns)
        .toDF("model", "owner_id", "grain_date", "detail")
        for model, columns in COMPOSITE_GRAINS.items()
    )
    return find_duplicates(keys)


def check_order_ship_lag(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return order lines that shipped a week or more after the requested date."""
    return CHECKS["stg_sales_orders.ship_lag"].violations(
        Models(spark, location, settings)
    )


def check_pos_negative_values(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return weekly point-of-sale rows with negative units or sales amounts."""
    return CHECKS["stg_retail_pos.negative_pos"].violations(
        Models(spark, location, settings)
    )


def check_inventory_balances(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return inventory snapshots whose quantities don't reconcile or are negative, once per violated rule."""
    return _find_model_violations(
        Models(spark, location, settings),
        "stg_inventory_snapshots",
        "inventory_math",
        "negative_stock",
    )


def check_campaign_dates(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return campaigns whose start date is after their end date."""
    return CHECKS["stg_marketing_campaigns.start_after_end"].violations(
        Models(spark, location, settings)
    )


def check_marketing_funnel(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return daily marketing rows where impressions don't exceed views or clicks, or clicks don't exceed conversions."""
    return CHECKS["stg_marketing_performance.funnel_order"].violations(
        Models(spark, location, settings)
    )


def check_shipment_tracking(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return shipments without a tracking number."""
    return CHECKS["stg_shipments.missing_tracking"].violations(
        Models(spark, location, settings)
    )


def check_event_missing_times(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return pickup and delivery events with a missing or unparseable timestamp."""
    return CHECKS["stg_shipment_events.missing_time"].violations(
        Models(spark, location, settings)
    )


def check_event_sequence(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return shipments whose latest pickup event is at or after their latest delivery event."""
    return CHECKS["stg_shipment_events.event_sequence"].violations(
        Models(spark, location, settings)
    )


def check_purchase_order_dates(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return staged purchase order lines that were received before they were created."""
    return CHECKS["stg_purchase_orders.received_before_created"].violations(
        Models(spark, location, settings)
    )


def check_sales_negative_gross(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return sales with a negative gross amount."""
    return CHECKS["fact_commercial_sales.negative_gross"].violations(
        Models(spark, location, settings)
    )


def check_sales_orphan_products(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return sales whose SKU is missing from the product dimension."""
    return CHECKS["fact_commercial_sales.orphan_product"].violations(
        Models(spark, location, settings)
    )


def check_inventory_position(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return inventory positions with negative availability or outlier weeks of supply, once per violated rule."""
    return _find_model_violations(
        Models(spark, location, settings),
        "fact_inventory_position",
        "negative_available",
        "supply_outlier",
    )


def check_marketing_efficiency(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return daily marketing rows with only one of spend and clicks, or an outlier ROI, once per violated rule."""
    models = Models(spark, location, settings)
    return _find_model_violations(
        models, "fact_marketing_performance", "click_spend_mismatch", "roi_outlier"
    )


def check_inbound_supply(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return purchase order lines received before creation or far above the ordered quantity, once per violated rule."""
    return _find_model_violations(
        Models(spark, location, settings),
        "fact_inbound_supply",
        "received_before_created",
        "over_receipt",
    )


def check_fulfillment_durations(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return shipments with a negative or implausibly long duration from pickup to delivery."""
    models = Models(spark, location, settings)
    return _find_model_violations(
        models, "fact_shipment_fulfillment", "slow_fulfillment", "negative_duration"
    )


def check_product_cross_domain(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return products in the mart that have no sales records or no inventory records."""
    models = Models(spark, location, settings)
    # Read sales and inventory up to the same columns as the mart does, so their staging work is reused.
    return CHECKS["mart_product_performance.cross_domain_orphan"].violations(
        {
            "mart_product_performance": models["mart_product_performance"],
            "fact_commercial_sales": models.upto("fact_commercial_sales", "units"),
            "stg_inventory_snapshots": models.upto(
                "stg_inventory_snapshots", "available_qty"
            ),
        }
    )
