"""One entry point per model.

Each returns the model as a DataFrame and registers a session view of the same name for later ``spark.sql`` queries.
`location` is a directory of raw extracts or the output of a build. To persist models, see `chainmart.plans.build`.
"""

from pyspark.sql import DataFrame, SparkSession

from chainmart.models.catalog import Models
from chainmart.settings import Settings


def stg_taxonomy_lookup(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the active rules that map source values to standardized values."""
    return Models(spark, location, settings).publish("stg_taxonomy_lookup")


def stg_products(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the most recently updated record for each standardized SKU."""
    return Models(spark, location, settings).publish("stg_products")


def stg_product_hierarchy(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest hierarchy period for each SKU."""
    return Models(spark, location, settings).publish("stg_product_hierarchy")


def stg_customers(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return one record per customer, with standardized channel, region, country and tier."""
    return Models(spark, location, settings).publish("stg_customers")


def stg_suppliers(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return supplier records with a standardized country and numeric lead time."""
    return Models(spark, location, settings).publish("stg_suppliers")


def stg_warehouse_locations(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return warehouse records with a valid ID and a standardized country."""
    return Models(spark, location, settings).publish("stg_warehouse_locations")


def stg_carrier_performance(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return carrier records with numeric contracted transit days."""
    return Models(spark, location, settings).publish("stg_carrier_performance")


def stg_sales_orders(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest version of each wholesale order line, with typed columns."""
    return Models(spark, location, settings).publish("stg_sales_orders")


def stg_retail_pos(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest point-of-sale record for each retailer, week and SKU, with typed columns."""
    return Models(spark, location, settings).publish("stg_retail_pos")


def stg_marketing_campaigns(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return campaign records that have a start date, with typed columns."""
    return Models(spark, location, settings).publish("stg_marketing_campaigns")


def stg_marketing_performance(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return daily advertising metrics that have a date, with typed columns."""
    return Models(spark, location, settings).publish("stg_marketing_performance")


def stg_inventory_snapshots(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return deduplicated inventory snapshots, with typed columns."""
    return Models(spark, location, settings).publish("stg_inventory_snapshots")


def stg_purchase_orders(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest version of each purchase order line, with typed columns."""
    return Models(spark, location, settings).publish("stg_purchase_orders")


def stg_shipments(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the latest version of each outbound shipment, with typed columns."""
    return Models(spark, location, settings).publish("stg_shipments")


def stg_shipment_events(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return carrier scan events with timestamps in UTC."""
    return Models(spark, location, settings).publish("stg_shipment_events")


def dim_products(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the product master with each product's division."""
    return Models(spark, location, settings).publish("dim_products")


def dim_customers(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the customer dimension."""
    return Models(spark, location, settings).publish("stg_customers", "dim_customers")


def dim_suppliers(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the supplier dimension."""
    return Models(spark, location, settings).publish("stg_suppliers", "dim_suppliers")


def dim_warehouses(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the warehouse dimension."""
    return Models(spark, location, settings).publish(
        "stg_warehouse_locations", "dim_warehouses"
    )


def dim_carriers(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the distinct carrier records."""
    return Models(spark, location, settings).publish(
        "stg_carrier_performance", "dim_carriers"
    )


def dim_dates(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the date dimension, covering every day from the first sale to the last."""
    return Models(spark, location, settings).publish("dim_dates")


def fact_commercial_sales(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return the union of wholesale order lines and weekly retail point-of-sale records."""
    return Models(spark, location, settings).publish("fact_commercial_sales")


def fact_inventory_position(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return inventory snapshots with the rate of sale at ``settings.as_of`` and the resulting weeks of supply."""
    return Models(spark, location, settings).publish("fact_inventory_position")


def fact_shipment_fulfillment(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return shipments with their pickup time, delivery time and transit days."""
    return Models(spark, location, settings).publish("fact_shipment_fulfillment")


def fact_inbound_supply(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return purchase order lines with their quantity variance and delivery lag."""
    return Models(spark, location, settings).publish("fact_inbound_supply")


def fact_marketing_performance(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return daily advertising metrics enriched with campaign attributes."""
    return Models(spark, location, settings).publish("fact_marketing_performance")


def mart_product_performance(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return sales, inventory, shipment and marketing totals for each product."""
    return Models(spark, location, settings).publish("mart_product_performance")
