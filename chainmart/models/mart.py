"""Product mart: sales, inventory, shipment and marketing totals per product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from chainmart.functions.measures import reported
from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name

MARKETING_MEASURES = ("spend", "clicks", "conversions")
TOTAL_COLUMNS = (
    "total_units_sold",
    "total_inventory_available",
    "total_units_shipped",
    *[f"total_marketing_{measure}" for measure in MARKETING_MEASURES],
)


def get_latest_inventory(snapshots: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest snapshot for each warehouse and SKU, ignoring rows with a null key or date.

    Ties on date are broken by the highest ``available_qty``, then the highest `tie_breakers`. The result contains the
    key columns, ``snapshot_date``, ``available_qty`` and `tie_breakers`.
    """
    valid = snapshots.dropna(subset=["snapshot_date", "warehouse_id", "product_sku"])
    latest = F.max(struct("snapshot_date", "available_qty", *tie_breakers)).alias(
        "latest"
    )
    return (
        valid.groupBy("warehouse_id", "product_sku")
        .agg(latest)
        .select("warehouse_id", "product_sku", "latest.*")
    )


def aggregate_marketing_by_listing(
    performance: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute each campaign's contribution to the marketing totals of each of its SKUs.

    The totals are defined over the join of campaign listings to the marketing fact, which already repeats each day
    once per listing. Multiplying a campaign's sums by both listing counts gives the same result without the fan-out.
    """
    totals = performance.groupBy("campaign_id").agg(
        *[F.sum(name).alias(name) for name in MARKETING_MEASURES]
    )
    sku_counts = campaigns.groupBy("campaign_id", "product_sku").agg(
        count("*").alias("sku_listings")
    )
    campaign_counts = sku_counts.groupBy("campaign_id").agg(
        F.sum("sku_listings").alias("listings")
    )
    joined = lookup_join(
        sku_counts,
        campaign_counts.join(totals, "campaign_id"),
        ["campaign_id"],
        "inner",
    )
    fan_out = col("sku_listings") * col("listings")
    return joined.select(
        "product_sku",
        *[
            (col(name) * fan_out).alias(f"total_marketing_{name}")
            for name in MARKETING_MEASURES
        ],
    )


def aggregate_product_totals(
    sales: DataFrame,
    inventory: DataFrame,
    shipments: DataFrame,
    performance: DataFrame,
    campaigns: DataFrame,
) -> DataFrame:
    """Compute exact `TOTAL_COLUMNS` for every SKU in any fact. A total is null if its domain has no data for the SKU.

    The domains are unioned before aggregation, so they share a single shuffle of partial sums.
    """
    measures = union_by_name(
        [
            sales.selectExpr("product_sku", "units AS total_units_sold"),
            inventory.selectExpr(
                "product_sku", "available_qty AS total_inventory_available"
            ),
            shipments.selectExpr("product_sku", "shipped_units AS total_units_shipped"),
            aggregate_marketing_by_listing(performance, campaigns),
        ]
    )
    return measures.groupBy("product_sku").agg(
        *[F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    )


def product_performance(
    products: DataFrame,
    sales: DataFrame,
    snapshots: DataFrame,
    shipments: DataFrame,
    performance: DataFrame,
    campaigns: DataFrame,
    latest_stock_only: bool = False,
) -> DataFrame:
    """Join the product dimension to its all-time totals, defaulting missing totals to 0."""
    inventory = get_latest_inventory(snapshots) if latest_stock_only else snapshots
    totals = aggregate_product_totals(
        sales, inventory, shipments, performance, campaigns
    )
    return products.join(totals, "product_sku", "left").select(
        *products.columns, *map(reported, TOTAL_COLUMNS)
    )
