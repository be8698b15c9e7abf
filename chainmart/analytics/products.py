"""Product reports: sales rankings, health metrics, SKU alias resolution and entity resolution."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from chainmart.analytics.marketing import with_campaign_columns
from chainmart.functions.measures import (
    zero_if_null,
    safe_divide,
    ratio_in_millionths,
    reported,
    sum_columns,
    weeks_of_supply,
)
from chainmart.functions.text import is_non_empty
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.models.facts import DEMAND_WINDOW_DAYS, get_demand_window_start
from chainmart.models.mart import get_latest_inventory, aggregate_marketing_by_listing
from chainmart.models.staging_products import clean_products
from chainmart.models.taxonomy import SKU, get_mapping_rules
from chainmart.operators.graphs import connected_components, find_roots
from chainmart.operators.lookup import lookup_join
from chainmart.operators.ranking import with_ranks
from chainmart.operators.stacking import union_by_name
from chainmart.session import materialize
from chainmart.settings import Settings


def _with_totals(products: DataFrame, *measure_dfs: DataFrame) -> DataFrame:
    """Return each product that has a SKU with the exact sum of every measure in `measure_dfs`, defaulting to 0."""
    unioned = union_by_name(measure_dfs)
    measures = [column for column in unioned.columns if column != "product_sku"]
    per_sku = unioned.groupBy("product_sku").agg(*sum_columns(*measures))
    valid_products = products.dropna(subset="product_sku").select(
        "product_sku", "product_name"
    )
    return valid_products.join(per_sku, "product_sku", "left").withColumns(
        {column: zero_if_null(column) for column in measures}
    )


def rank_products(
    products: DataFrame, sales: DataFrame, performance: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Rank products by units sold, marketing spend and units sold per unit of spend.

    The totals match the product mart, but are ranked before being cast to double so that ties are exact.
    """
    totals = _with_totals(
        products,
        sales.selectExpr("product_sku", "units AS total_units_sold"),
        aggregate_marketing_by_listing(performance, campaigns).select(
            "product_sku", "total_marketing_spend"
        ),
    )
    units = col("total_units_sold")
    spend = col("total_marketing_spend")
    rank_columns = {
        "units_rank": "total_units_sold",
        "spend_rank": "total_marketing_spend",
        "efficiency_rank": "efficiency",
    }
    return with_ranks(
        totals.withColumn("efficiency", ratio_in_millionths(units, spend)), rank_columns
    ).select(
        "product_sku",
        "product_name",
        reported("total_units_sold"),
        reported("total_marketing_spend"),
        safe_divide(units, spend).alias("units_per_spend"),
        *rank_columns,
    )


def product_sales_ranking(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report product rankings to compare sales with marketing spend; see `rank_products`."""
    models = Models(spark, location, settings)
    return rank_products(
        models.upto("stg_products", "product_name"),
        models.upto("fact_commercial_sales", "units"),
        models["stg_marketing_performance"],
        models["stg_marketing_campaigns"],
    )


def compute_product_health(
    products: DataFrame,
    sales: DataFrame,
    snapshots: DataFrame,
    performance: DataFrame,
    campaigns: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute each product's available stock, recent sales, weeks of supply and cumulative marketing totals on `as_of`.

    Unlike the mart, this uses only each warehouse's latest snapshot and counts each day of marketing performance once.
    """
    stock = get_latest_inventory(snapshots.filter(col("snapshot_date") <= as_of))
    recent_sales = sales.filter(
        col("transaction_date").between(
            as_of - timedelta(days=DEMAND_WINDOW_DAYS - 1), as_of
        )
    )
    performance_to_date = performance.filter(col("performance_date") <= as_of)
    campaign_totals = performance_to_date.groupBy("campaign_id").agg(
        *sum_columns("spend", "conversions")
    )
    marketing = with_campaign_columns(
        campaign_totals, campaigns, "product_sku", how="inner"
    )
    avg_daily_sales = col("units_30_days").cast("double") / DEMAND_WINDOW_DAYS
    return _with_totals(
        products,
        stock.selectExpr("product_sku", "available_qty AS current_available"),
        recent_sales.selectExpr("product_sku", "units AS units_30_days"),
        marketing.selectExpr(
            "product_sku",
            "spend AS marketing_spend",
            "conversions AS marketing_conversions",
        ),
    ).select(
        "product_sku",
        "product_name",
        reported("current_available"),
        reported("units_30_days"),
        weeks_of_supply("current_available", avg_daily_sales).alias("weeks_of_supply"),
        reported("marketing_spend"),
        reported("marketing_conversions"),
    )


def product_health_current(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report health metrics for each product on ``settings.as_of``; see `compute_product_health`."""
    models = Models(spark, location, settings)
    return compute_product_health(
        models.upto("stg_products", "product_name"),
        models.upto(
            "fact_commercial_sales",
            "units",
            since=get_demand_window_start(models.settings.as_of),
        ),
        models.upto("stg_inventory_snapshots", "available_qty"),
        models["stg_marketing_performance"],
        models["stg_marketing_campaigns"],
        models.settings.as_of,
    )


def resolve_aliases(taxonomy: DataFrame) -> DataFrame:
    """Resolve each SKU alias transitively; ``final_sku`` and ``hops`` are null if the mapping rules lead to a cycle.

    Staging applies only one mapping step, so a multi-hop alias still has an outdated code after staging. If an alias
    has multiple ``targets``, the maximum value is used.
    """
    aliases = (
        get_mapping_rules(taxonomy, SKU)
        .filter("raw_value != standard_value")
        .distinct()
        .groupBy(col("raw_value").alias("node"))
        .agg(count("*").alias("targets"), F.max("standard_value").alias("parent"))
    )
    return aliases.join(find_roots(aliases), "node").selectExpr(
        "node AS alias",
        "targets",
        "parent AS next_sku",
        "root AS final_sku",
        "depth AS hops",
    )


def sku_alias_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Report alias chains and cycles in the SKU mapping rules; see `resolve_aliases`."""
    return resolve_aliases(Models(spark, location)[TAXONOMY])


def group_products(products: DataFrame) -> DataFrame:
    """Group SKUs into connected components by shared ``alt_sku``, using each component's minimum SKU as its ID.

    Each SKU is linked only to the minimum SKU with the same code, so a widely shared code adds just one edge per SKU.
    """
    sku_pairs = materialize(
        products.dropna(subset="product_sku")
        .select("product_sku", "alt_sku")
        .distinct()
    )
    min_skus = (
        sku_pairs.filter(is_non_empty("alt_sku"))
        .groupBy("alt_sku")
        .agg(F.min("product_sku").alias("b"))
    )
    edges = lookup_join(sku_pairs, min_skus, ["alt_sku"], "inner").selectExpr(
        "product_sku AS a", "b"
    )
    members = (
        sku_pairs.select("product_sku")
        .distinct()
        .join(
            connected_components(edges).toDF("product_sku", "group_sku"),
            "product_sku",
            "left",
        )
        .withColumn("group_sku", coalesce("group_sku", "product_sku"))
    )
    return lookup_join(
        members,
        members.groupBy("group_sku").agg(count("*").alias("group_size")),
        ["group_sku"],
    )


def product_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Report SKUs that identify the same product across source systems and reissues; see `group_products`."""
    models = Models(spark, location)
    return group_products(clean_products(models["products_raw"], models[TAXONOMY]))
