"""Measure the impact of the default staging rules, to help decide whether to enable their optional settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from chainmart.functions.measures import zero_if_null, reported, sum_columns
from chainmart.functions.parsing import read_date
from chainmart.models.catalog import Models
from chainmart.operators.stacking import union_by_name
from chainmart.settings import Settings

# Extracts with versioned records, mapped to their (id, optional line id, version date) columns.
VERSIONED_SOURCES = {
    "sales_orders_raw": ("order_id", "order_line_id", "order_date"),
    "purchase_orders_raw": ("po_id", "po_line_id", "po_create_date"),
    "shipments_raw": ("shipment_id", None, "ship_date"),
}


def find_misordered_versions(versions: DataFrame) -> DataFrame:
    """Return keys whose lexicographically greatest ``date_text`` is not their latest date.

    All other columns form the key.
    """
    key_columns = [column for column in versions.columns if column != "date_text"]
    return (
        versions.groupBy(*key_columns)
        .agg(
            F.max("date_text").alias("kept_text"),
            F.max(read_date("date_text")).alias("latest_date"),
        )
        .filter(~col("latest_date").eqNullSafe(read_date("kept_text")))
    )


def audit_version_order(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines, purchase order lines and shipments that staging deduplicates to a stale version.

    This happens when versions use different date formats. `Settings.compare_versions_as_dates` prevents it.
    """
    models = Models(spark, location)
    return find_misordered_versions(
        union_by_name(
            models[table].selectExpr(
                f"'{table}' AS table_name",
                f"{id_column} AS record_id",
                f"string({line_id_column or 'NULL'}) AS line_id",
                f"{date_column} AS date_text",
            )
            for table, (
                id_column,
                line_id_column,
                date_column,
            ) in VERSIONED_SOURCES.items()
        )
    )


def find_duplicate_campaigns(campaigns: DataFrame, performance: DataFrame) -> DataFrame:
    """Return each duplicated campaign id in staging, with its actual spend and the spend counted in product totals.

    ``variants`` counts the campaign's distinct rows, ignoring platform; 1 means they are otherwise identical.
    """
    comparison_columns = [
        column for column in campaigns.columns if column != "platform"
    ]
    duplicates = (
        campaigns.dropna(subset="campaign_id")
        .groupBy(*comparison_columns)
        .count()
        .groupBy("campaign_id")
        .agg(F.sum("count").alias("listings"), count("*").alias("variants"))
        .filter("listings > 1")
    )
    inflated_spend = zero_if_null("spend") * col("listings") * col("listings")
    return duplicates.join(
        performance.groupBy("campaign_id").agg(*sum_columns("spend")),
        "campaign_id",
        "left",
    ).withColumns(
        {
            "spend": reported("spend"),
            "counted_spend": inflated_spend.cast("double"),
        }
    )


def audit_campaign_listings(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Report duplicate campaigns and how much the duplication inflates their spend; see `find_duplicate_campaigns`.

    `Settings.one_row_per_campaign` prevents the duplication.
    """
    models = Models(spark, location, settings)
    return find_duplicate_campaigns(
        models["stg_marketing_campaigns"], models["stg_marketing_performance"]
    )
