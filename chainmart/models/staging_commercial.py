"""Staging models for wholesale orders, retail point-of-sale (POS) feeds and marketing data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from chainmart.functions.measures import zero_if_null
from chainmart.functions.parsing import (
    parse_date_columns,
    parse_number_columns,
    read_date,
    read_number,
    starts_with_digit,
)
from chainmart.functions.text import (
    ascii_upper,
    is_non_empty,
    replace_substring,
    remove_substring,
)
from chainmart.models.taxonomy import REGION, SKU, apply_taxonomy
from chainmart.operators.dedupe import (
    deduplicate_repeated_keys,
    deduplicate_by_max,
    keep_latest_version,
)

ORDER_LINE_KEY = ("order_id", "order_line_id")
POS_KEY = ("retailer_id", "week_start_date", "product_sku")

# Ordering for POS deduplication: keep the latest feed date, breaking ties by the greatest raw row.
FEED_ORDER = ("feed_date", "raw")


def clean_sales_orders(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Standardize SKUs and cast order line columns. Non-numeric ordered units fall back to shipped units."""
    units = when(starts_with_digit("ordered_units"), col("ordered_units")).otherwise(
        col("shipped_units")
    )
    return (
        apply_taxonomy(raw, taxonomy, product_sku=SKU)
        .withColumn("ordered_units", units)
        .withColumns(
            {
                **parse_date_columns("order_date", "requested_ship_date", "ship_date"),
                **parse_number_columns("ordered_units", "shipped_units", "unit_price"),
                "order_status": ascii_upper("order_status"),
                "currency": ascii_upper("currency"),
            }
        )
    )


def stage_sales_orders(
    raw: DataFrame, taxonomy: DataFrame, compare_versions_as_dates: bool = False
) -> DataFrame:
    """Deduplicate and clean order lines, keeping the latest version by order date. Cancelled lines are retained."""
    latest = keep_latest_version(
        raw, ORDER_LINE_KEY, "order_date", as_date=compare_versions_as_dates
    )
    return clean_sales_orders(latest, taxonomy)


def extract_retail_pos_keys(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Extract each POS row's cleaned key and feed date, preserving the original values in the ``raw`` struct column."""
    keyed = raw.select(
        "retailer_id",
        read_date("week_start_date").alias("week_start_date"),
        "product_sku",
        read_date("feed_date").alias("feed_date"),
        struct(*raw.columns).alias("raw"),
    )
    return apply_taxonomy(keyed, taxonomy, "distinct", product_sku=SKU)


def latest_feed(versions: DataFrame) -> DataFrame:
    """Return the record from the latest feed for each retailer, week and SKU."""
    return deduplicate_by_max(versions, POS_KEY, FEED_ORDER)


def cast_retail_pos(keyed: DataFrame) -> DataFrame:
    """Flatten and cast the measures in the ``raw`` struct produced by `extract_retail_pos_keys`."""
    measures = (
        "store_count",
        "pos_units",
        "pos_sales",
        "on_hand_units",
        "on_order_units",
    )
    flattened = keyed.select(
        *POS_KEY,
        *[f"raw.{column}" for column in (*measures, "currency")],
        "feed_date",
        "raw",
    )
    return flattened.withColumns(
        {
            **parse_number_columns(*measures),
            "on_hand_units": zero_if_null(read_number("on_hand_units")),
            "currency": ascii_upper("currency"),
        }
    )


def stage_retail_pos(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Deduplicate by retailer, week and standard SKU, keeping the latest feed. Negative values are retained."""
    return cast_retail_pos(
        deduplicate_repeated_keys(
            extract_retail_pos_keys(raw, taxonomy), POS_KEY, latest_feed
        )
    ).drop("raw")


def stage_marketing_campaigns(
    raw: DataFrame, taxonomy: DataFrame, one_row_per_campaign: bool = False
) -> DataFrame:
    """Clean campaigns with a non-empty start date. Social campaigns with a positive budget become Paid Social."""
    mapped = apply_taxonomy(
        raw.filter(is_non_empty("campaign_start_date")),
        taxonomy,
        "all",
        product_sku=SKU,
        region=REGION,
    )
    is_paid_social = (col("channel") == "Social") & (read_number("budget") > 0)
    campaigns = mapped.withColumns(
        {
            **parse_date_columns("campaign_start_date", "campaign_end_date"),
            "platform": remove_substring("platform", " "),
            "channel": when(is_paid_social, "Paid Social").otherwise(col("channel")),
            "budget": when(
                starts_with_digit("budget"), read_number("budget")
            ).otherwise(0),
            "currency": ascii_upper("currency"),
            "taxonomy_code": replace_substring("taxonomy_code", "-NAM", "-NA"),
        }
    )
    return deduplicate_campaigns(campaigns) if one_row_per_campaign else campaigns


def deduplicate_campaigns(campaigns: DataFrame) -> DataFrame:
    """Keep one row per non-null campaign ID to avoid double counting."""
    return deduplicate_by_max(
        campaigns.dropna(subset="campaign_id"), ["campaign_id"], campaigns.columns
    )


def stage_marketing_performance(raw: DataFrame) -> DataFrame:
    """Clean daily marketing metrics with a non-empty date. Duplicates and negative values are retained."""
    return raw.filter(is_non_empty("performance_date")).withColumns(
        {
            **parse_date_columns("performance_date"),
            **parse_number_columns(
                "impressions", "clicks", "spend", "conversions", "revenue"
            ),
            "video_views": zero_if_null(read_number("video_views")),
            "platform": remove_substring("platform", " "),
            "currency": ascii_upper("currency"),
        }
    )
