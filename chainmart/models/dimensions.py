"""Dimension tables for products, partners and dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, substring

from chainmart.functions.calendar import days_from_sunday, week_from_first_monday
from chainmart.operators.timeline import explode_date_range

PRODUCT_COLUMNS = (
    "product_sku",
    "product_name",
    "brand_family",
    "franchise",
    "category",
    "sub_category",
    "age_grade",
    "division",
    "lifecycle_status",
    "unit_cost",
)


def product_dimension(products: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Join staged products to their division. Duplicate SKUs in the staged hierarchy produce duplicate rows."""
    return products.join(
        hierarchy.select("product_sku", "division"), "product_sku", "left"
    ).select(*PRODUCT_COLUMNS)


def partner_dimension(staged: DataFrame) -> DataFrame:
    """Pass through staged customers, suppliers or warehouses to give reports a stable table name."""
    return staged


def carrier_dimension(carriers: DataFrame) -> DataFrame:
    """Return distinct carrier records. A carrier with conflicting records has multiple rows."""
    return carriers.distinct()


def get_sales_date_range(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Return one row with the ``first_day`` and ``last_day`` across orders and POS data, or nulls if both are empty."""
    dates = orders.select(col("order_date").alias("day")).union(
        pos.select("week_start_date")
    )
    return dates.agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))


def date_dimension(orders: DataFrame, pos: DataFrame) -> DataFrame:
    """Build one row per day of sales history with string calendar attributes, or one all-null row if there is none."""
    dates = explode_date_range(
        get_sales_date_range(orders, pos), "first_day", "last_day", "date_key"
    )
    iso_date = col("date_key").cast("string")
    return dates.select(
        "date_key",
        iso_date.alias("full_date"),
        substring(iso_date, 1, 4).alias("year"),
        substring(iso_date, 6, 2).alias("month"),
        lpad(week_from_first_monday("date_key").cast("string"), 2, "0").alias(
            "week_of_year"
        ),
        days_from_sunday("date_key").cast("string").alias("day_of_week"),
    )
