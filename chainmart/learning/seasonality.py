"""Decompose POS sales into a base level per retailer-SKU pair and a shared seasonal index per period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chainmart.operators.lookup import lookup_join

RETAILER_SKU_KEY = ["retailer_id", "product_sku"]

# Shrink each period's index towards 1 as if this many extra retailer-SKU pairs had sold exactly their base level.
PRIOR_PAIRS = 2


def with_seasonal_index(
    df: DataFrame, seasonal_index: DataFrame, period_column: str
) -> DataFrame:
    """Add the seasonal ``index`` to each row, defaulting to 1 for periods without an estimate."""
    return lookup_join(df, seasonal_index, [period_column]).fillna(1.0, "index")


def estimate_base_levels(indexed_sales: DataFrame) -> DataFrame:
    """Estimate each retailer-SKU pair's ``level``: its weekly units at a seasonal index of 1."""
    return indexed_sales.groupBy(*RETAILER_SKU_KEY).agg(
        (F.sum("units") / F.sum("index")).alias("level")
    )


def estimate_seasonal_index(
    weekly_sales: DataFrame, period_column: str, num_iterations: int = 2
) -> DataFrame:
    """Estimate each period's ``index``: the mean ratio of sales to base level. ``units`` must not be negative.

    Retailer-SKU pairs cover different date ranges, so one observed only in peak season gets an inflated level. Each
    further iteration corrects the levels with the current index and re-estimates the index. Pairs are weighted
    equally, so the largest retailer doesn't dominate the estimate.
    """
    indexed_sales = weekly_sales.withColumn("index", lit(1.0))
    for _ in range(num_iterations):
        sales_with_levels = lookup_join(
            weekly_sales,
            estimate_base_levels(indexed_sales).filter("level > 0"),
            RETAILER_SKU_KEY,
            "inner",
        )
        shrunk_mean = (F.sum(col("units") / col("level")) + PRIOR_PAIRS) / (
            count("*") + PRIOR_PAIRS
        )
        seasonal_index = sales_with_levels.groupBy(period_column).agg(
            shrunk_mean.alias("index")
        )
        indexed_sales = with_seasonal_index(weekly_sales, seasonal_index, period_column)
    return seasonal_index
