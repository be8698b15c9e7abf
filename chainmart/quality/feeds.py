"""Health metrics for each retailer's point-of-sale feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, try_divide

from chainmart.functions.calendar import week_start
from chainmart.functions.measures import DAYS_PER_WEEK, sum_columns
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.models.staging_commercial import (
    POS_KEY,
    extract_retail_pos_keys,
    cast_retail_pos,
)


def compute_feed_health(pos_versions: DataFrame) -> DataFrame:
    """Compute missing weeks, average delay, and restated and negative report counts per retailer.

    `pos_versions` holds every delivered row, before deduplication. A report is one SKU's figures for one week. It is
    restated if the units differ between deliveries, and negative (indicating returns) if any has negative units.
    Its delay is the number of days from the start of the week to its first delivery.
    """
    reports = (
        pos_versions.dropna(subset=POS_KEY)
        .groupBy(*POS_KEY)
        .agg(
            (F.min("pos_units") < F.max("pos_units")).alias("restated"),
            (F.min("pos_units") < 0).alias("negative"),
            datediff(F.min("feed_date"), "week_start_date").alias("delay"),
        )
    )
    weekly_stats = reports.groupBy(
        "retailer_id", week_start("week_start_date").alias("week")
    ).agg(
        count("*").alias("reports"),
        count_if("restated").alias("restated_reports"),
        count_if("negative").alias("negative_reports"),
        F.sum("delay").alias("delay_days"),
        count("delay").alias("dated_reports"),
    )
    weeks_spanned = (datediff(F.max("week"), F.min("week")) / DAYS_PER_WEEK).cast(
        "bigint"
    ) + 1
    return weekly_stats.groupBy("retailer_id").agg(
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        (weeks_spanned - count("*")).alias("skipped_weeks"),
        *sum_columns("reports", "restated_reports", "negative_reports"),
        try_divide(F.sum("delay_days"), F.sum("dated_reports")).alias("avg_delay_days"),
    )


def audit_retail_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Report gaps, delays, restatements and negative units in each retailer's feed; see `compute_feed_health`."""
    models = Models(spark, location)
    return compute_feed_health(
        cast_retail_pos(
            extract_retail_pos_keys(models["retail_pos_raw"], models[TAXONOMY])
        )
    )
