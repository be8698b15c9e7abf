"""Sales fact table partitioned by month, with upserts for late-arriving point-of-sale feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from chainmart.functions.calendar import month_start
from chainmart.functions.measures import reported, sum_columns
from chainmart.functions.parsing import read_date
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.models.facts import build_retail_sales, build_wholesale_sales
from chainmart.models.staging_commercial import (
    FEED_ORDER,
    extract_retail_pos_keys,
    latest_feed,
    cast_retail_pos,
)
from chainmart.operators.dedupe import deduplicate_by_max
from chainmart.operators.merge import merge
from chainmart.operators.stacking import union_by_name
from chainmart.session import new_scratch_path
from chainmart.sources.tables import Table, Version

_RETAIL_WEEK_KEY = ("transaction_date", "source_type", "customer_id", "product_sku")


def _pos_to_sales(keyed_pos: DataFrame) -> DataFrame:
    return build_retail_sales(cast_retail_pos(keyed_pos), *FEED_ORDER)


def _latest(feed_rows: DataFrame) -> DataFrame:
    return deduplicate_by_max(feed_rows, _RETAIL_WEEK_KEY, FEED_ORDER)


def _with_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("month", month_start("transaction_date"))


class MonthlySales:
    """Sales fact table at `path`, partitioned by month and source so that retail feeds never rewrite wholesale rows.

    Retail rows are stored with their feed metadata to distinguish stale feeds from restatements.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=["month", "source_type"])

    def rebuild(
        self, orders: DataFrame, pos_raw: DataFrame, taxonomy: DataFrame
    ) -> Version:
        """Rebuild the full fact table from staged order lines and ``retail_pos_raw`` rows."""
        sales = union_by_name(
            [
                build_wholesale_sales(orders),
                _pos_to_sales(latest_feed(extract_retail_pos_keys(pos_raw, taxonomy))),
            ]
        )
        return self.table.overwrite(_with_month(sales), _RETAIL_WEEK_KEY)

    def apply(self, pos_raw: DataFrame, taxonomy: DataFrame) -> Version:
        """Upsert new and restated weeks. Month partitions with no rows in the feed are neither read nor written."""
        return merge(
            self.table,
            _with_month(_pos_to_sales(extract_retail_pos_keys(pos_raw, taxonomy))),
            _RETAIL_WEEK_KEY,
            _latest,
        )

    def read(self, version: Version | None = None) -> DataFrame:
        """Return the fact rows with the ``month`` partition column appended."""
        return self.table.read(version).drop(*FEED_ORDER)


def commercial_sales_late_feed_refresh(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 12, 1),
) -> DataFrame:
    """Build the sales fact table using feeds dated before `cutoff`, merge the later feeds and report the changes.

    Return one row per month with row counts and units before and after the merge, and whether a late feed touched it.
    """
    models = Models(spark, location)
    feeds = models["retail_pos_raw"]
    taxonomy = models[TAXONOMY]
    is_late = coalesce(read_date("feed_date") >= cutoff, lit(False))
    late_feeds = feeds.filter(is_late)

    sales = MonthlySales(spark, output_dir or new_scratch_path(spark, "monthly-sales"))
    version_before = sales.rebuild(
        models["stg_sales_orders"], feeds.filter(~is_late), taxonomy
    )
    version_after = sales.apply(late_feeds, taxonomy)

    comparison = union_by_name(
        [
            sales.read(version_before).selectExpr(
                "month", "1 AS rows_before", "units AS units_before"
            ),
            sales.read(version_after).selectExpr(
                "month", "1 AS rows_after", "units AS units_after"
            ),
            late_feeds.select(
                month_start(read_date("week_start_date")).alias("month"),
                lit(1).alias("late_rows"),
            ),
        ]
    )
    return (
        comparison.groupBy("month")
        .agg(
            *sum_columns(
                "rows_before", "rows_after", "units_before", "units_after", "late_rows"
            )
        )
        .withColumn("touched", col("late_rows") > 0)
        .select(
            "month",
            "rows_before",
            "rows_after",
            reported("units_before"),
            reported("units_after"),
            "touched",
        )
    )
