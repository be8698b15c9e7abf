"""Streaming upserts of weekly point-of-sale data as retailers deliver and restate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from chainmart.functions.parsing import read_date
from chainmart.models.staging_commercial import (
    extract_retail_pos_keys,
    latest_feed,
    cast_retail_pos,
)
from chainmart.streaming.job import StreamJob

# The week is the leading key column, so a merge only compares a feed with stored rows for the weeks it covers.
_KEY = ("week_start_date", "retailer_id", "product_sku")


def _cast_latest_versions(versions: DataFrame) -> DataFrame:
    return cast_retail_pos(latest_feed(versions))


class RetailFeed(StreamJob):
    """Maintain the latest record per retailer, week and SKU from a stream of ``retail_pos_raw``.

    A late-arriving older feed never overwrites newer data. Rows missing a retailer, a SKU or a parseable week are
    written unchanged to the `set_aside` quarantine table.
    """

    def __init__(self, spark: SparkSession, path: str, taxonomy: DataFrame):
        super().__init__(spark, path)
        self.taxonomy = taxonomy
        self.weeks = self._table("weeks")
        self.set_aside = self._table("set_aside")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        has_required_ids = expr("retailer_id IS NOT NULL AND product_sku IS NOT NULL")
        is_valid = has_required_ids & read_date("week_start_date").isNotNull()
        updates_df = extract_retail_pos_keys(batch_df.filter(is_valid), self.taxonomy)
        self._append_once(self.set_aside, batch_id, batch_df.filter(~is_valid))
        self._merge_once(self.weeks, batch_id, updates_df, _KEY, _cast_latest_versions)

    def read(self) -> DataFrame:
        return self.weeks.read().drop("raw")
