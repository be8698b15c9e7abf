"""Streaming job that maintains current stock levels from inventory snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from chainmart.models.staging_supply import clean_inventory_snapshots
from chainmart.operators.dedupe import deduplicate_by_max
from chainmart.streaming.job import StreamJob

_KEY = ("warehouse_id", "product_sku")


def _latest(counts: DataFrame) -> DataFrame:
    return deduplicate_by_max(counts, _KEY, ["snapshot_date", "raw"])


class CurrentStock(StreamJob):
    """Maintain the latest snapshot per warehouse and SKU from an ``inventory_snapshots_raw`` stream.

    Snapshots are flagged if they are below safety stock or their quantities don't reconcile. A late-arriving older
    snapshot never overwrites a newer one. Rows without a parseable date, a warehouse or a SKU are dropped.
    """

    def __init__(self, spark: SparkSession, path: str, taxonomy: DataFrame):
        super().__init__(spark, path)
        self.taxonomy = taxonomy
        self.stock = self._table("stock")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_inventory_snapshots(
            batch_df.withColumn("raw", struct(*batch_df.columns)), self.taxonomy
        )
        snapshots_df = cleaned_df.dropna(subset=[*_KEY, "snapshot_date"]).selectExpr(
            *_KEY,
            "snapshot_date",
            "on_hand_qty",
            "allocated_qty",
            "available_qty",
            "safety_stock_qty",
            "available_qty < safety_stock_qty AS below_safety",
            "on_hand_qty - allocated_qty != available_qty AS unbalanced",
            "raw",
        )
        self._merge_once(self.stock, batch_id, snapshots_df, _KEY, _latest)

    def read(self) -> DataFrame:
        return self.stock.read().drop("raw")
