"""Cleaned order lines, updated incrementally from batches of new, revised and stale rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct

from chainmart.models.staging_commercial import ORDER_LINE_KEY, clean_sales_orders
from chainmart.operators.dedupe import keep_latest_version
from chainmart.operators.merge import merge
from chainmart.sources.tables import Table


class OrderLines:
    """Table at `path` holding the latest version of each order line by order date.

    Each line is stored with its raw values, which break ties with versions that arrive later.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def apply(self, batch: DataFrame, taxonomy: DataFrame) -> None:
        """Upsert a batch of ``sales_orders_raw`` rows, inserting new lines and replacing superseded ones."""
        raw_struct = struct(*batch.columns).alias("raw")

        def deduplicate_and_clean(versions: DataFrame) -> DataFrame:
            # Only raw values are shuffled. Existing lines keep their assigned SKU even if the mapping rules change.
            candidates = versions.selectExpr("raw.*", "product_sku AS stored_sku")
            latest = keep_latest_version(
                candidates, ORDER_LINE_KEY, "order_date", as_date=True
            )
            cleaned = clean_sales_orders(latest.select("*", raw_struct), taxonomy)
            return cleaned.withColumn(
                "product_sku", coalesce("stored_sku", "product_sku")
            ).drop("stored_sku")

        versions = batch.select(
            *ORDER_LINE_KEY, expr("string(NULL) AS product_sku"), raw_struct
        )
        raw_columns = [f"raw.`{column}`" for column in batch.columns]
        merge(
            self.table,
            versions,
            ORDER_LINE_KEY,
            deduplicate_and_clean,
            resent_if_equal=raw_columns,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("raw")
