"""SCD Type 2 history of each product's status and cost."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from chainmart.functions.calendar import epoch_hours
from chainmart.models.staging_products import clean_products
from chainmart.operators.dedupe import deduplicate_by_max
from chainmart.operators.merge import KeyScope, merge, replace_key_groups
from chainmart.operators.sequences import with_adjacent_rows
from chainmart.session import temporary_copy
from chainmart.sources.tables import Table

# A change in any of these columns starts a new version.
TRACKED_COLUMNS = ("lifecycle_status", "unit_cost")

_RECORD_KEY = ("product_sku", "updated_ts")


def build_scd2_versions(records: DataFrame) -> DataFrame:
    """Build numbered SCD2 versions, each valid until the next, from records unique by SKU and ``updated_ts``."""
    window_options = {
        "keys": ["product_sku"],
        "order": ["updated_ts"],
        "block": epoch_hours("updated_ts"),
    }
    with_previous = with_adjacent_rows(
        records, **window_options, columns=TRACKED_COLUMNS
    )
    changes = with_previous.filter(
        ~col("previous").eqNullSafe(struct(*TRACKED_COLUMNS))
    ).select(*_RECORD_KEY, *TRACKED_COLUMNS)
    return with_adjacent_rows(
        changes, **window_options, columns=["updated_ts"]
    ).selectExpr(
        "product_sku",
        "int(position) AS version",
        *TRACKED_COLUMNS,
        "updated_ts AS valid_from",
        "next.updated_ts AS valid_to",
    )


class ProductHistory:
    """Product history tables stored under `path`.

    Unchanged records are also retained, because a late-arriving record just before one can turn it into a change.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = Table(spark, f"{path}/records")
        self.versions = Table(spark, f"{path}/versions")

    def apply(self, batch: DataFrame, taxonomy: DataFrame) -> None:
        """Upsert a batch of ``products_raw`` rows and recompute versions for only the SKUs in that batch."""
        cleaned = clean_products(batch, taxonomy).dropna(subset=_RECORD_KEY)
        with temporary_copy(
            cleaned.select(*_RECORD_KEY, *TRACKED_COLUMNS, "raw")
        ) as updates:
            merged = merge(
                self.records,
                updates,
                _RECORD_KEY,
                lambda df: deduplicate_by_max(df, _RECORD_KEY, ["raw"]),
            )
            skus = updates.select("product_sku")
            with KeyScope(skus).stored_rows(self.records, merged) as records:
                versions = build_scd2_versions(updates if records is None else records)
                replace_key_groups(
                    self.versions, skus, versions, ["product_sku", "version"]
                )

    def read(self) -> DataFrame:
        return self.versions.read()
