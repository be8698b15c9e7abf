"""Test that the query plans for large extracts return the same rows as those for small ones. All data is synthetic."""

import pytest

from chainmart.models.catalog import Models
from chainmart.models.staging_commercial import stage_retail_pos
from chainmart.plain_sql import get_standalone_sql
from chainmart.quality.rules import sales_of_unknown_products
from chainmart.session import materialize
from tests.comparing import assert_matches_sql, create_raw_df
from tests.shuffles import WIDE_TEXT, measure_shuffle_bytes

pytestmark = pytest.mark.usefixtures("always_sieve")


@pytest.mark.parametrize(
    "model",
    [
        "fact_commercial_sales",
        "stg_inventory_snapshots",
        "stg_purchase_orders",
        "fact_shipment_fulfillment",
    ],
)
def test_models_match_reference_sql(spark, hostile_dir, model):
    assert_matches_sql(
        Models(spark, hostile_dir)[model], get_standalone_sql(model), hostile_dir
    )


def test_staging_shuffles_only_rows_with_duplicate_keys(spark):
    columns = [
        "string(id % 4990) AS retailer_id",
        "'P' AS product_sku",
        f"{WIDE_TEXT} AS currency",
    ]
    feeds = spark.range(5000, numPartitions=1).selectExpr(*columns)
    raw_pos = materialize(
        create_raw_df(spark, "retail_pos_raw").unionByName(
            feeds, allowMissingColumns=True
        )
    )
    staged_pos = stage_retail_pos(raw_pos, create_raw_df(spark, "taxonomy_lookup_raw"))
    rows = []
    assert (
        measure_shuffle_bytes(spark, lambda: rows.extend(staged_pos.collect()))
        < 5000 * 50
    )
    assert sorted(int(row.retailer_id) for row in rows) == list(range(4990))


def test_orphan_product_check_does_not_shuffle_matched_sales(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    sku_expr = "CASE WHEN id > 2 THEN string(id % 50) WHEN id > 0 THEN 'unknown' END AS product_sku"
    sales = materialize(
        spark.range(5000, numPartitions=1).selectExpr(
            "id", sku_expr, f"{WIDE_TEXT} AS note"
        )
    )
    products = spark.range(50, numPartitions=1).selectExpr("string(id) AS product_sku")
    orphans = sales_of_unknown_products(sales, products)
    rows = []
    assert (
        measure_shuffle_bytes(spark, lambda: rows.extend(orphans.collect())) < 5000 * 50
    )
    assert sorted(row.id for row in rows) == [0, 1, 2]
