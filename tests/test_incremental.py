"""Test that incremental tables reach the same state regardless of input batching, order and replays."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chainmart.functions.parsing import read_date
from chainmart.incremental.order_lines import OrderLines
from chainmart.incremental.product_history import ProductHistory
from chainmart.incremental.sales_fact import (
    MonthlySales,
    commercial_sales_late_feed_refresh,
)
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.models.staging_commercial import stage_sales_orders
from chainmart.models.taxonomy import SKU
from chainmart.plain_sql import get_standalone_sql
from chainmart.session import materialize
from chainmart.sources import tables
from tests.comparing import assert_matches_sql, assert_same_rows, create_raw_df
from tests.failures import stop_before_publishing
from tests.hostile import generate_adversarial_tables
from tests.shuffles import WIDE_TEXT, measure_shuffle_bytes


@pytest.fixture(scope="module")
def models(spark, hostile_dir):
    return Models(spark, hostile_dir)


def split_into_three_batches(spark, extract: str) -> list:
    rows = generate_adversarial_tables(seed=1)[extract]
    random.Random(0).shuffle(rows)
    return [create_raw_df(spark, extract, *rows[start::3]) for start in range(3)]


def test_incremental_order_lines_match_full_load(spark, models, tmp_path):
    first, second, third = split_into_three_batches(spark, "sales_orders_raw")
    lines = OrderLines(spark, str(tmp_path))
    lines.apply(first, models[TAXONOMY])
    rows_before = lines.read().collect()

    with stop_before_publishing(lines.table, version=2):
        lines.apply(second, models[TAXONOMY])
    assert_same_rows(lines.read().collect(), rows_before)

    for batch in (second, third, first):
        OrderLines(spark, str(tmp_path)).apply(batch, models[TAXONOMY])
    full_load = stage_sales_orders(
        models["sales_orders_raw"], models[TAXONOMY], compare_versions_as_dates=True
    )
    assert lines.read().dtypes == full_load.dtypes
    assert_same_rows(lines.read().collect(), full_load.collect())


def test_upsert_writes_only_changed_rows_and_prunes_by_key_range(
    spark, models, configure, tmp_path, monkeypatch
):
    def create_orders(start: int, end: int, order_date: str):
        orders = spark.range(start, end).selectExpr(
            "printf('SO-%06d', id) AS order_id", f"'{order_date}' AS order_date"
        )
        return create_raw_df(spark, "sales_orders_raw").unionByName(
            orders, allowMissingColumns=True
        )

    def list_data_files() -> set:
        return set(tmp_path.rglob("*.parquet"))

    monkeypatch.setattr(tables, "TASKS_PER_FOLDER", 4)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    lines = OrderLines(spark, str(tmp_path))
    lines.apply(create_orders(0, 32_000, "2025-06-01"), models[TAXONOMY])
    base_version = lines.table.latest()
    base_files = list_data_files()
    assert (len(base_files), len(base_version.paths)) == (32, 8)

    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    lines.apply(
        create_orders(0, 32_000, "2025-06-01")
        .sample(0.01, 1)
        .union(create_orders(0, 50, "2025-01-01")),
        models[TAXONOMY],
    )
    assert (list_data_files(), lines.table.latest().paths) == (
        base_files,
        base_version.paths,
    )

    scanned_paths = set()
    original_entries = lines.table.entries
    monkeypatch.setattr(
        lines.table,
        "entries",
        lambda version: scanned_paths.update(version.paths)
        or original_entries(version),
    )
    lines.apply(
        create_orders(31_950, 32_100, "2025-06-02").union(
            create_orders(7, 9, "2025-06-02")
        ),
        models[TAXONOMY],
    )
    *existing_paths, new_path = lines.table.latest().paths
    assert existing_paths == base_version.paths and scanned_paths & set(
        existing_paths
    ) == {existing_paths[0], existing_paths[-1]}
    assert lines.table.latest().extents[new_path][:2] == (152, 52)
    lines_by_day = dict(lines.read().groupBy("order_date").count().collect())
    assert lines_by_day == {date(2025, 6, 1): 31_948, date(2025, 6, 2): 152}


def test_taxonomy_changes_do_not_affect_stored_order_lines(spark, tmp_path):
    lines = OrderLines(spark, str(tmp_path))
    for order_id, standard_sku in [("SO-1", "SKU-1"), ("SO-2", "SKU-2")]:
        rule = {
            "mapping_type": SKU,
            "raw_value": "alias",
            "standard_value": standard_sku,
        }
        batch = create_raw_df(
            spark, "sales_orders_raw", {"order_id": order_id, "product_sku": "alias"}
        )
        lines.apply(batch, create_raw_df(spark, "taxonomy_lookup_raw", rule))
    assert dict(lines.read().select("order_id", "product_sku").collect()) == {
        "SO-1": "SKU-1",
        "SO-2": "SKU-2",
    }


def test_monthly_sales_ignore_stale_and_replayed_feeds(
    spark, models, hostile_dir, tmp_path
):
    first, second, third = split_into_three_batches(spark, "retail_pos_raw")
    sales = MonthlySales(spark, str(tmp_path))
    sales.rebuild(models["stg_sales_orders"], first, models[TAXONOMY])
    in_march = F.month(read_date("week_start_date")).eqNullSafe(3)
    sales.apply(second, models[TAXONOMY])
    before = sales.apply(third.filter(~in_march), models[TAXONOMY])
    after = sales.apply(third.filter(in_march), models[TAXONOMY])
    assert [path.partition("/")[2] for path in {*before.paths} ^ {*after.paths}] == [
        "month=2025-03-01/source_type=POS"
    ]
    assert sales.apply(first, models[TAXONOMY]).paths == after.paths
    assert_matches_sql(
        sales.read().drop("month"),
        get_standalone_sql("fact_commercial_sales"),
        hostile_dir,
    )


@pytest.mark.parametrize("extracts", ["hostile_dir", "tiny_dir"])
def test_late_feed_refresh(spark, request, extracts):
    location = request.getfixturevalue(extracts)
    changes = commercial_sales_late_feed_refresh(spark, location)
    assert_matches_sql(
        changes, get_standalone_sql("commercial_sales_late_feed_refresh"), location
    )


def test_refresh_without_late_feeds_is_noop(spark, hostile_dir):
    months = commercial_sales_late_feed_refresh(
        spark, hostile_dir, cutoff=date(2030, 1, 1)
    ).collect()
    assert months and all(
        not month.touched and month.rows_before == month.rows_after for month in months
    )


def test_late_arriving_product_record_splits_existing_version(spark, models, tmp_path):
    def create_products(*months_and_costs):
        return create_raw_df(
            spark,
            "products_raw",
            *[
                {
                    "product_sku": "P",
                    "updated_at": f"2025-0{month}-01",
                    "unit_cost": cost,
                }
                for month, cost in months_and_costs
            ],
        )

    history = ProductHistory(spark, str(tmp_path))
    january, february, march = (datetime(2025, month, 1) for month in (1, 2, 3))
    history.apply(create_products((1, "5"), (3, "5.001")), models[TAXONOMY])
    assert history.read().collect() == [("P", 1, None, 5, january, None)]

    with stop_before_publishing(history.versions, version=2):
        history.apply(create_products((2, None)), models[TAXONOMY])
    history.apply(create_products((2, None)), models[TAXONOMY])
    expected = [
        (1, 5, january, february),
        (2, None, february, march),
        (3, 5, march, None),
    ]
    assert_same_rows(
        history.read().drop("product_sku", "lifecycle_status").collect(), expected
    )


def test_incremental_product_history_matches_full_load(spark, models, tmp_path):
    full_load, incremental = (
        ProductHistory(spark, str(tmp_path / name)) for name in ("at_once", "piecemeal")
    )
    full_load.apply(models["products_raw"], models[TAXONOMY])
    first, second, third = split_into_three_batches(spark, "products_raw")
    for batch in (third, first, second, first):
        incremental.apply(batch, models[TAXONOMY])
    assert_same_rows(incremental.read().collect(), full_load.read().collect())


def test_large_batch_upsert_handles_new_updated_stale_and_replayed_lines(
    spark, models, tmp_path, always_sieve
):
    batches = split_into_three_batches(spark, "sales_orders_raw")
    first, second, third = (materialize(batch.coalesce(1)) for batch in batches)
    lines = OrderLines(spark, str(tmp_path))
    for batch in (first, third, second):
        lines.apply(batch, models[TAXONOMY])
    paths = lines.table.latest().paths
    lines.apply(third, models[TAXONOMY])
    assert lines.table.latest().paths == paths
    all_orders = batches[0].union(batches[1]).union(batches[2])
    full_load = stage_sales_orders(
        all_orders, models[TAXONOMY], compare_versions_as_dates=True
    )
    assert lines.read().dtypes == full_load.dtypes
    assert_same_rows(lines.read().collect(), full_load.collect())


def test_large_replayed_batch_is_compared_without_shuffling_full_rows(
    spark, models, tmp_path, always_sieve
):
    def create_orders(date_expr: str):
        columns = [
            "string(id) AS order_id",
            f"{date_expr} AS order_date",
            f"{WIDE_TEXT} AS cancel_reason",
        ]
        orders = spark.range(5000, numPartitions=1).selectExpr(*columns)
        return materialize(
            create_raw_df(spark, "sales_orders_raw").unionByName(
                orders, allowMissingColumns=True
            )
        )

    lines = OrderLines(spark, str(tmp_path))
    replayed_batch = create_orders("if(id < 5, '2025-06-02', '2025-06-01')")
    lines.apply(create_orders("'2025-06-01'"), models[TAXONOMY])
    assert (
        measure_shuffle_bytes(
            spark, lambda: lines.apply(replayed_batch, models[TAXONOMY])
        )
        < 5000 * 100
    )
    assert dict(lines.read().groupBy("order_date").count().collect()) == {
        date(2025, 6, 1): 4995,
        date(2025, 6, 2): 5,
    }
