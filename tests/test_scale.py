"""Tests for query plan scalability, including skew handling, broadcast thresholds and column pruning."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count_if, expr, spark_partition_id

from chainmart.analytics.logistics import carrier_scorecard
from chainmart.models import views
from chainmart.models.mart import aggregate_marketing_by_listing
from chainmart.operators.lookup import prepare_lookup_table, lookup_join
from chainmart.operators.ranking import with_preceding_sum
from chainmart.operators.timeline import periods_to_changes
from chainmart.plain_sql import get_standalone_sql
from chainmart.quality.checks import check_unique_keys
from chainmart.sources.extracts import stream_extract
from chainmart.streaming.shipments import ShipmentMilestones
from tests.comparing import assert_matches_sql
from tests.hostile import write_extract


def get_executed_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: lookup_join(df, lookup_df, ["key"]),
        lambda df, lookup_df: df.join(prepare_lookup_table(lookup_df), "key", "left"),
    ],
)
def test_skewed_key_is_split_across_partitions_when_lookup_cannot_be_broadcast(
    spark, configure, join
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 999)) AS key", "id"
    )
    lookup_df = skewed_df.groupBy("key").agg(
        F.max("id").cast("string").alias("highest")
    )
    partition_counts_df = (
        join(skewed_df, lookup_df)
        .groupBy(spark_partition_id())
        .agg(count_if(expr("id <= highest")))
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 25_000


def test_only_mapping_rules_within_threshold_are_broadcast(
    spark, configure, sample_dir
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "2000"})
    shipments_df = views.stg_shipments(spark, sample_dir)
    joins = re.findall(r"(\w+Join) \[(\w+)", get_executed_plan(shipments_df))
    assert sorted(joins) == [
        ("BroadcastHashJoin", "warehouse_id"),
        ("SortMergeJoin", "product_sku"),
    ]
    assert_matches_sql(shipments_df, get_standalone_sql("stg_shipments"), sample_dir)


def test_mart_does_not_require_broadcast_joins(spark, configure, hostile_dir):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    mart_df = views.mart_product_performance(spark, hostile_dir)
    assert_matches_sql(
        mart_df, get_standalone_sql("mart_product_performance"), hostile_dir
    )
    assert "Broadcast" not in get_executed_plan(mart_df)


@pytest.mark.parametrize(
    "model",
    [
        views.stg_products,
        views.stg_product_hierarchy,
        views.stg_customers,
        views.stg_sales_orders,
        views.stg_retail_pos,
        views.stg_inventory_snapshots,
        views.stg_purchase_orders,
        views.stg_shipments,
    ],
)
def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir, model):
    plan = get_executed_plan(model(spark, tiny_dir))
    assert (
        plan.count("row_number(), 1, Partial") == plan.count("Window [row_number()") > 0
    )


def test_mart_prunes_unused_columns_from_scans(spark, tiny_dir):
    plan = get_executed_plan(views.mart_product_performance(spark, tiny_dir))
    scanned_columns = " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan))
    assert "ordered_units" in scanned_columns
    assert not re.search(
        "unit_price|cancel_reason|pos_sales|safety_stock_qty|tracking_number",
        scanned_columns,
    )


def test_unused_mapping_joins_are_eliminated(spark, tiny_dir):
    assert "raw_value" not in get_executed_plan(carrier_scorecard(spark, tiny_dir))


def test_marketing_aggregation_avoids_join_explosion_on_duplicate_campaigns(spark):
    campaigns_df = spark.range(100_000).selectExpr(
        "'CMP-1' AS campaign_id", "'SKU-1' AS product_sku"
    )
    performance_df = campaigns_df.selectExpr(
        "campaign_id", "2BD AS spend", "1BD AS clicks", "0BD AS conversions"
    )
    assert aggregate_marketing_by_listing(performance_df, campaigns_df).collect() == [
        ("SKU-1", 2 * 10**15, 10**15, 0)
    ]


def test_nested_periods_for_skewed_key_are_resolved_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    periods_df = spark.range(20_000).selectExpr(
        "'SKU-1' AS sku",
        "date_from_unix_date(id - 20000) AS since",
        "date_from_unix_date(20000 - id) AS until",
        "id",
    )
    changes_df = periods_to_changes(
        periods_df, "sku", "since", "until", "id", day="day"
    )
    rows = changes_df.selectExpr(
        "unix_date(day) AS day", "id", "spark_partition_id() AS task"
    ).collect()
    expected = {
        day: 20_000 - abs(day) for day in (*range(-20_000, 0), *range(2, 20_001))
    } | {20_001: None}
    assert {row.day: row.id for row in rows} == expected
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 8


def test_running_totals_for_skewed_key_span_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, NULL, 'hot') AS key", "id", "1 AS amount"
    )
    totals = with_preceding_sum(
        skewed_df, "key", [asc("id")], "amount", "before"
    ).collect()
    assert {row.id: row.before for row in totals} == {
        n: n - n // 3 - 1 if n % 3 else n // 3 for n in range(3000)
    }


def test_micro_batches_are_merged_with_adaptive_execution(spark, tmp_path):
    plans = []

    class PlanRecorder(ShipmentMilestones):
        def apply(self, batch_df, batch_id):
            plans.append(get_executed_plan(batch_df.distinct()))

    write_extract(tmp_path / "landing", "shipment_events_raw", [{}])
    stream_df = stream_extract(spark, "shipment_events_raw", str(tmp_path / "landing"))
    PlanRecorder(spark, tmp_path / "job").start(stream_df).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")


def test_unique_key_check_does_not_group_by_column_name(spark, hostile_dir):
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\]",
        get_executed_plan(check_unique_keys(spark, hostile_dir)),
    )
    assert grouping_keys and not any("column_name" in keys for keys in grouping_keys)
