"""Tests for jobs on an existing warehouse: settings overrides, daily refresh, restatement and certification."""

import re
from collections import Counter
from datetime import date

import pytest

from chainmart.analytics.products import product_health_current
from chainmart.models.catalog import MODELS, Models
from chainmart.plain_sql import get_standalone_sql, expand_query
from chainmart.plans.build import build
from chainmart.plans.refresh import refresh_inventory_positions, refresh_for_new_day
from chainmart.plans.restate import restate, restate_after_taxonomy_change, diff_rows
from chainmart.quality.certified import FACTS, publish_certified_facts
from chainmart.quality.report import REPORT_TABLE
from chainmart.session import materialize
from chainmart.settings import TODAY_ENV_VAR, Settings
from chainmart.sources.extracts import Extracts
from chainmart.sources.warehouse import FAILED, Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.hostile import records, write_extracts
from tests.shuffles import WIDE_TEXT, measure_shuffle_bytes


@pytest.mark.parametrize(
    ("model", "settings"),
    [
        ("fact_inventory_position", Settings(as_of=date(2025, 6, 30))),
        ("fact_inventory_position", Settings(as_of=date(2026, 1, 20))),
        ("fact_marketing_performance", Settings(one_row_per_campaign=True)),
    ],
)
def test_warehouse_honours_settings_that_differ_from_build(
    spark, sample_dir, sample_build, model, settings
):
    warehouse_rows = Models(spark, sample_build.warehouse.path, settings)[
        model
    ].collect()
    assert_same_rows(
        warehouse_rows, Models(spark, sample_dir, settings)[model].collect()
    )
    assert Counter(warehouse_rows) != Counter(
        sample_build.warehouse.read(model).collect()
    )


def test_recent_sales_queries_prune_earlier_month_partitions(spark, sample_build):
    path = sample_build.warehouse.path
    settings = Settings(as_of=date(2025, 12, 15))
    positions_df = Models(spark, path, settings)["fact_inventory_position"]
    for df in (positions_df, product_health_current(spark, path, settings)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert re.search(
            r"PartitionFilters: \[[^]]*stored_month#\d+ >= 2025-11-01", plan
        )


def test_daily_refresh_recomputes_only_inventory_positions(
    spark, hostile_dir, tmp_path
):
    daily_df = refresh_for_new_day(spark, hostile_dir, str(tmp_path))
    assert_matches_sql(daily_df, get_standalone_sql("refresh_for_new_day"), hostile_dir)
    tables = Warehouse(spark, tmp_path).tables()
    versions = {
        name: table.latest().number for name, table in tables.items() if name in MODELS
    }
    assert versions.pop("fact_inventory_position") == 4 and set(versions.values()) == {
        1
    }


def test_refresh_uses_current_date_reads_no_extracts_and_enforces_checks(
    spark, tmp_path, monkeypatch
):
    source_dir = write_extracts(
        tmp_path / "source",
        {
            "sales_orders_raw": records("""
            order_id, product_sku, order_date, ordered_units
            1,        P,           2025-12-01, 600
            2,        P,           2025-12-20, 299
            3,        P,           2025-12-31, 1
        """),
            "inventory_snapshots_raw": records("product_sku, available_qty \n P, 700"),
        },
    )
    output_dir = str(tmp_path / "warehouse")
    options = {
        "select": ["fact_inventory_position"],
        "fail_on": ["supply_outlier"],
        "report": False,
    }
    warehouse = build(spark, source_dir, output_dir, **options).warehouse
    monkeypatch.delattr(Extracts, "read")

    monkeypatch.setenv(TODAY_ENV_VAR, "2026-01-05")
    refresh_inventory_positions(spark, output_dir)
    assert spark.sql(
        "SELECT weeks_of_supply FROM fact_inventory_position"
    ).collect() == [(10,)]
    assert refresh_inventory_positions(spark, output_dir, date(2026, 1, 25)).select(
        "weeks_of_supply"
    ).collect() == [(10,)]
    assert warehouse.last_run()["status"] == FAILED
    assert warehouse.read(REPORT_TABLE).filter("status = 'fail'").select(
        "check_name"
    ).collect() == [("supply_outlier",)]


def test_restatement_matches_full_build_and_records_all_changes(
    spark, hostile_dir, tmp_path
):
    summary = restate_after_taxonomy_change(
        spark, hostile_dir, str(tmp_path), cutoff=date(2025, 12, 1)
    ).collect()

    warehouse = Warehouse(spark, tmp_path)
    expected = []
    with connect(hostile_dir) as new_conn, connect(hostile_dir) as old_conn:
        cutoff_predicate = (
            "ifnull(to_day(effective_start_date) < DATE '2025-12-01', true)"
        )
        old_rules_sql = expand_query(
            f"SELECT * FROM '{hostile_dir}/taxonomy_lookup_raw.parquet' WHERE {cutoff_predicate}"
        )
        old_conn.sql(f"CREATE OR REPLACE VIEW taxonomy_lookup_raw AS {old_rules_sql}")
        for model in MODELS:
            before, after = (
                Counter(conn.sql(get_standalone_sql(model)).fetchall())
                for conn in (old_conn, new_conn)
            )
            expected.append(
                (
                    model,
                    *(
                        counts.total()
                        for counts in (before, after, before - after, after - before)
                    ),
                )
            )
            if model == "fact_marketing_performance":
                changes = warehouse.read(f"changes_{model}").collect()
                assert (
                    {row[:-2]: row.copies for row in changes if row.change == "added"}
                    == after - before
                    != {}
                )
    assert_same_rows(summary, expected)
    assert_matches_sql(
        warehouse.read("mart_product_performance"),
        get_standalone_sql("mart_product_performance"),
        hostile_dir,
    )

    assert_same_rows(restate(spark, warehouse.path).collect(), expected)
    versions = {
        name: model.table(warehouse).latest().number for name, model in MODELS.items()
    }
    unaffected_models = (
        "stg_carrier_performance",
        "dim_carriers",
        "stg_marketing_performance",
        "stg_shipment_events",
    )
    assert versions == dict.fromkeys(MODELS, 2) | dict.fromkeys(unaffected_models, 1)


def test_union_of_certified_and_quarantined_rows_equals_fact_table(
    spark, hostile_dir, sample_dir, sample_build, tmp_path
):
    for input_dir, extracts_dir in [
        (hostile_dir, hostile_dir),
        (sample_build.warehouse.path, sample_dir),
    ]:
        summary_df = publish_certified_facts(spark, input_dir, str(tmp_path))
        assert_matches_sql(
            summary_df, get_standalone_sql("publish_certified_facts"), extracts_dir
        )
    for fact in FACTS:
        quarantined_df = (
            Warehouse(spark, tmp_path).read(f"quarantined_{fact}").drop("broken_rules")
        )
        combined_df = spark.table(f"certified_{fact}").union(quarantined_df)
        assert Counter(combined_df.collect()) == Counter(
            sample_build.warehouse.read(fact).collect()
        )


@pytest.mark.parametrize("column", ["product_sku", "customer_id"])
def test_large_versions_are_compared_without_shuffling_unchanged_rows(
    spark, always_sieve, column
):
    unchanged_df = spark.range(5000, numPartitions=1).selectExpr(
        f"string(id % 50) AS {column}", f"{WIDE_TEXT} AS note"
    )
    before_df = materialize(
        unchanged_df.union(spark.sql("VALUES ('a', NULL), ('1', 'x'), ('2', 'old')"))
    )
    after_df = materialize(
        unchanged_df.union(
            spark.sql("VALUES (NULL, 'a'), ('1', 'x'), ('1', 'x'), ('2', 'new')")
        )
    )
    changes = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: changes.extend(diff_rows(before_df, after_df).collect())
        )
        < 5000 * 50
    )
    removed_rows = [("a", None, "removed", 1), ("2", "old", "removed", 1)]
    assert_same_rows(
        changes,
        [
            *removed_rows,
            (None, "a", "added", 1),
            ("1", "x", "added", 1),
            ("2", "new", "added", 1),
        ],
    )
