"""Tests for full and selective builds, blocking checks and failure recovery."""

import os
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, raise_error, when

from chainmart.models.catalog import MODELS, Models
from chainmart.plain_sql import get_standalone_sql
from chainmart.plans import jobs
from chainmart.plans.build import build
from chainmart.quality.report import REPORT_TABLE, VIOLATIONS_TABLE
from chainmart.quality.rules import FAIL, QueryRule
from chainmart.settings import Settings
from chainmart.sources.extracts import Extracts, MissingSourceError
from chainmart.sources.warehouse import (
    ERROR,
    FAILED,
    OPERATIONAL,
    PASSED,
    SKIPPED,
    Warehouse,
)
from tests.comparing import assert_matches_sql
from tests.hostile import (
    generate_adversarial_tables,
    records,
    write_extract,
    write_extracts,
)


def get_published_versions(warehouse: Warehouse) -> dict[str, int]:
    """Return the latest published version number of each model."""
    versions = {
        name: table.latest()
        for name, table in warehouse.tables().items()
        if name in MODELS
    }
    return {name: version.number for name, version in versions.items() if version}


def test_full_build(spark, tiny_dir, tmp_path):
    output = str(tmp_path / "ware house")
    assert_matches_sql(
        jobs.build_all_models(spark, tiny_dir, output),
        get_standalone_sql("build_all_models"),
        tiny_dir,
    )

    warehouse = Warehouse(spark.newSession(), output)
    assert get_published_versions(warehouse) == dict.fromkeys(MODELS, 1)
    assert warehouse.last_run()["status"] == PASSED
    warehouse.register_views()
    assert_matches_sql(
        warehouse.spark.table(REPORT_TABLE),
        get_standalone_sql("run_all_checks"),
        tiny_dir,
    )
    assert_matches_sql(
        warehouse.spark.table("dim_products"),
        get_standalone_sql("dim_products"),
        tiny_dir,
    )


def test_selective_build_needs_only_its_sources_and_preserves_other_models(
    spark, hostile_dir, tmp_path
):
    output = str(tmp_path / "warehouse")
    build(
        spark, hostile_dir, output, select=["dim_carriers", "stg_marketing_performance"]
    )

    tables = generate_adversarial_tables(seed=1)
    for name in (
        "taxonomy_lookup_raw",
        "marketing_campaigns_raw",
        "marketing_performance_raw",
    ):
        write_extract(tmp_path / "marketing", name, tables[name])
    summary = jobs.build_selected_models(spark, str(tmp_path / "marketing"), output)
    assert_matches_sql(
        summary, get_standalone_sql("build_selected_models"), hostile_dir
    )

    warehouse = Warehouse(spark, output)
    assert get_published_versions(warehouse) == {
        "stg_carrier_performance": 1,
        "dim_carriers": 1,
        "stg_marketing_performance": 2,
        "stg_taxonomy_lookup": 1,
        "stg_marketing_campaigns": 1,
        "fact_marketing_performance": 1,
    }
    assert_matches_sql(
        warehouse.read("stg_marketing_performance"),
        get_standalone_sql("stg_marketing_performance"),
        hostile_dir,
    )
    report = warehouse.read(REPORT_TABLE).collect()
    assert {row.model for row in report} == set(get_published_versions(warehouse))
    assert len({(row.model, row.check_name) for row in report}) == len(report)


def test_unknown_selection_is_rejected_before_anything_is_written(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(
        ValueError, match="'markting' is neither a model nor one of the tags"
    ):
        build(spark, tiny_dir, str(tmp_path), select=["markting"])
    assert not list(tmp_path.iterdir())


def test_blocking_check_failures_skip_downstream_models(spark, sample_dir, tmp_path):
    summary = jobs.build_with_failing_checks(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        summary, get_standalone_sql("build_with_failing_checks"), sample_dir
    )

    warehouse = Warehouse(spark, str(tmp_path))
    rows = summary.collect()
    assert {row.status for row in rows} == {PASSED, FAILED, SKIPPED}
    assert warehouse.last_run()["status"] == FAILED
    assert set(get_published_versions(warehouse)) == {
        row.model for row in rows if row.status == PASSED
    }
    assert not set(warehouse.tables()) & {
        row.model for row in rows if row.status == SKIPPED
    }
    violation_counts = (
        warehouse.read(VIOLATIONS_TABLE)
        .filter("check_name LIKE 'unique:%'")
        .groupBy("model")
        .count()
    )
    assert dict(violation_counts.collect()) == {
        row.model: row.repeated_keys for row in rows if row.status == FAILED
    }
    with pytest.raises(FileNotFoundError, match="it is skipped"):
        Models(spark, warehouse.path)["mart_product_performance"]


def test_failed_model_keeps_last_good_version(spark, tmp_path):
    output = str(tmp_path / "warehouse")
    tables = {"products_raw": [{"product_sku": "SKU-1"}]}
    for sku, status in [("SKU-1", PASSED), ("SKU-unknown", FAILED)]:
        source = write_extracts(
            tmp_path / sku, tables | {"sales_orders_raw": [{"product_sku": sku}]}
        )
        result = build(
            spark,
            source,
            output,
            select=["fact_commercial_sales"],
            fail_on=["orphan_*"],
            report=False,
        )
        assert result.status == status
        assert result.warehouse.read("fact_commercial_sales").select(
            "product_sku"
        ).collect() == [("SKU-1",)]


def test_resume_completes_build_after_write_failure(
    spark, tiny_dir, tmp_path, monkeypatch
):
    sales_model = MODELS["fact_commercial_sales"]

    def define_with_write_failure(orders, pos):
        sales_model.table(warehouse).draft(
            sales_model.define(orders, pos.limit(0)), after=None
        )
        failing_col = when(
            col("source_type") == "POS", raise_error("disk full")
        ).otherwise(col("currency"))
        return sales_model.define(orders, pos).withColumn("currency", failing_col)

    warehouse = Warehouse(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setitem(
            MODELS,
            sales_model.name,
            replace(sales_model, define=define_with_write_failure),
        )
        build(spark, tiny_dir, warehouse.path, report=False)
    unfinished = {
        sales_model.name,
        "fact_inventory_position",
        "mart_product_performance",
    }
    assert set(MODELS) - set(get_published_versions(warehouse)) == unfinished
    assert warehouse.last_run()["status"] == "unfinished"
    assert len(warehouse.table(OPERATIONAL, sales_model.name).unused_paths()) == 1

    resumed = jobs.resume_build(spark, tiny_dir, warehouse.path)
    assert {
        row.model for row in resumed.collect() if row.built_in_run == 2
    } == unfinished
    assert_matches_sql(
        resumed.drop("built_in_run"), get_standalone_sql("model_sizes"), tiny_dir
    )
    for name in unfinished:
        assert_matches_sql(warehouse.read(name), get_standalone_sql(name), tiny_dir)

    build(spark, tiny_dir, warehouse.path, resume=True, report=False)
    assert get_published_versions(warehouse) == dict.fromkeys(MODELS, 1)


def test_resume_rebuilds_models_with_changed_settings_or_sources(spark, tmp_path):
    source = write_extracts(tmp_path / "source", {})

    def rebuild_stale_models(settings):
        output = str(tmp_path / "warehouse")
        result = build(
            spark,
            source,
            output,
            settings,
            select=["fact_inventory_position"],
            resume=True,
            report=False,
        )
        return {
            name
            for name, outcome in result.outcomes.items()
            if outcome.built_in_run == result.run
        }

    assert len(rebuild_stale_models(Settings())) == 6
    next_day = Settings(as_of=date(2026, 1, 1))
    assert rebuild_stale_models(next_day) == {"fact_inventory_position"}
    write_extract(tmp_path / "source", "retail_pos_raw", [{"retailer_id": "CUST-1"}])
    assert rebuild_stale_models(next_day) == {
        "stg_retail_pos",
        "fact_commercial_sales",
        "fact_inventory_position",
    }


def test_resume_detects_rewritten_source_directory_of_same_size(spark, tmp_path):
    extract_dir = tmp_path / "source" / "shipment_events_raw.parquet"
    for mtime, shipment_id in enumerate(["SHP-1", "SHP-2"], 1):
        write_extract(
            extract_dir, "shipment_events_raw", [{"shipment_id": shipment_id}]
        )
        os.utime(extract_dir / extract_dir.name, (mtime, mtime))
        options = {"select": ["stg_shipment_events"], "resume": True, "report": False}
        result = build(spark, str(extract_dir.parent), str(tmp_path / "out"), **options)
        assert (
            result.warehouse.read("stg_shipment_events").first().shipment_id
            == shipment_id
        )


def test_blocking_check_stores_all_violations(spark, tmp_path):
    refunds = [{"retailer_id": str(i), "pos_sales": "-1"} for i in range(105)]
    source = write_extracts(tmp_path / "source", {"retail_pos_raw": refunds})
    output = str(tmp_path / "warehouse")
    summary = jobs.build_with_failing_checks(
        spark, source, output, fail_on=["negative_gross"]
    )
    assert summary.filter("status = 'failed'").collect() == [
        ("fact_commercial_sales", FAILED, 105, 105)
    ]
    violation_counts = dict(
        Warehouse(spark, output)
        .read(VIOLATIONS_TABLE)
        .distinct()
        .groupBy("check_name")
        .count()
        .collect()
    )
    assert (violation_counts["negative_gross"], violation_counts["orphan_product"]) == (
        105,
        5,
    )


def test_selective_build_runs_same_checks_as_full_build(
    spark, sample_dir, sample_build, tmp_path
):
    result = build(spark, sample_dir, str(tmp_path), select=["fact_inventory_position"])
    assert "dim_products" not in result.warehouse.tables()
    assert result.checks == [
        check for check in sample_build.checks if check.model in result.outcomes
    ]


def test_missing_source_columns_block_only_affected_and_downstream_models(
    spark, tmp_path
):
    tables = {
        "sales_orders_raw": records("order_id \n SO-1"),
        "partners_raw": records("partner_type \n customer"),
    }
    full_extracts = Extracts(spark, write_extracts(tmp_path / "complete", tables))
    source = tmp_path / "source"
    missing_columns = {
        "products_raw": ["updated_at", "alt_sku"],
        "partners_raw": ["service_level"],
    }
    for name in generate_adversarial_tables(seed=1):
        if name in missing_columns:
            full_extracts.read(name).drop(*missing_columns[name]).write.parquet(
                f"{source}/{name}.parquet"
            )
        else:
            write_extract(source, name, tables.get(name, []))

    summary = jobs.build_available_models(spark, str(source), str(tmp_path / "out"))
    unbuilt_models = {
        row.model: row[1:] for row in summary.collect() if row.status != "built"
    }
    assert unbuilt_models == {
        "stg_products": (ERROR, "alt_sku,updated_at", None),
        "stg_carrier_performance": (ERROR, "service_level", None),
        **dict.fromkeys(
            ["dim_products", "dim_carriers", "mart_product_performance"],
            (SKIPPED, None, None),
        ),
    }
    warehouse = Warehouse(spark, tmp_path / "out")
    assert warehouse.last_run()["status"] == FAILED and not set(
        warehouse.tables()
    ) & set(unbuilt_models)
    assert warehouse.read(REPORT_TABLE).filter("status = 'skipped'").select(
        "check_name"
    ).collect() == [("orphan_product",)]
    for location in (str(source), warehouse.path):
        with pytest.raises(
            MissingSourceError,
            match="products_raw lacks the text columns alt_sku, updated_at",
        ):
            Models(spark, location).upto("dim_products", "product_sku")


@pytest.mark.parametrize(("violations", "status"), [(0, PASSED), (2, FAILED)])
def test_blocking_check_runs_once_for_validation_and_report(
    spark, hostile_dir, tmp_path, violations, status
):
    model, calls = "stg_carrier_performance", []
    check = QueryRule(
        model,
        "counted",
        lambda df: calls.append(1) or df.limit(violations),
        severity=FAIL,
    )
    result = build(
        spark,
        hostile_dir,
        str(tmp_path),
        select=[model],
        declared=[check],
        register_views=False,
    )
    assert (len(calls), result.outcomes[model].status) == (1, status)
    assert (
        result.warehouse.read(VIOLATIONS_TABLE).filter("check_name = 'counted'").count()
        == violations
    )
