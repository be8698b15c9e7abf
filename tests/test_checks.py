"""Tests for data quality check thresholds and the quality report. All test data is synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from chainmart.plain_sql import get_standalone_sql
from chainmart.plans.jobs import run_all_checks
from chainmart.quality import audits, checks, partner_names
from chainmart.quality.report import REPORT_TABLE, VIOLATIONS_TABLE
from chainmart.quality.rules import CHECKS, select_checks
from chainmart.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.hostile import write_extracts


def test_checks_are_selected_by_pattern():
    assert len(CHECKS) == 73
    counts = {
        "not_null:*": 34,
        "unique:*": 16,
        "unique_combination": 2,
        "received_before_created": 2,
        "dim_dates.*": 2,
    }
    assert {pattern: len(select_checks([pattern])) for pattern in counts} == counts
    with pytest.raises(ValueError, match="uniq"):
        select_checks(["uniq"])


def test_weeks_of_supply_check_passes_at_exact_thresholds(spark, tmp_path):
    sales, stock = [], []
    for scale in range(1, 60):
        sku = {"product_sku": f"SKU-{scale}"}
        sales.append(
            sku
            | {
                "order_id": str(scale),
                "order_date": "2025-12-15",
                "ordered_units": str(6 * scale),
            }
        )
        for name, available in [
            ("at", f"{1022 * scale}"),
            ("at", f"-{511 * scale}"),
            ("beyond", f"{1022 * scale}.0001"),
        ]:
            stock.append(
                sku
                | {
                    "snapshot_date": available,
                    "warehouse_id": name,
                    "available_qty": available,
                }
            )
    location = write_extracts(
        tmp_path, {"sales_orders_raw": sales, "inventory_snapshots_raw": stock}
    )
    outliers = (
        checks.check_inventory_position(spark, location)
        .filter("check_name = 'supply_outlier'")
        .collect()
    )
    assert Counter(row.warehouse_id for row in outliers) == {"beyond": 59}


def test_roi_check_uses_exact_division(spark, tmp_path):
    performance_rows = [
        {
            "performance_date": "2025-01-01",
            "campaign_id": name,
            "revenue": revenue,
            "spend": spend,
        }
        for name, revenue, spend in [
            ("above", "505", "10"),
            ("both negative", "-505", "-10"),
            ("at", "500", "10"),
            ("refund", "505", "-10"),
            ("free", "505", "0"),
            ("unknown", None, "10"),
        ]
    ]
    violations = checks.check_marketing_efficiency(
        spark, write_extracts(tmp_path, {"marketing_performance_raw": performance_rows})
    )
    expected = [("roi_outlier", "above"), ("roi_outlier", "both negative")]
    assert_same_rows(violations.select("check_name", "campaign_id").collect(), expected)


def test_skewed_partner_names_yield_each_pair_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partner_names, "BLOCK_RECORDS", 4)
    partners = [
        {"partner_type": "customer", "partner_id": f"CUST-{i}", "partner_name": name}
        for i, name in enumerate(
            ["Walk-in"] * 17 + ["walk ins"] * 9 + ["Talk in", "Other"]
        )
    ]
    location = write_extracts(tmp_path, {"partners_raw": partners})
    pairs = partner_names.audit_similar_partner_names(spark, location)
    assert_matches_sql(
        pairs, get_standalone_sql("audit_similar_partner_names"), location
    )


def test_empty_extracts_have_no_duplicates(spark, empty_dir):
    assert [
        row[1:] for row in audits.audit_duplicate_keys(spark, empty_dir).collect()
    ] == [(0,) * 6] * 12


def test_report_on_raw_extracts_is_stored_with_sample_violations(
    spark, hostile_dir, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    report = run_all_checks(spark, hostile_dir, str(tmp_path))
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    assert_matches_sql(report, get_standalone_sql("run_all_checks"), hostile_dir)

    warehouse = Warehouse(spark, str(tmp_path))
    assert set(warehouse.tables()) == {REPORT_TABLE, VIOLATIONS_TABLE}
    assert_same_rows(warehouse.read(REPORT_TABLE).collect(), report.collect())
    violations = warehouse.read(VIOLATIONS_TABLE).collect()
    expected_counts = {
        (row.model, row.check_name): row.shown_rows
        for row in report.collect()
        if row.shown_rows
    }
    assert Counter((row.model, row.check_name) for row in violations) == expected_counts
    assert all(
        json.loads(row.record)["gross_amount"] < 0
        for row in violations
        if row.check_name == "negative_gross"
    )


def test_running_checks_on_warehouse_does_not_modify_models(
    spark, sample_dir, sample_build
):
    assert_matches_sql(
        run_all_checks(spark, sample_build.warehouse.path),
        get_standalone_sql("run_all_checks"),
        sample_dir,
    )
    versions = {
        name: table.latest().number
        for name, table in sample_build.warehouse.tables().items()
    }
    assert {name for name, version in versions.items() if version > 1} == {
        REPORT_TABLE,
        VIOLATIONS_TABLE,
    }
    assert sample_build.warehouse.read(REPORT_TABLE).count() == 73
