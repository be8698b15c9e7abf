"""Tests for user-defined data quality checks."""

import pytest

from chainmart.plain_sql import get_standalone_sql
from chainmart.plans.build import build
from chainmart.plans.jobs import run_declared_checks
from chainmart.quality.declared import parse_declared_checks
from chainmart.quality.report import REPORT_TABLE, VIOLATIONS_TABLE
from chainmart.sources.warehouse import FAILED, PASSED, SKIPPED, Warehouse
from tests.comparing import assert_matches_sql
from tests.hostile import records, write_extracts


def test_project_checks_all_complete_and_store_all_violations(
    spark, hostile_dir, tmp_path
):
    report = run_declared_checks(spark, hostile_dir, str(tmp_path))
    assert_matches_sql(report, get_standalone_sql("run_declared_checks"), hostile_dir)
    warehouse = Warehouse(spark, tmp_path)
    assert (set(warehouse.tables()), warehouse.last_run()["status"]) == (
        {REPORT_TABLE, VIOLATIONS_TABLE},
        FAILED,
    )
    violation_counts = dict(
        warehouse.read(VIOLATIONS_TABLE).groupBy("check_name").count().collect()
    )
    assert violation_counts == {
        row.check_name: row.violations for row in report.collect() if row.violations
    }


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        (
            {"model": "shipments", "kind": "unique", "column": "order_id"},
            "unknown model 'shipments'",
        ),
        (
            {"severity": "error", "kind": "unique", "column": "order_id"},
            "unknown severity 'error'",
        ),
        ({"kind": "distinct", "column": "order_id"}, "unknown kind 'distinct'"),
        ({"kind": "unique", "columns": ["order_id"]}, "takes column"),
        ({"kind": "not_null", "column": "weight"}, "weight"),
        ({"kind": "unique_combination", "columns": ["order_id", "weight"]}, "weight"),
        ({"kind": "rule", "broken_when": "shipped_units > {most}"}, "most"),
        ({"kind": "query", "sql": "SELECT * FROM {parcels}"}, "parcels"),
        ({"kind": "query", "sql": "SELECT weight FROM {stg_shipments}"}, "weight"),
    ],
)
def test_invalid_declarations_are_rejected(spark, fields, complaint):
    with pytest.raises(ValueError, match=f"Check mine is not valid.*{complaint}"):
        parse_declared_checks(
            spark, {"mine": {"model": "stg_shipments", "severity": "warn"} | fields}
        )


def test_build_runs_declared_and_builtin_checks(spark, tmp_path):
    source = write_extracts(
        tmp_path / "source",
        {
            "shipments_raw": records(
                "shipment_id, carrier_id, shipped_units \n 1, K, 500 \n 2, Unknown, 5"
            ),
            "partners_raw": records("partner_type, partner_id \n carrier, K"),
        },
    )
    declared_checks = parse_declared_checks(
        spark,
        {
            "bulky": {
                "model": "stg_shipments",
                "severity": "warn",
                "kind": "rule",
                "broken_when": "shipped_units > 100",
            },
            "known_carrier": {
                "model": "stg_shipments",
                "severity": "fail",
                "kind": "query",
                "limits": {"least": 1},
                "sql": """
                SELECT * FROM {stg_shipments} ANTI JOIN {dim_carriers} USING (carrier_id) WHERE shipped_units > {least}
            """,
            },
        },
    )
    selection = ["fact_shipment_fulfillment", "dim_carriers"]
    result = build(
        spark, source, str(tmp_path / "out"), select=selection, declared=declared_checks
    )
    statuses = [
        result.outcomes[name].status
        for name in ("stg_shipments", "fact_shipment_fulfillment", "dim_carriers")
    ]
    assert statuses == [FAILED, SKIPPED, PASSED]
    violated_checks = {
        check.check_name: (check.status, check.violations)
        for check in result.checks
        if check.violations
    }
    assert violated_checks == {
        "missing_tracking": ("warn", 2),
        "bulky": ("warn", 1),
        "known_carrier": ("fail", 1),
    }
