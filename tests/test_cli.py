"""Tests for the command-line interface, using synthetic extracts."""

import json

import pytest

from chainmart.cli import main
from chainmart.incremental.order_lines import OrderLines
from chainmart.incremental.sales_fact import MonthlySales
from chainmart.streaming.stock import CurrentStock
from tests.hostile import write_extract, write_extracts

CARRIERS = [
    {
        "partner_type": "carrier",
        "partner_id": "CAR-1",
        "partner_name": name,
        "service_level": "Air",
    }
    for name in "AB"
]


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_list(run, capsys):
    assert run("list") == 0
    assert (
        "stockout_spells                   When and for how long warehouses ran out\n"
        in capsys.readouterr().out
    )


def test_build_fails_until_conflicting_record_is_excluded(spark, run, tmp_path, capsys):
    source = write_extracts(tmp_path / "source", {"partners_raw": CARRIERS})
    warehouse = tmp_path / "warehouse"
    build_args = (
        "build",
        "--source",
        source,
        "--output",
        warehouse,
        "--select",
        "carrier",
        "--fail-on",
        "unique:*",
    )
    assert run(*build_args) == 1

    (tmp_path / "settings.json").write_text(
        json.dumps({"excluded_carrier": ["CAR-1", "B", "Air"]})
    )
    assert run(*build_args, "--settings", tmp_path / "settings.json") == 0
    assert (
        run(
            "query",
            "dim_carriers",
            "--source",
            warehouse,
            "--output",
            tmp_path / "carriers",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "carriers")).select(
        "carrier_name"
    ).collect() == [("A",)]

    capsys.readouterr()
    assert run("unused", warehouse) == 0
    assert "staging/stg_carrier_performance/write=" in capsys.readouterr().out


def test_missing_source_reports_error(run, tmp_path, capsys):
    assert (
        run(
            "build",
            "--source",
            tmp_path,
            "--output",
            tmp_path / "warehouse",
            "--select",
            "pos",
        )
        == 2
    )
    assert "Extract retail_pos_raw is not in" in capsys.readouterr().err


def test_merge_and_compact(spark, run, empty_dir, tmp_path):
    write_extract(
        tmp_path / "batch",
        "sales_orders_raw",
        [{"order_id": "SO-1", "ordered_units": "3 pcs"}],
    )
    output = tmp_path / "lines"
    assert (
        run(
            "merge",
            "order-lines",
            "--batch",
            tmp_path / "batch",
            "--source",
            empty_dir,
            "--output",
            output,
        )
        == 0
    )
    assert run("compact", output) == 0
    assert OrderLines(spark, output).read().select(
        "order_id", "ordered_units"
    ).collect() == [("SO-1", 3)]


def test_monthly_sales_merge_bootstraps_from_source(spark, run, tmp_path):
    source = write_extracts(
        tmp_path / "source", {"sales_orders_raw": [{"ordered_units": "3"}]}
    )
    write_extract(
        tmp_path / "batch",
        "retail_pos_raw",
        [{"week_start_date": "2025-01-06", "pos_units": "5"}],
    )
    output = tmp_path / "sales"
    assert (
        run(
            "merge",
            "monthly-sales",
            "--batch",
            tmp_path / "batch",
            "--source",
            source,
            "--output",
            output,
        )
        == 0
    )
    stored = MonthlySales(spark, output).read().select("source_type", "units")
    assert dict(stored.collect()) == {"SALES_ORDER": 3, "POS": 5}


def test_stream(spark, run, empty_dir, tmp_path):
    snapshot = {
        "snapshot_date": "2025-01-01",
        "warehouse_id": "WH-1",
        "product_sku": "SKU-1",
    }
    write_extract(
        tmp_path / "inventory_snapshots_raw", "inventory_snapshots_raw", [snapshot]
    )
    stream_args = (
        "stream",
        "current-stock",
        "--landing",
        tmp_path,
        "--output",
        tmp_path / "stock",
    )
    assert run(*stream_args) == 2
    assert run(*stream_args, "--source", empty_dir) == 0
    assert CurrentStock(spark, tmp_path / "stock", taxonomy=None).read().count() == 1
