"""Each stream is failed between two commits of its second batch, restarted, and compared with a plain Python result."""

from collections import defaultdict
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from chainmart.models.catalog import TAXONOMY, Models
from chainmart.plain_sql import get_standalone_sql, expand_query
from chainmart.sources.extracts import stream_extract
from chainmart.streaming.job import CheckpointMismatchError
from chainmart.streaming.retail import RetailFeed
from chainmart.streaming.shipments import (
    DailyScanCounts,
    OverdueShipments,
    ShipmentMilestones,
)
from chainmart.streaming.stock import CurrentStock
from tests.comparing import assert_matches_sql, assert_same_rows, connect
from tests.failures import stop_before_publishing
from tests.hostile import write_extract


@pytest.fixture(scope="module")
def models(spark, hostile_dir):
    return Models(spark, hostile_dir)


@pytest.fixture
def landed(spark, hostile_dir, tmp_path):
    """Return a factory that streams an edge-case extract in three micro-batches."""

    def create_stream(extract: str):
        rows = pq.read_table(f"{hostile_dir}/{extract}.parquet").to_pylist()
        for batch_index in range(3):
            write_extract(
                tmp_path / extract / str(batch_index), extract, rows[batch_index::3]
            )
        return stream_extract(
            spark, extract, str(tmp_path / extract), files_per_batch=1
        )

    return create_stream


def run_with_crash_and_restart(job_factory, table_attr: str, stream):
    """Fail a job just before it publishes version 2 of the given table, then run a new instance to completion."""
    job = job_factory()
    with stop_before_publishing(getattr(job, table_attr), version=2):
        job.catch_up(stream)
    job = job_factory()
    job.catch_up(stream)
    assert getattr(job, table_attr).notes()["batch_id"] == 2
    return job


def group_rows_by_key(rows, key_fn) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return groups


def test_shipment_milestones(spark, models, landed, hostile_dir, tmp_path):
    job = run_with_crash_and_restart(
        lambda: ShipmentMilestones(spark, tmp_path / "job"),
        "milestones",
        landed("shipment_events_raw"),
    )

    valid_scans = (
        models["stg_shipment_events"]
        .dropna(subset=["shipment_id", "event_timestamp"])
        .collect()
    )
    expected = []
    for shipment_id, scans in group_rows_by_key(
        valid_scans, lambda scan: scan.shipment_id
    ).items():
        picked_up_at = min(
            (scan.event_timestamp for scan in scans if scan.event_type == "PICKED_UP"),
            default=None,
        )
        delivered_at = max(
            (scan.event_timestamp for scan in scans if scan.event_type == "DELIVERED"),
            default=None,
        )
        transit_days = (
            (delivered_at - picked_up_at) / timedelta(days=1)
            if picked_up_at and delivered_at
            else None
        )
        latest = max(
            scans,
            key=lambda scan: (
                scan.event_timestamp,
                scan.event_type is not None,
                scan.event_type,
            ),
        )
        expected.append(
            (
                shipment_id,
                len(scans),
                picked_up_at,
                delivered_at,
                transit_days,
                latest.event_timestamp,
                latest.event_type,
            )
        )
    assert_same_rows(job.read().collect(), expected)

    invalid_rows_sql = "SELECT * FROM shipment_events_raw WHERE shipment_id IS NULL OR to_utc(event_timestamp) IS NULL"
    assert_matches_sql(
        job.set_aside.read(), expand_query(invalid_rows_sql), hostile_dir
    )


def test_checkpoint_mismatch_raises_instead_of_skipping_batches(
    spark, models, landed, tmp_path
):
    job = ShipmentMilestones(spark, tmp_path / "job")
    stream = landed("shipment_events_raw")
    original_rows = job.catch_up(stream).collect()
    with pytest.raises(CheckpointMismatchError):
        job.apply(models["shipment_events_raw"], 0)

    restarted_job = ShipmentMilestones(spark, tmp_path / "new checkpoint")
    restarted_job.milestones, restarted_job.set_aside = job.milestones, job.set_aside
    with pytest.raises(Exception, match="Restore the checkpoint"):
        restarted_job.catch_up(stream)
    with pytest.raises(CheckpointMismatchError):
        restarted_job.apply(models["shipment_events_raw"], 3)
    assert_same_rows(job.read().collect(), original_rows)


@pytest.mark.parametrize("table", ["counts", "seen"])
def test_daily_scan_counts(spark, models, landed, tmp_path, table):
    job = run_with_crash_and_restart(
        lambda: DailyScanCounts(spark, tmp_path / "job"),
        table,
        landed("shipment_events_raw"),
    )

    scans = set(
        models["stg_shipment_events"]
        .dropna(subset="event_timestamp")
        .drop("event_status")
        .collect()
    )
    groups = group_rows_by_key(
        scans,
        lambda scan: (
            scan.event_timestamp.date(),
            scan.event_location,
            scan.event_type,
        ),
    )
    times_by_key = {
        key: [scan.event_timestamp for scan in group] for key, group in groups.items()
    }
    assert_same_rows(
        job.read().collect(),
        [
            (*key, len(times), min(times), max(times))
            for key, times in times_by_key.items()
        ],
    )


def test_retail_feed(spark, models, landed, hostile_dir, tmp_path):
    job = run_with_crash_and_restart(
        lambda: RetailFeed(spark, tmp_path / "job", models[TAXONOMY]),
        "weeks",
        landed("retail_pos_raw"),
    )

    staged_df = models["stg_retail_pos"].dropna(
        subset=["retailer_id", "week_start_date", "product_sku"]
    )
    assert job.read().dtypes == staged_df.dtypes
    assert_same_rows(job.read().collect(), staged_df.collect())
    invalid_rows_sql = "SELECT * FROM retail_pos_raw WHERE retailer_id || product_sku || to_day(week_start_date) IS NULL"
    assert_matches_sql(
        job.set_aside.read(), expand_query(invalid_rows_sql), hostile_dir
    )


def test_current_stock(spark, models, landed, hostile_dir, tmp_path):
    stream = landed("inventory_snapshots_raw")
    job = run_with_crash_and_restart(
        lambda: CurrentStock(spark, tmp_path / "job", models[TAXONOMY]), "stock", stream
    )

    with connect(hostile_dir) as conn:
        snapshots = (
            conn.sql(get_standalone_sql("stock_counts"))
            .order("snapshot_date, raw_rank")
            .fetchall()
        )
    latest_by_key = {}
    for (
        day,
        warehouse,
        sku,
        on_hand,
        allocated,
        available,
        _,
        safety_stock,
        *_,
    ) in snapshots:
        if None not in (day, warehouse, sku):
            flags = (available < safety_stock, on_hand - allocated != available)
            latest_by_key[warehouse, sku] = (
                warehouse,
                sku,
                day,
                on_hand,
                allocated,
                available,
                safety_stock,
                *flags,
            )
    assert_same_rows(job.read().collect(), latest_by_key.values())


def test_overdue_findings_update_on_late_scans_revisions_and_new_as_of_date(
    spark, tmp_path
):
    def write_batch(batch_name: str, ship_dates: dict, delivery_times: dict) -> None:
        shipments = [
            {"shipment_id": shipment_id, "ship_date": day}
            for shipment_id, day in ship_dates.items()
        ]
        scans = [
            {"shipment_id": key, "event_timestamp": ts, "event_type": "DELIVERED"}
            for key, ts in delivery_times.items()
        ]
        write_extract(
            tmp_path / "shipments_raw" / batch_name, "shipments_raw", shipments
        )
        write_extract(
            tmp_path / "shipment_events_raw" / batch_name, "shipment_events_raw", scans
        )

    def run_and_collect_findings(job: OverdueShipments) -> dict:
        extracts = ("shipments_raw", "shipment_events_raw")
        streams = [
            stream_extract(spark, name, str(tmp_path / name)) for name in extracts
        ]
        return {
            row.shipment_id: row.finding
            for row in job.catch_up(job.sightings(*streams)).collect()
        }

    job = OverdueShipments(spark, tmp_path / "job", as_of=date(2025, 3, 31))
    ship_dates = {
        **dict.fromkeys(["found", "slow", "revised"], "2025-01-01"),
        "recent": "2025-03-01",
        "undated": "TBD",
    }
    write_batch(
        "first", ship_dates, {"scanned first": "2025-03-01", None: "2025-03-01"}
    )
    assert run_and_collect_findings(job) == dict.fromkeys(
        ["found", "slow", "revised"], "no_delivery_scan"
    )

    delivery_times = {"found": "2025-01-31 23:59", "slow": "2025-01-31 23:59-01:00"}
    write_batch(
        "second",
        {
            "revised": "03/20/2025",
            "scanned first": "2025-01-01",
            "recent": "2024-01-01",
        },
        delivery_times,
    )
    with stop_before_publishing(job.shipments, version=2):
        run_and_collect_findings(job)
    late_findings = dict.fromkeys(["slow", "scanned first"], "delivered_late")
    assert run_and_collect_findings(job) == late_findings

    next_day_job = OverdueShipments(spark, tmp_path / "job", as_of=date(2025, 4, 1))
    assert run_and_collect_findings(next_day_job) == late_findings | {
        "recent": "no_delivery_scan"
    }
