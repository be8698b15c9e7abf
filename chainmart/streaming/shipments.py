"""Streaming jobs that track shipments from carrier scan events."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from chainmart.functions.measures import days_between
from chainmart.functions.parsing import read_date, read_time
from chainmart.models.facts import DELIVERED, PICKED_UP, event_time_if_type
from chainmart.models.staging_supply import stage_shipment_events
from chainmart.operators.lookup import lookup_join
from chainmart.operators.merge import KeyScope, compact_small_writes, merge
from chainmart.operators.stacking import union_by_name
from chainmart.quality.rules import MAX_FULFILLMENT_DAYS
from chainmart.settings import utc_today
from chainmart.streaming.job import StreamJob


class ShipmentMilestones(StreamJob):
    """Aggregate a ``shipment_events_raw`` stream into scan count, pickup, delivery and latest scan per shipment.

    Scans with a null shipment ID or no parseable timestamp are quarantined unchanged in `set_aside`.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.milestones = self._table("milestones")
        self.set_aside = self._table("set_aside")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = (
            col("shipment_id").isNotNull() & read_time("event_timestamp").isNotNull()
        )
        scans_df = stage_shipment_events(batch_df.filter(is_valid)).select(
            "shipment_id",
            lit(1).alias("event_count"),
            event_time_if_type(PICKED_UP).alias("picked_up_ts"),
            event_time_if_type(DELIVERED).alias("delivered_ts"),
            col("event_timestamp").alias("last_event_ts"),
            col("event_type").alias("last_event_type"),
        )
        self._append_once(self.set_aside, batch_id, batch_df.filter(~is_valid))
        self._merge_once(
            self.milestones, batch_id, scans_df, ["shipment_id"], self._combine
        )

    def read(self) -> DataFrame:
        return self.milestones.read()

    @staticmethod
    def _combine(partials_df: DataFrame) -> DataFrame:
        picked_up_ts = F.min("picked_up_ts")
        delivered_ts = F.max("delivered_ts")
        last_event = F.max(struct("last_event_ts", "last_event_type"))
        return partials_df.groupBy("shipment_id").agg(
            F.sum("event_count").alias("event_count"),
            picked_up_ts.alias("picked_up_ts"),
            delivered_ts.alias("delivered_ts"),
            days_between(picked_up_ts, delivered_ts).alias("fulfillment_duration_days"),
            last_event["last_event_ts"].alias("last_event_ts"),
            last_event["last_event_type"].alias("last_event_type"),
        )


class DailyScanCounts(StreamJob):
    """Count distinct scans per UTC day, location and event type from a ``shipment_events_raw`` stream.

    Deduplication state never expires, so a redelivered scan counts once no matter how late it arrives. Each batch is
    compared only with the stored scans for the dates it contains.
    """

    SCAN = (
        "event_date",
        "shipment_id",
        "event_timestamp",
        "event_type",
        "event_location",
    )
    GROUP = ("event_date", "event_location", "event_type")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = self._table("counts")
        self.seen = self._table("seen")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._has_applied(self.seen, batch_id):
            return
        events_df = stage_shipment_events(batch_df).dropna(subset="event_timestamp")
        scans_df = (
            events_df.withColumn("event_date", col("event_timestamp").cast("date"))
            .select(*self.SCAN)
            .distinct()
        )
        previous_version = self.seen.latest()
        existing_paths = previous_version.paths if previous_version else ()
        # Commit the new scans last so that retries are idempotent. Until then, a replayed batch identifies the same
        # scans as new, and `counts` tracks separately whether it has already applied the batch.
        with KeyScope(scans_df).stored_rows(self.seen, previous_version) as seen_df:
            new_df = (
                scans_df
                if seen_df is None
                else lookup_join(
                    scans_df, seen_df, self.SCAN, "left_anti", match_nulls=True
                )
            )
            draft = self.seen.draft(
                new_df, after=previous_version, keep=existing_paths, keys=self.SCAN
            )
        increments_df = self.seen.read(
            draft.only(draft.paths[len(existing_paths) :])
        ).selectExpr(
            *self.GROUP,
            "1 AS scans",
            "event_timestamp AS first_ts",
            "event_timestamp AS last_ts",
        )
        self._merge_once(
            self.counts, batch_id, increments_df, self.GROUP, self._combine
        )
        self.seen.publish(draft, **self._position(batch_id))
        compact_small_writes(self.seen)

    def read(self) -> DataFrame:
        return self.counts.read()

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.GROUP).agg(
            F.sum("scans").alias("scans"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )


class OverdueShipments(StreamJob):
    """Flag shipments that were delivered late, or are past due on `as_of` with no delivery scan.

    The input is the union of both streams built by `sightings`. Records from either stream may arrive first, and a
    late-arriving scan or a revised ship date updates or clears a finding.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: date | None = None):
        super().__init__(spark, path)
        self.as_of = as_of or utc_today()
        self.shipments = self._table("shipments")

    @staticmethod
    def sightings(shipments_raw: DataFrame, events_raw: DataFrame) -> DataFrame:
        """Union the ship dates and delivery scan timestamps from the two raw streams."""
        shipped_df = shipments_raw.select(
            "shipment_id", read_date("ship_date").alias("ship_date")
        )
        delivery_events_df = events_raw.filter(col("event_type") == DELIVERED)
        delivered_df = delivery_events_df.select(
            "shipment_id", read_time("event_timestamp").alias("first_delivered_ts")
        )
        return union_by_name([shipped_df.dropna(), delivered_df.dropna()])

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        self._judge_again()
        return super().start(stream_df, **trigger)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._merge_once(
            self.shipments, batch_id, batch_df, ["shipment_id"], self._combine
        )

    def read(self) -> DataFrame:
        return self.shipments.read().dropna(subset="finding")

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return (
            partials_df.groupBy("shipment_id")
            .agg(
                F.max("ship_date").alias("ship_date"),
                date_add(F.max("ship_date"), MAX_FULFILLMENT_DAYS).alias("due_date"),
                F.min("first_delivered_ts").alias("first_delivered_ts"),
            )
            .withColumn("finding", self._finding())
        )

    def _finding(self) -> Column:
        delivered_date = col("first_delivered_ts").cast("date")
        due_date = col("due_date")
        is_overdue = delivered_date.isNull() & (due_date < self.as_of)
        return when(delivered_date > due_date, "delivered_late").when(
            is_overdue, "no_delivery_scan"
        )

    def _judge_again(self) -> None:
        """Recompute findings made stale by a change in `as_of` since the last run, as no batch would update them."""
        if self.shipments.latest():
            stale_df = self.shipments.read().filter(
                ~col("finding").eqNullSafe(self._finding())
            )
            if not stale_df.isEmpty():
                merge(
                    self.shipments,
                    stale_df,
                    ["shipment_id"],
                    self._combine,
                    **self.shipments.notes(),
                )
