"""Staging models for inventory snapshots, purchase orders, shipments and shipment events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from chainmart.functions.measures import zero_if_null
from chainmart.functions.parsing import (
    parse_date_columns,
    parse_number_columns,
    read_number,
    read_time,
)
from chainmart.functions.text import ascii_upper, normalize_spelling
from chainmart.models.taxonomy import SKU, STATUS, UNIT, WAREHOUSE, apply_taxonomy
from chainmart.operators.dedupe import keep_latest_version

INVENTORY_QUANTITY_COLUMNS = (
    "on_hand_qty",
    "allocated_qty",
    "available_qty",
    "in_transit_qty",
    "safety_stock_qty",
)


def clean_inventory_snapshots(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Standardize IDs and cast snapshot columns. Missing quantities default to 0; negative values are retained."""
    return apply_taxonomy(
        raw, taxonomy, warehouse_id=WAREHOUSE, unit_of_measure=UNIT, product_sku=SKU
    ).withColumns(
        {
            **parse_date_columns("snapshot_date"),
            **{
                column: zero_if_null(read_number(column))
                for column in INVENTORY_QUANTITY_COLUMNS
            },
            "inventory_status": normalize_spelling("inventory_status", "Available"),
        }
    )


def stage_inventory_snapshots(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Deduplicate by raw date, warehouse and SKU, then clean. Duplicates whose raw keys differ are retained."""
    snapshots = keep_latest_version(
        raw, ["snapshot_date", "warehouse_id", "product_sku"], "snapshot_date"
    )
    return clean_inventory_snapshots(snapshots, taxonomy)


def stage_purchase_orders(
    raw: DataFrame, taxonomy: DataFrame, compare_versions_as_dates: bool = False
) -> DataFrame:
    """Deduplicate and clean PO lines, keeping the latest by creation date. Status mapping is case-insensitive."""
    po_lines = keep_latest_version(
        raw,
        ["po_id", "po_line_id"],
        "po_create_date",
        as_date=compare_versions_as_dates,
    )
    status_rules = taxonomy.filter(col("domain") == "supply_chain").withColumn(
        "raw_value", ascii_upper("raw_value")
    )
    po_lines = apply_taxonomy(
        po_lines.withColumn("po_status", ascii_upper("po_status")),
        status_rules,
        po_status=STATUS,
    )
    return apply_taxonomy(
        po_lines, taxonomy, warehouse_id=WAREHOUSE, product_sku=SKU
    ).withColumns(
        {
            **parse_date_columns(
                "po_create_date", "requested_delivery_date", "received_date"
            ),
            **parse_number_columns("ordered_qty", "received_qty", "unit_cost"),
            "currency": ascii_upper("currency"),
        }
    )


def stage_shipments(
    raw: DataFrame, taxonomy: DataFrame, compare_versions_as_dates: bool = False
) -> DataFrame:
    """Deduplicate and clean shipments, keeping the latest version by ship date."""
    shipments = keep_latest_version(
        raw, ["shipment_id"], "ship_date", as_date=compare_versions_as_dates
    )
    return apply_taxonomy(
        shipments, taxonomy, warehouse_id=WAREHOUSE, product_sku=SKU
    ).withColumns(
        {
            **parse_date_columns("ship_date", "delivery_date"),
            **parse_number_columns("shipped_units", "freight_cost"),
            "shipment_status": normalize_spelling("shipment_status", "Delivered"),
            "currency": ascii_upper("currency"),
        }
    )


def stage_shipment_events(raw: DataFrame) -> DataFrame:
    """Parse shipment event timestamps to UTC. Duplicates are retained."""
    return raw.withColumn("event_timestamp", read_time("event_timestamp"))
