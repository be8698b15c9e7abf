"""Generate adversarial raw extracts. All values are synthetic, and most are deliberately malformed.

Keys are drawn from small pools, so ties, duplicates, conflicting rules and cycles are common.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from chainmart.sources.schemas import EXTRACTS

ROW_COUNTS = {
    "taxonomy_lookup_raw": 130,
    "products_raw": 120,
    "product_hierarchy_raw": 90,
    "partners_raw": 200,
    "marketing_campaigns_raw": 40,
    "marketing_performance_raw": 900,
    "shipment_events_raw": 900,
}

SKUS = (
    [f"SKU-{n}" for n in range(14)]
    + [f"sku{n}" for n in range(6)]
    + ["sku-1", "OLD-sku2sku", " SKU-1", "SKU-é"]
)
WAREHOUSES = ["WH-001", "WH-002", "WH001", "wh-002", "Whse 2"]
UNITS = ["EA", "ea", "piece", "E A", "CS"]
CHANNELS = ["Social", "social", "Paid Social", "Web", "Web Shop", "WEB "]
REGIONS = ["NA", "NAM", "na", "EMEA", "EU"]
COUNTRIES = ["US", "USA", "México", "MÉXICO", "MX"]
STATUSES = ["open", "OPEN", "Open", "Rcvd", "received", "RECEIVED", "straße"]
CUSTOMERS = [f"CUST-{n}" for n in range(24)]
SUPPLIERS = ["SUP-001", "SUP-002", "SUP-003", "SUP-004"]
CARRIERS = ["CAR-001", "CAR-002", "CAR-004"]
NAMES = [
    "Wixfen Toy Barn",
    "Wixfen Toybarn",
    "Orvlum Resin Mill",
    "Orvlum Resin Mills",
    "Talwen Sky Cargo",
    "Talwen-Sky Cargo",
    "Talwen Ski Cargo",
    "Talwen Syk Cargo",
    "Zoë",
    "ZOË",
    "Zo",
    "Zo😀",
    "Zo￮",
    "a",
    "b",
    "-.,",
]

VALUE_POOLS = {
    "product_sku": SKUS,
    "alt_sku": [f"A-{n}" for n in range(150)] + ["A1", "-", "a-1"],
    "warehouse_id": WAREHOUSES,
    "unit_of_measure": UNITS,
    "channel": CHANNELS,
    "region": REGIONS,
    "country": COUNTRIES,
    "po_status": STATUSES,
    "customer_id": CUSTOMERS,
    "parent_customer_id": CUSTOMERS,
    "retailer_id": CUSTOMERS[:3],
    "supplier_id": SUPPLIERS,
    "carrier_id": CARRIERS,
    "partner_name": NAMES,
    "order_id": [f"SO-{n}" for n in range(70)],
    "po_id": [f"PO-{n}" for n in range(50)],
    "order_line_id": ["1", "01", "2"],
    "po_line_id": ["1", "01", "2"],
    "shipment_id": [f"SHP-{n}" for n in range(120)],
    "campaign_id": [f"CMP-{n}" for n in range(18)],
    "active_flag": ["Y"] * 8 + ["y", "N"],
    "domain": ["supply_chain", "supply_chain", "product"],
    "service_level": ["Express", "Air"],
    "tier": ["Tier 1", " tier-2", "tıer ß"],
    "currency": ["USD", "usd", "eür"],
    "platform": ["Quorvid", "Plimsa Board", "PlimsaBoard", "quorvid", " "],
    "brand_family": ["Oskin Blocks", "OskinBlocks", "Huxtal"],
    "category": ["Play Sets", "Mini Play Sets", "play sets"],
    "age_grade": ["Ages 4 and up", "4+", "ages 4 and up"],
    "lifecycle_status": ["active", "Active", "retiré"],
    "taxonomy_code": ["B1-NAM-NAME", "B1-nam", "B1-NA"],
    "order_status": ["Shipped", "cancelled", "Part Shipped", "open"],
    "shipment_status": ["delivered", "DELIVERED", "delıvered", "Lost"],
    "inventory_status": ["available", "AVAILABLE", "available ", "Held"],
    "event_type": [
        "PICKED_UP",
        "PICKED_UP",
        "DELIVERED",
        "DELIVERED",
        "IN_TRANSIT",
        "delivered",
    ],
    "event_location": ["Depot", "Hub", "hub", "😀", "￮"],
}
OTHER_TEXT = ["a b", "B", " ", "é", "😀", "￮", 'say "hi",\nthen leave']

BAD_DATES = [
    "TBD",
    "3/7/2025",
    "2025-02-30",
    "13/01/2025",
    " 2025-12-01",
    "2025-12-01\n",
    "2025-12-01 00:00",
    "2025/12-01",
    "0000-01-01",
    "01/01/0000",
    "２０２５-12-01",
    "2025-12-1",
    "0/10/2025",
]
EDGE_CASE_NUMBERS = [
    "12 pcs",
    "1,200",
    ".5",
    "5.",
    "1.2E+2",
    "1e",
    " 7",
    "\t7 ",
    "+3",
    "-6",
    "-0.00005",
    "2.00499",
    "$5",
    "n/a",
    "-",
    ".",
    "unknown",
    "5unknown",
    "1e20",
    "٣",
    "0x10",
    "1.2.3",
    "99999999999",
    "NaN",
]
TIME_SUFFIXES = [
    "",
    " 08:00",
    "T08:00",
    " 08:00:00.999",
    "T23:59:59Z",
    " 00:10+05:30",
    "T22:00:30.5-14:59",
    " 08:00-00:30",
]
BAD_TIME_SUFFIXES = [
    " 24:00",
    " 08:60",
    " 08:00:60",
    " 8:00",
    "  08:00",
    " 08:00+15:00",
    " 08:00z",
    "Z",
    " 08:00.5",
    " 08:00:00 ",
]
NUMERIC_SUFFIXES = (
    "_qty",
    "_units",
    "_cost",
    "_days",
    "price",
    "store_count",
    "pos_sales",
    "budget",
    "impressions",
    "clicks",
    "views",
    "spend",
    "conversions",
    "revenue",
)

RULE_VALUES = {
    "sku_normalization": SKUS[9:],
    "warehouse_normalization": WAREHOUSES,
    "uom": UNITS[:3],
    "channel": CHANNELS[:5],
    "region": REGIONS[:2] + REGIONS[3:],
    "country": COUNTRIES,
    "status": STATUSES,
}
PARTNER_IDS = {
    "customer": CUSTOMERS,
    "supplier": SUPPLIERS,
    "warehouse": WAREHOUSES,
    "carrier": CARRIERS,
    "agent": ["X"],
}


def records(text: str) -> list[dict]:
    """Parse comma-separated text with a header row into dicts. Values are trimmed, and empty values become null."""
    header, *lines = (
        [value.strip() or None for value in line.split(",")]
        for line in text.strip().splitlines()
    )
    return [dict(zip(header, line, strict=True)) for line in lines]


def write_extract(output_dir: Path, name: str, rows: list[dict]) -> None:
    """Write one extract to `output_dir` as Parquet. Columns omitted from a row are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    schema = pa.schema([(column, pa.string()) for column in EXTRACTS[name]])
    pq.write_table(pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet")


def write_extracts(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all twelve extracts. Those missing from `tables` are written with no rows."""
    for name in EXTRACTS:
        write_extract(output_dir, name, tables.get(name, []))
    return str(output_dir)


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for name in EXTRACTS:
        rows = [_random_row(rng, name) for _ in range(ROW_COUNTS.get(name, 400))]
        # Add exact duplicates, and near-duplicates that only a tie-breaker can distinguish.
        for original in rng.sample(rows, len(rows) // 3):
            changed_columns = rng.sample(EXTRACTS[name], rng.randrange(3))
            rows.append(
                original
                | {column: _random_row(rng, name)[column] for column in changed_columns}
            )
        rng.shuffle(rows)
        tables[name] = rows
    return tables


def _random_row(rng: random.Random, table_name: str) -> dict:
    pools = dict(VALUE_POOLS)
    if table_name == "taxonomy_lookup_raw":
        mapping_type = rng.choice([*RULE_VALUES, "sku_normalization"])
        variants = [
            pad + value + pad
            for value in RULE_VALUES[mapping_type]
            for pad in ("", "", " ", "\t")
        ]
        pools |= {
            "mapping_type": [mapping_type],
            "raw_value": variants,
            "standard_value": variants,
        }
    partner_type = rng.choice([*PARTNER_IDS, "customer"])
    pools["partner_id"] = PARTNER_IDS[partner_type]
    row = {column: _random_value(rng, column, pools) for column in EXTRACTS[table_name]}
    return row | {"partner_type": partner_type} if table_name == "partners_raw" else row


def _random_value(rng: random.Random, column: str, pools: dict) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, ""])
    if column in pools:
        return rng.choice(pools[column])
    if column in ("updated_at", "event_timestamp"):
        day = (
            rng.choice(BAD_DATES)
            if rng.random() < 0.05
            else _random_date(rng).isoformat()
        )
        return day + rng.choice(
            BAD_TIME_SUFFIXES if rng.random() < 0.15 else TIME_SUFFIXES
        )
    if column.endswith("_date"):
        day = _random_date(rng)
        formatted_dates = [
            f"{day}",
            f"{day}",
            f"{day:%Y/%m/%d}",
            f"{day:%m/%d/%Y}",
            f"{day.month}/{day:%d/%Y}",
        ]
        return rng.choice(BAD_DATES if rng.random() < 0.1 else formatted_dates)
    if column.endswith(NUMERIC_SUFFIXES):
        valid_numbers = ["0", "0", "1", "3", "10", "12.5", "30", "505", "4.125"]
        return rng.choice(EDGE_CASE_NUMBERS if rng.random() < 0.3 else valid_numbers)
    return rng.choice(OTHER_TEXT)


def _random_date(rng: random.Random) -> date:
    """Return a date whose offset from year end is at or next to one of the jobs' date thresholds."""
    offset_days = rng.choice(
        [-1, 0, 1, 6, 7, 8, 29, 30, 31, 37, 56, 57, 58, 65, 86, 297, 370]
    )
    return date(2025, 12, 31) - timedelta(days=offset_days)
