"""The 73 standard data quality checks. Each finds the rows or keys of one model that violate an expectation."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    when,
    xxhash64,
)

from chainmart.functions.measures import DAYS_PER_WEEK
from chainmart.models.catalog import Models
from chainmart.models.facts import (
    DELIVERED,
    DEMAND_WINDOW_DAYS,
    PICKED_UP,
    event_time_if_type,
)
from chainmart.operators.lookup import lookup_join
from chainmart.operators.sieve import BloomFilter, should_use_bloom_filter
from chainmart.operators.stacking import union_by_name

# Outlier thresholds.
LATE_SHIPMENT_DAYS = 7
MAX_FULFILLMENT_DAYS = 30
MAX_RECEIPT_MULTIPLE = 3
MAX_RETURN_ON_SPEND = 50
MIN_WEEKS_OF_SUPPLY = -365
MAX_WEEKS_OF_SUPPLY = 730

# Number of violations retained for review per warn-level rule on an operational model. All are still counted.
MAX_SAMPLE_VIOLATIONS = 5

WARN, FAIL = "warn", "fail"


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on `model`. `shown` limits the violations retained for review; None retains all."""

    model: str
    name: str
    shown: int | None = field(default=None, kw_only=True)
    severity: str = field(default=WARN, kw_only=True)

    @property
    def id(self) -> str:
        return f"{self.model}.{self.name}"

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model,)

    @property
    def definition(self) -> str:
        """A fingerprint that changes when the check is redefined, so that a resumed build reruns it."""
        return ""

    @abstractmethod
    def violations(self, models: Mapping[str, DataFrame] | Models) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True)
class RowRule(Check):
    """Reports each row for which the SQL condition `broken_when` is true; null counts as passing."""

    broken_when: str

    @property
    def definition(self) -> str:
        return self.broken_when

    def violations(self, models: Mapping[str, DataFrame] | Models) -> DataFrame:
        return models[self.model].filter(self.broken_when)


@dataclass(frozen=True)
class UniqueKey(Check):
    """Reports duplicate keys. Unless `nulls_count` is set, null keys are left to the not-null check."""

    columns: tuple[str, ...]
    nulls_count: bool = False

    @property
    def definition(self) -> str:
        return f"{self.columns} {self.nulls_count}"

    def violations(self, models: Mapping[str, DataFrame] | Models) -> DataFrame:
        df = models[self.model]
        filtered_df = df if self.nulls_count else df.dropna(subset=self.columns)
        return find_duplicates(filtered_df.select(*self.columns))


@dataclass(frozen=True)
class QueryRule(Check):
    """Reports the rows returned by calling `find` with the DataFrames for `model` and `others`."""

    find: Callable[..., DataFrame]
    others: tuple[str, ...] = ()

    @property
    def reads(self) -> tuple[str, ...]:
        return (self.model, *self.others)

    def violations(self, models: Mapping[str, DataFrame] | Models) -> DataFrame:
        return self.find(*[models[name] for name in self.reads])


def find_duplicates(keys: DataFrame) -> DataFrame:
    """Return each duplicated row with its ``row_count``."""
    return (
        keys.groupBy(*keys.columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def scans_out_of_order(events: DataFrame) -> DataFrame:
    """Return shipments whose latest pickup event is at or after their latest delivery event."""
    return (
        events.filter(col("event_type").isin(PICKED_UP, DELIVERED))
        .groupBy("shipment_id")
        .agg(
            F.max(event_time_if_type(PICKED_UP)).alias("picked_up_ts"),
            F.max(event_time_if_type(DELIVERED)).alias("delivered_ts"),
        )
        .filter("picked_up_ts >= delivered_ts")
    )


def sales_of_unknown_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return sales whose SKU is null or missing from the product dimension."""

    def find_orphans(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, products.select("product_sku"), ["product_sku"], "left_anti"
        )

    if should_use_bloom_filter(sales):
        sku_hash = xxhash64("product_sku")
        sales = BloomFilter(
            find_orphans(sales.select("product_sku").distinct()).select(
                sku_hash.alias("sku")
            )
        ).caught(sales, sku_hash)
    return find_orphans(sales)


def products_missing_from_a_domain(
    mart: DataFrame, sales: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return mart rows whose SKU is missing from sales or from inventory, with a presence flag for each."""
    sku_occurrences = union_by_name(
        [
            sales.selectExpr("product_sku", "true AS in_sales"),
            inventory.selectExpr("product_sku", "true AS in_inventory"),
        ]
    )
    flags = ("in_sales", "in_inventory")
    presence = sku_occurrences.groupBy("product_sku").agg(
        *[bool_or(flag).alias(flag) for flag in flags]
    )
    return (
        mart.join(presence, "product_sku", "left")
        .fillna(False, flags)
        .filter("NOT (in_sales AND in_inventory)")
    )


# Columns that must never be null, in each model's column order.
REQUIRED_COLUMNS = {
    "stg_taxonomy_lookup": ("mapping_type", "raw_value", "standard_value"),
    "stg_products": ("product_sku",),
    "stg_product_hierarchy": ("product_sku", "effective_start_date"),
    "stg_customers": ("customer_id",),
    "stg_suppliers": ("supplier_id",),
    "stg_warehouse_locations": ("warehouse_id",),
    "stg_carrier_performance": ("carrier_id",),
    "stg_sales_orders": ("order_id", "order_line_id"),
    "stg_retail_pos": ("retailer_id", "week_start_date", "product_sku"),
    "stg_marketing_campaigns": ("campaign_id", "campaign_start_date"),
    "stg_marketing_performance": ("performance_date", "campaign_id"),
    "stg_inventory_snapshots": ("snapshot_date", "warehouse_id", "product_sku"),
    "stg_purchase_orders": ("po_id", "po_line_id"),
    "stg_shipments": ("shipment_id",),
    "stg_shipment_events": ("shipment_id",),
    "dim_products": ("product_sku",),
    "dim_customers": ("customer_id",),
    "dim_suppliers": ("supplier_id",),
    "dim_warehouses": ("warehouse_id",),
    "dim_carriers": ("carrier_id",),
    "dim_dates": ("date_key",),
    "fact_shipment_fulfillment": ("shipment_id",),
    "mart_product_performance": ("product_sku",),
}

# Single-column unique keys.
UNIQUE_COLUMNS = {
    "stg_products": "product_sku",
    "stg_product_hierarchy": "product_sku",
    "stg_customers": "customer_id",
    "stg_suppliers": "supplier_id",
    "stg_warehouse_locations": "warehouse_id",
    "stg_carrier_performance": "carrier_id",
    "stg_marketing_campaigns": "campaign_id",
    "stg_shipments": "shipment_id",
    "dim_products": "product_sku",
    "dim_customers": "customer_id",
    "dim_suppliers": "supplier_id",
    "dim_warehouses": "warehouse_id",
    "dim_carriers": "carrier_id",
    "dim_dates": "date_key",
    "fact_shipment_fulfillment": "shipment_id",
    "mart_product_performance": "product_sku",
}

# Composite unique keys, each ordered as (owner id, date, detail).
COMPOSITE_GRAINS = {
    "stg_retail_pos": ("retailer_id", "week_start_date", "product_sku"),
    "stg_marketing_performance": ("campaign_id", "performance_date", "platform"),
}

# weeks_of_supply is a double, so floating-point error can push it just past a threshold that it exactly equals. The
# rule therefore cross-multiplies in decimal arithmetic, deriving the units sold from their daily average.
_UNITS_SOLD = f"try_cast(avg_daily_sales * {DEMAND_WINDOW_DAYS} AS decimal(28,4))"
_IMPLAUSIBLE_SUPPLY_CONDITION = (
    f"avg_daily_sales > 0 AND available_qty * {DEMAND_WINDOW_DAYS} NOT BETWEEN"
    f" {MIN_WEEKS_OF_SUPPLY * DAYS_PER_WEEK} * {_UNITS_SOLD} AND {MAX_WEEKS_OF_SUPPLY * DAYS_PER_WEEK} * {_UNITS_SOLD}"
)

BUSINESS_RULES = (
    RowRule(
        "stg_sales_orders",
        "ship_lag",
        f"datediff(ship_date, requested_ship_date) >= {LATE_SHIPMENT_DAYS}",
    ),
    RowRule("stg_retail_pos", "negative_pos", "least(pos_units, pos_sales) < 0"),
    RowRule(
        "stg_inventory_snapshots",
        "inventory_math",
        "available_qty + allocated_qty != on_hand_qty",
    ),
    RowRule(
        "stg_inventory_snapshots",
        "negative_stock",
        "least(on_hand_qty, allocated_qty, available_qty) < 0",
    ),
    RowRule(
        "stg_marketing_campaigns",
        "start_after_end",
        "campaign_start_date > campaign_end_date",
    ),
    RowRule(
        "stg_marketing_performance",
        "funnel_order",
        "impressions <= greatest(clicks, video_views) OR clicks <= conversions",
    ),
    RowRule(
        "stg_purchase_orders",
        "received_before_created",
        "received_date < po_create_date",
    ),
    RowRule("stg_shipments", "missing_tracking", "coalesce(tracking_number, '') = ''"),
    RowRule(
        "stg_shipment_events",
        "missing_time",
        f"event_type IN ('{PICKED_UP}', '{DELIVERED}') AND event_timestamp IS NULL",
    ),
    QueryRule("stg_shipment_events", "event_sequence", scans_out_of_order),
    RowRule(
        "fact_commercial_sales",
        "negative_gross",
        "gross_amount < 0",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    QueryRule(
        "fact_commercial_sales",
        "orphan_product",
        sales_of_unknown_products,
        ("dim_products",),
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_inventory_position",
        "negative_available",
        "available_qty < 0",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_inventory_position",
        "supply_outlier",
        _IMPLAUSIBLE_SUPPLY_CONDITION,
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_marketing_performance",
        "click_spend_mismatch",
        "least(spend, clicks) = 0 AND greatest(spend, clicks) > 0",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_marketing_performance",
        "roi_outlier",
        f"CASE WHEN spend > 0 THEN revenue WHEN spend < 0 THEN -revenue END > {MAX_RETURN_ON_SPEND} * abs(spend)",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_inbound_supply",
        "over_receipt",
        f"received_qty > {MAX_RECEIPT_MULTIPLE} * ordered_qty",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_inbound_supply",
        "received_before_created",
        "received_date < po_create_date",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_shipment_fulfillment",
        "slow_fulfillment",
        f"fulfillment_duration_days > {MAX_FULFILLMENT_DAYS}",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    RowRule(
        "fact_shipment_fulfillment",
        "negative_duration",
        "delivered_ts < picked_up_ts",
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
    QueryRule(
        "mart_product_performance",
        "cross_domain_orphan",
        products_missing_from_a_domain,
        ("fact_commercial_sales", "stg_inventory_snapshots"),
        shown=MAX_SAMPLE_VIOLATIONS,
    ),
)

CHECKS: dict[str, Check] = {
    check.id: check
    for check in (
        *[
            RowRule(model, f"not_null:{column}", f"{column} IS NULL")
            for model, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ],
        *[
            UniqueKey(model, f"unique:{column}", (column,))
            for model, column in UNIQUE_COLUMNS.items()
        ],
        *[
            UniqueKey(model, "unique_combination", key, nulls_count=True)
            for model, key in COMPOSITE_GRAINS.items()
        ],
        *BUSINESS_RULES,
    )
}


def resolve_checks(
    fail_on: Iterable[str] = (), declared_checks: Sequence[Check] = ()
) -> list[Check]:
    """Return the standard checks followed by `declared_checks`.

    Standard checks that match `fail_on` are escalated to 'fail' severity and retain all their violations.
    """
    if conflicting_ids := [check.id for check in declared_checks if check.id in CHECKS]:
        raise ValueError(f"{conflicting_ids[0]} is the name of a standard check.")
    escalated_checks = {
        check.id: replace(check, severity=FAIL, shown=None)
        for check in select_checks(fail_on)
    }
    return [*(CHECKS | escalated_checks).values(), *declared_checks]


def select_checks(patterns: Iterable[str]) -> list[Check]:
    """Return the checks whose name or ``model.name`` matches any of the glob patterns, such as ``unique:*``."""
    selected = {}
    for pattern in patterns:
        matches = {
            check.id: check
            for check in CHECKS.values()
            if fnmatchcase(check.name, pattern) or fnmatchcase(check.id, pattern)
        }
        if not matches:
            raise ValueError(f"No check matches {pattern!r}.")
        selected |= matches
    return list(selected.values())


def find_rule_violations(df: DataFrame, rules: Iterable[RowRule]) -> DataFrame:
    """Return each row once per rule it violates, with ``check_name`` as the first column. All rules share one scan."""
    violated_rule_names = array(
        *[when(expr(rule.broken_when), rule.name) for rule in rules]
    )
    return df.select(explode(violated_rule_names).alias("check_name"), "*").filter(
        "check_name IS NOT NULL"
    )
