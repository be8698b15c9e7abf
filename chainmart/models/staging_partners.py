"""Staging models for customer, supplier, warehouse and carrier master data."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chainmart.functions.parsing import read_number
from chainmart.functions.text import ascii_upper, remove_substring
from chainmart.models.taxonomy import CHANNEL, COUNTRY, REGION, apply_taxonomy
from chainmart.operators.dedupe import deduplicate_by_order


def _definitely_differs(columns: Sequence[str], record: Sequence[str]) -> Column:
    """Return a predicate that is true if any column differs from `record`. Nulls don't count as differences."""
    return reduce(
        or_,
        [col(column) != value for column, value in zip(columns, record, strict=True)],
    )


def stage_customers(
    raw: DataFrame,
    taxonomy: DataFrame,
    excluded_customer_name: str,
    rescue_excluded_customers: bool = False,
) -> DataFrame:
    """Deduplicate customers, keeping the first row by name, and standardize channel, region, country and tier.

    A customer is dropped if its selected row has a null or excluded name. With `rescue_excluded_customers`, those rows
    are filtered out before deduplication, so the customer's next valid row is used instead.
    """
    has_valid_name = _definitely_differs(["customer_name"], [excluded_customer_name])
    candidates = raw.filter(has_valid_name) if rescue_excluded_customers else raw
    tie_breakers = [f"{column} DESC NULLS LAST" for column in raw.columns]
    deduped = deduplicate_by_order(
        candidates, ["customer_id"], ["customer_name NULLS FIRST", *tie_breakers]
    )
    customers = apply_taxonomy(
        deduped.filter(has_valid_name),
        taxonomy,
        channel=CHANNEL,
        region=REGION,
        country=COUNTRY,
    )
    return customers.withColumn("tier", ascii_upper(remove_substring("tier", " ")))


def stage_suppliers(
    raw: DataFrame, taxonomy: DataFrame, excluded_supplier: Sequence[str]
) -> DataFrame:
    """Filter out the excluded supplier, standardize country and parse lead time. Duplicates are retained."""
    filtered = raw.filter(
        _definitely_differs(["supplier_id", "supplier_name"], excluded_supplier)
    )
    return apply_taxonomy(filtered, taxonomy, "all", country=COUNTRY).withColumn(
        "lead_time_days", read_number("lead_time_days")
    )


def stage_warehouses(
    raw: DataFrame, taxonomy: DataFrame, excluded_warehouse_id: str
) -> DataFrame:
    """Filter out the excluded warehouse ID and standardize country. Duplicates are retained."""
    filtered = raw.filter(
        _definitely_differs(["warehouse_id"], [excluded_warehouse_id])
    )
    return apply_taxonomy(filtered, taxonomy, "all", country=COUNTRY)


def stage_carriers(raw: DataFrame, excluded_carrier: Sequence[str]) -> DataFrame:
    """Filter out the excluded carrier and parse transit days. Duplicates are retained."""
    filtered = raw.filter(
        _definitely_differs(
            ["carrier_id", "carrier_name", "service_level"], excluded_carrier
        )
    )
    return filtered.withColumn(
        "contracted_transit_days", read_number("contracted_transit_days")
    )
