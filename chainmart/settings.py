"""The business parameters that the models depend on."""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date, datetime, timezone
from typing import Any

# A scheduler can set this environment variable to an ISO date to override the current date, e.g. for a backfill.
TODAY_ENV_VAR = "CHAINMART_TODAY"


def utc_today() -> date:
    """Return the current UTC date, or the override in `TODAY_ENV_VAR` if set."""
    if date_override := os.environ.get(TODAY_ENV_VAR):
        return date.fromisoformat(date_override)
    return datetime.now(timezone.utc).date()


@dataclass(frozen=True)
class Settings:
    """Build parameters. Builds are deterministic: the same extracts and settings produce the same rows.

    Attributes:
        as_of: The reference date used as "today".
        rules_before: Exclude mapping rules that take effect on or after this date. By default all rules apply.
        excluded_customer_name: A customer name that was entered by mistake.
        excluded_supplier: ID and name of a supplier record known to be a duplicate.
        excluded_warehouse_id: A warehouse ID known to be misspelled.
        excluded_carrier: ID, name and service level of a carrier record known to be invalid.
        compare_versions_as_dates: Select the latest version of an order line, purchase order line, shipment or
            hierarchy period by parsed date. By default the raw date strings are compared, which sorts
            ``01/15/2025`` before ``2024-12-31``.
        rescue_excluded_customers: Filter out customer rows with an excluded or missing name before deduplicating.
            By default the filter runs afterwards, so a customer whose selected record matches is dropped entirely.
        one_row_per_campaign: Deduplicate campaigns by ID in staging. By default a campaign listed twice doubles its
            daily results and is counted four times in the product mart.
        latest_stock_only: Sum only each warehouse's latest inventory snapshot in the product mart. By default all
            historical snapshots are summed.
    """

    as_of: date = field(default_factory=utc_today)
    rules_before: date | None = None

    excluded_customer_name: str = "Wixfen Toy Barn"
    excluded_supplier: tuple[str, str] = ("SUP-004", "Orvlum Resin Mill")
    excluded_warehouse_id: str = "WH001"
    excluded_carrier: tuple[str, str, str] = ("CAR-004", "Talwen Sky Cargo", "Express")

    compare_versions_as_dates: bool = False
    rescue_excluded_customers: bool = False
    one_row_per_campaign: bool = False
    latest_stock_only: bool = False

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-serializable dict."""
        return json.loads(json.dumps(asdict(self), default=date.isoformat))

    @classmethod
    def from_dict(cls, values: Mapping[str, Any]) -> Settings:
        """Deserialize the output of `to_dict`. Missing fields keep their defaults."""
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in values.items()
        }
        dates = {
            name: date.fromisoformat(fields[name])
            for name in ("as_of", "rules_before")
            if fields.get(name)
        }
        return cls(**fields | dates)
