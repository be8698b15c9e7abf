"""Model catalog: model definitions, their dependencies, and resolution of model names to DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chainmart.models import dimensions, facts, mart, taxonomy
from chainmart.models import staging_commercial as commercial
from chainmart.models import staging_partners as partners
from chainmart.models import staging_products as products
from chainmart.models import staging_supply as supply
from chainmart.models.pruning import nullify_unused_columns, get_required_input_columns
from chainmart.settings import Settings, utc_today
from chainmart.sources.extracts import Extracts
from chainmart.sources.schemas import SOURCES
from chainmart.sources.tables import Table
from chainmart.sources.warehouse import (
    DIMENSION,
    OPERATIONAL,
    PASSED,
    STAGING,
    Warehouse,
)

TAXONOMY = "stg_taxonomy_lookup"


@dataclass(frozen=True)
class Model:
    """A named table and the transformation that defines it.

    Attributes:
        reads: The sources and models passed to `define`, in argument order.
        reads_upto: Maps an input to its last required column, for inputs where `define` uses only the leading columns
            and the version date used for deduplication.
        reads_recent: Date-partitioned inputs where `define` uses only rows on or after `facts.get_demand_window_start`.
        tags: Tags for selecting the model. The layer also acts as a tag.
        settings: The `Settings` fields passed to `define` as keyword arguments.
        also_needs: Models whose metrics this one recomputes without reading them. They must still pass validation.
        dated_by: The date column used to partition the model by month, enabling partition pruning for recent rows.
    """

    name: str
    layer: str
    define: Callable[..., DataFrame]
    reads: Sequence[str]
    reads_upto: Mapping[str, str] = field(default_factory=dict)
    reads_recent: Sequence[str] = ()
    tags: Sequence[str] = ()
    settings: Sequence[str] = ()
    also_needs: Sequence[str] = ()
    dated_by: str | None = None

    @property
    def sources(self) -> list[str]:
        return [name for name in self.reads if name in SOURCES]

    @property
    def parents(self) -> list[str]:
        return [name for name in (*self.reads, *self.also_needs) if name not in SOURCES]

    def table(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name, self.dated_by)

    def reads_since(self, name: str, settings: Settings) -> date | None:
        return (
            facts.get_demand_window_start(settings.as_of)
            if name in self.reads_recent
            else None
        )

    def rows(self, inputs: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
        kwargs = {name: getattr(settings, name) for name in self.settings}
        return self.define(*[inputs[name] for name in self.reads], **kwargs)


# Topological order: every model must be listed after its dependencies.
_MODELS = (
    Model(
        TAXONOMY,
        STAGING,
        taxonomy.stage_taxonomy,
        reads=["taxonomy_lookup_raw"],
        settings=["rules_before"],
    ),
    Model(
        "stg_products",
        STAGING,
        products.stage_products,
        reads=["products_raw", TAXONOMY],
        tags=["product"],
    ),
    Model(
        "stg_product_hierarchy",
        STAGING,
        products.stage_product_hierarchy,
        reads=["product_hierarchy_raw", TAXONOMY],
        tags=["product"],
        settings=["compare_versions_as_dates"],
    ),
    Model(
        "stg_customers",
        STAGING,
        partners.stage_customers,
        reads=["customers_raw", TAXONOMY],
        tags=["customer"],
        settings=["excluded_customer_name", "rescue_excluded_customers"],
    ),
    Model(
        "stg_suppliers",
        STAGING,
        partners.stage_suppliers,
        reads=["suppliers_raw", TAXONOMY],
        tags=["supplier"],
        settings=["excluded_supplier"],
    ),
    Model(
        "stg_warehouse_locations",
        STAGING,
        partners.stage_warehouses,
        reads=["warehouse_locations_raw", TAXONOMY],
        tags=["warehouse"],
        settings=["excluded_warehouse_id"],
    ),
    Model(
        "stg_carrier_performance",
        STAGING,
        partners.stage_carriers,
        reads=["carrier_performance_raw"],
        tags=["carrier"],
        settings=["excluded_carrier"],
    ),
    Model(
        "stg_sales_orders",
        STAGING,
        commercial.stage_sales_orders,
        reads=["sales_orders_raw", TAXONOMY],
        tags=["sales"],
        settings=["compare_versions_as_dates"],
    ),
    Model(
        "stg_retail_pos",
        STAGING,
        commercial.stage_retail_pos,
        reads=["retail_pos_raw", TAXONOMY],
        tags=["pos"],
    ),
    Model(
        "stg_marketing_campaigns",
        STAGING,
        commercial.stage_marketing_campaigns,
        reads=["marketing_campaigns_raw", TAXONOMY],
        tags=["marketing"],
        settings=["one_row_per_campaign"],
    ),
    Model(
        "stg_marketing_performance",
        STAGING,
        commercial.stage_marketing_performance,
        reads=["marketing_performance_raw"],
        tags=["marketing"],
    ),
    Model(
        "stg_inventory_snapshots",
        STAGING,
        supply.stage_inventory_snapshots,
        reads=["inventory_snapshots_raw", TAXONOMY],
        tags=["inventory"],
    ),
    Model(
        "stg_purchase_orders",
        STAGING,
        supply.stage_purchase_orders,
        reads=["purchase_orders_raw", TAXONOMY],
        tags=["purchase_orders"],
        settings=["compare_versions_as_dates"],
    ),
    Model(
        "stg_shipments",
        STAGING,
        supply.stage_shipments,
        reads=["shipments_raw", TAXONOMY],
        tags=["shipments"],
        settings=["compare_versions_as_dates"],
    ),
    Model(
        "stg_shipment_events",
        STAGING,
        supply.stage_shipment_events,
        reads=["shipment_events_raw"],
        tags=["shipments"],
    ),
    Model(
        "dim_products",
        DIMENSION,
        dimensions.product_dimension,
        reads=["stg_products", "stg_product_hierarchy"],
        tags=["product"],
    ),
    Model(
        "dim_customers",
        DIMENSION,
        dimensions.partner_dimension,
        reads=["stg_customers"],
        tags=["customer"],
    ),
    Model(
        "dim_suppliers",
        DIMENSION,
        dimensions.partner_dimension,
        reads=["stg_suppliers"],
        tags=["supplier"],
    ),
    Model(
        "dim_warehouses",
        DIMENSION,
        dimensions.partner_dimension,
        reads=["stg_warehouse_locations"],
        tags=["warehouse"],
    ),
    Model(
        "dim_carriers",
        DIMENSION,
        dimensions.carrier_dimension,
        reads=["stg_carrier_performance"],
        tags=["carrier"],
    ),
    Model(
        "dim_dates",
        DIMENSION,
        dimensions.date_dimension,
        reads=["stg_sales_orders", "stg_retail_pos"],
        tags=["date"],
        reads_upto={
            "stg_sales_orders": "order_line_id",
            "stg_retail_pos": "week_start_date",
        },
    ),
    Model(
        "fact_commercial_sales",
        OPERATIONAL,
        facts.commercial_sales,
        reads=["stg_sales_orders", "stg_retail_pos"],
        tags=["fact"],
        dated_by="transaction_date",
    ),
    Model(
        "fact_inventory_position",
        OPERATIONAL,
        facts.inventory_position,
        reads=["stg_inventory_snapshots", "fact_commercial_sales"],
        tags=["fact"],
        settings=["as_of"],
        reads_upto={"fact_commercial_sales": "units"},
        reads_recent=["fact_commercial_sales"],
        dated_by="snapshot_date",
    ),
    Model(
        "fact_shipment_fulfillment",
        OPERATIONAL,
        facts.shipment_fulfillment,
        reads=["stg_shipments", "stg_shipment_events"],
        tags=["fact"],
        dated_by="ship_date",
    ),
    Model(
        "fact_inbound_supply",
        OPERATIONAL,
        facts.inbound_supply,
        reads=["stg_purchase_orders"],
        tags=["fact"],
        dated_by="po_create_date",
    ),
    Model(
        "fact_marketing_performance",
        OPERATIONAL,
        facts.marketing_performance,
        reads=["stg_marketing_performance", "stg_marketing_campaigns"],
        tags=["marketing"],
        dated_by="performance_date",
    ),
    Model(
        "mart_product_performance",
        OPERATIONAL,
        mart.product_performance,
        reads=[
            "dim_products",
            "fact_commercial_sales",
            "stg_inventory_snapshots",
            "stg_shipments",
            "stg_marketing_performance",
            "stg_marketing_campaigns",
        ],
        reads_upto={
            "fact_commercial_sales": "units",
            "stg_inventory_snapshots": "available_qty",
            "stg_shipments": "shipped_units",
        },
        also_needs=["fact_marketing_performance"],
        tags=["product"],
        settings=["latest_stock_only"],
    ),
)
MODELS = {model.name: model for model in _MODELS}


def select_models(selectors: Iterable[str]) -> set[str]:
    """Return the names of the models that match any of the given names, tags or layers."""
    selected = set()
    for selector in selectors:
        matches = {
            model.name
            for model in MODELS.values()
            if selector in (model.name, model.layer, *model.tags)
        }
        if not matches:
            tags = sorted(
                {tag for model in MODELS.values() for tag in (model.layer, *model.tags)}
            )
            raise ValueError(
                f"{selector!r} is neither a model nor one of the tags {', '.join(tags)}."
            )
        selected |= matches
    return selected


def with_upstream(names: Iterable[str]) -> list[Model]:
    """Return the named models and all their upstream dependencies in topological order."""
    required = set(names)
    for model in reversed(MODELS.values()):
        if model.name in required:
            required.update(model.parents)
    return [model for model in MODELS.values() if model.name in required]


def get_upstream_sources(names: Iterable[str]) -> list[str]:
    return [source for model in with_upstream(names) for source in model.sources]


def get_upstream_settings(name: str, settings: Settings) -> dict:
    """Return the settings a model depends on, directly or transitively, as JSON-serializable values."""
    values = settings.to_dict()
    return {
        setting: values[setting]
        for model in with_upstream([name])
        for setting in model.settings
    }


class Models:
    """Resolve a model or raw source name to a DataFrame, e.g. ``Models(spark, location)["dim_products"]``.

    `location` is a directory of raw extracts or a build output; the same `settings` produce the same rows from either.
    For extracts, models are lazily evaluated views. For a build, a model is read from its materialized table if it was
    built with these settings, and is otherwise computed from its parents or that build's extracts. Settings default to
    those of the last build, if any, with `as_of` set to the current UTC date. If the build did not publish a model,
    only an earlier version that passed validation is available.
    """

    def __init__(
        self, spark: SparkSession, location: str, settings: Settings | None = None
    ):
        warehouse = Warehouse(spark, location)
        last_run = warehouse.last_run() or {}
        self.spark, self.location = spark, location
        self.settings = settings or replace(
            Settings.from_dict(last_run.get("settings", {})), as_of=utc_today()
        )
        self.warehouse = warehouse if last_run else None
        self.extracts = Extracts(spark, last_run.get("source_dir", location))
        self._statuses = last_run.get("models", {})
        self._known: dict[tuple[str, str | None, date | None], DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._rows(name, None, None)

    def upto(self, name: str, last_column: str, since: date | None = None) -> DataFrame:
        """Return a model's columns through `last_column`, filtering a date-partitioned model to `since` or later.

        This scans less data than a select and filter by pruning extract columns and a stored model's month partitions.
        """
        df = self._rows(name, last_column, since)
        if since:
            df = df.filter(df[MODELS[name].dated_by] >= since)
        return df.selectExpr(*df.columns[: df.columns.index(last_column) + 1])

    def computed(self, name: str, last_column: str | None = None) -> DataFrame:
        """Compute a model from its inputs, even if it is materialized. Columns after `last_column` may be null."""
        model = MODELS[name]
        last_columns = {
            **model.reads_upto,
            **get_required_input_columns(name, model.reads[0], last_column),
        }
        inputs = {
            dep: self._rows(
                dep, last_columns.get(dep), model.reads_since(dep, self.settings)
            )
            for dep in model.reads
        }
        return model.rows(inputs, self.settings)

    def publish(self, *names: str) -> DataFrame:
        """Register each model as a temp view under its own name and return the last model's DataFrame."""
        for name in names:
            self[name].createOrReplaceTempView(name)
        return self[names[-1]]

    def _rows(
        self, name: str, last_column: str | None, since: date | None
    ) -> DataFrame:
        """Return a memoized model or source. Columns after `last_column` and months before `since` may be pruned."""
        if (name, last_column, since) not in self._known:
            self._known[name, last_column, since] = self._derive(
                name, last_column, since
            )
        return self._known[name, last_column, since]

    def _derive(
        self, name: str, last_column: str | None, since: date | None
    ) -> DataFrame:
        if name not in MODELS:
            return (
                nullify_unused_columns(self[name], name, last_column)
                if last_column
                else self.extracts.read(name)
            )
        if self.warehouse and (table := MODELS[name].table(self.warehouse)).latest():
            if table.notes()["basis"]["settings"] == get_upstream_settings(
                name, self.settings
            ):
                return table.read(since=since)
        if (status := self._statuses.get(name, PASSED)) != PASSED:
            self.extracts.verify(get_upstream_sources([name]))
            raise FileNotFoundError(
                f"{name} isn't published in {self.location} with these settings; it is {status}."
            )
        return self.computed(name, last_column)
