"""Column pruning that Spark's optimizer can't apply automatically.

Deduplication in staging breaks ties by comparing raw columns from left to right, so Spark reads every column regardless
of the downstream projection. However, a column only breaks ties between rows that match on all preceding columns.
Queries that select only a model's leading columns therefore get the same result without reading the remaining ones.
"""

from pyspark.sql import DataFrame

from chainmart.sources.schemas import SOURCES

# Raw columns that staging requires regardless of their position: keys, version dates and fallback values.
ALWAYS_READ_COLUMNS = {
    "products_raw": ("product_sku", "updated_at"),
    "sales_orders_raw": ("order_id", "order_line_id", "order_date", "shipped_units"),
    "retail_pos_raw": ("retailer_id", "week_start_date", "product_sku", "feed_date"),
    "inventory_snapshots_raw": ("snapshot_date", "warehouse_id", "product_sku"),
    "purchase_orders_raw": ("po_id", "po_line_id", "po_create_date"),
    "shipments_raw": ("shipment_id", "ship_date"),
}

# Models whose leading columns match the schema of one of the sources above, in both name and order.
COLUMN_PREFIX_SOURCES = {
    "stg_products": "products_raw",
    "stg_sales_orders": "sales_orders_raw",
    "stg_retail_pos": "retail_pos_raw",
    "stg_inventory_snapshots": "inventory_snapshots_raw",
    "stg_purchase_orders": "purchase_orders_raw",
    "stg_shipments": "shipments_raw",
    "fact_shipment_fulfillment": "shipments_raw",
}

# For other models, maps (model, last requested column) to the last required column of each input.
REQUIRED_INPUT_COLUMNS = {
    ("fact_commercial_sales", "units"): {
        "stg_sales_orders": "ordered_units",
        "stg_retail_pos": "pos_units",
    },
}


def get_required_input_columns(
    model: str, first_input: str, last_column: str | None
) -> dict[str, str]:
    """Map inputs to the last column needed to compute `model` through `last_column`. Omitted inputs aren't pruned."""
    if (
        model in COLUMN_PREFIX_SOURCES
        and last_column in SOURCES[COLUMN_PREFIX_SOURCES[model]]
    ):
        return {first_input: last_column}
    return REQUIRED_INPUT_COLUMNS.get((model, last_column), {})


def nullify_unused_columns(raw: DataFrame, source: str, last_column: str) -> DataFrame:
    """Replace source columns after `last_column` with null literals, except those in `ALWAYS_READ_COLUMNS`."""
    columns = SOURCES[source]
    required = {
        *columns[: columns.index(last_column) + 1],
        *ALWAYS_READ_COLUMNS[source],
    }
    return raw.selectExpr(
        *[
            column if column in required else f"string(NULL) AS {column}"
            for column in columns
        ]
    )
