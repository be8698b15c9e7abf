"""Audits for data lost during cleaning, gaps in taxonomy coverage and inconsistent source records.

`location` is a directory of raw extracts or the output of a build.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, lit

from chainmart.functions.measures import total
from chainmart.functions.parsing import date_shape, number_kind, read_date, read_number
from chainmart.functions.text import folded, is_non_empty
from chainmart.models.catalog import TAXONOMY, Models
from chainmart.models.taxonomy import CHANNEL, COUNTRY, REGION, UNIT, WAREHOUSE
from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import unpivot_columns, union_by_name
from chainmart.session import create_summary_df
from chainmart.settings import Settings
from chainmart.sources.schemas import EXTRACTS

# Raw numeric columns, identified by suffix or listed by name.
NUMERIC_SUFFIXES = ("_qty", "_units", "_cost", "_days")
OTHER_NUMERIC_COLUMNS = (
    "unit_price",
    "store_count",
    "pos_sales",
    "budget",
    "impressions",
    "clicks",
    "video_views",
    "spend",
    "conversions",
    "revenue",
)

# Raw code columns and the taxonomy mapping type that should cover each one.
CODE_COLUMNS = {
    "products_raw": {"unit_of_measure": UNIT},
    "partners_raw": {"channel": CHANNEL, "region": REGION, "country": COUNTRY},
    "marketing_campaigns_raw": {"region": REGION},
    "inventory_snapshots_raw": {"warehouse_id": WAREHOUSE, "unit_of_measure": UNIT},
    "purchase_orders_raw": {"warehouse_id": WAREHOUSE},
    "shipments_raw": {"warehouse_id": WAREHOUSE},
}

# The columns that should uniquely identify a row in each extract.
NATURAL_KEYS = {
    "taxonomy_lookup_raw": ("mapping_type", "raw_value"),
    "products_raw": ("product_sku",),
    "product_hierarchy_raw": ("product_sku",),
    "partners_raw": ("partner_type", "partner_id"),
    "sales_orders_raw": ("order_id", "order_line_id"),
    "retail_pos_raw": ("retailer_id", "week_start_date", "product_sku"),
    "marketing_campaigns_raw": ("campaign_id",),
    "marketing_performance_raw": ("performance_date", "campaign_id", "platform"),
    "inventory_snapshots_raw": ("snapshot_date", "warehouse_id", "product_sku"),
    "purchase_orders_raw": ("po_id", "po_line_id"),
    "shipments_raw": ("shipment_id",),
    "shipment_events_raw": ("shipment_id", "event_timestamp"),
}

# The parent model for each key, and the foreign keys of each staged fact, listed in the fact's column order.
PARENT_MODEL_BY_KEY = {
    "product_sku": "stg_products",
    "customer_id": "dim_customers",
    "warehouse_id": "dim_warehouses",
    "supplier_id": "dim_suppliers",
    "carrier_id": "dim_carriers",
    "order_id": "stg_sales_orders",
    "shipment_id": "stg_shipments",
    "campaign_id": "stg_marketing_campaigns",
}
FOREIGN_KEYS = {
    "stg_sales_orders": ("customer_id", "product_sku"),
    "stg_retail_pos": ("product_sku",),
    "stg_inventory_snapshots": ("warehouse_id", "product_sku"),
    "stg_purchase_orders": ("supplier_id", "product_sku", "warehouse_id"),
    "stg_shipments": (
        "order_id",
        "customer_id",
        "product_sku",
        "warehouse_id",
        "carrier_id",
    ),
    "stg_shipment_events": ("shipment_id",),
    "stg_marketing_campaigns": ("product_sku",),
    "stg_marketing_performance": ("campaign_id",),
}


def _count_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(count("*").alias("row_count"))


def _count_raw_values(
    models: Models, column_filter: Callable[[str], bool]
) -> DataFrame:
    """Count occurrences of each value in the matching raw columns, so each is parsed once rather than once per row."""
    columns_by_table = {
        table: [column for column in columns if column_filter(column)]
        for table, columns in EXTRACTS.items()
    }
    return _count_rows(
        union_by_name(
            unpivot_columns(models[table], columns, table_name=table)
            for table, columns in columns_by_table.items()
            if columns
        )
    )


def audit_date_formats(spark: SparkSession, location: str) -> DataFrame:
    """Return the row count and date range for each format found in each raw date column."""
    value_counts_df = _count_raw_values(
        Models(spark, location), lambda column: column.endswith("_date")
    )
    return (
        value_counts_df.withColumns(
            {"shape": date_shape("value"), "day": read_date("value")}
        )
        .groupBy("table_name", "column_name", "shape")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def audit_number_formats(spark: SparkSession, location: str) -> DataFrame:
    """Count and sum each raw numeric column's values by parse outcome: fully parsed, truncated or defaulted to zero."""
    value_counts_df = _count_raw_values(
        Models(spark, location),
        lambda column: column.endswith(NUMERIC_SUFFIXES)
        or column in OTHER_NUMERIC_COLUMNS,
    )
    return (
        value_counts_df.withColumns(
            {
                "kind": number_kind("value"),
                "amount": read_number("value") * col("row_count"),
            }
        )
        .groupBy("table_name", "column_name", "kind")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("amount").cast("double").alias("total"),
        )
    )


def audit_unmapped_values(spark: SparkSession, location: str) -> DataFrame:
    """Return codes with no taxonomy mapping, suggesting a standard value where one matches ignoring case and spaces."""
    models = Models(spark, location)
    code_counts_df = _count_rows(
        union_by_name(
            unpivot_columns(
                models[table], [column], table_name=table, mapping_type=mapping_type
            ).filter(is_non_empty("value"))
            for table, columns in CODE_COLUMNS.items()
            for column, mapping_type in columns.items()
        )
    )

    mapping_types = sorted(
        {
            mapping_type
            for columns in CODE_COLUMNS.values()
            for mapping_type in columns.values()
        }
    )
    rules_df = models[TAXONOMY].filter(col("mapping_type").isin(mapping_types))
    mappings_df = rules_df.selectExpr(
        "mapping_type",
        "explode(array(raw_value, standard_value)) AS value",
        "standard_value",
    )
    normalized_value = folded("value", ignoring=" ").alias("loosely")
    suggestions_df = mappings_df.groupBy("mapping_type", normalized_value).agg(
        F.max("standard_value").alias("suggestion")
    )

    unmapped_df = code_counts_df.join(
        mappings_df.select("mapping_type", "value").distinct(),
        ["mapping_type", "value"],
        "left_anti",
    )
    return lookup_join(
        unmapped_df.select("*", normalized_value),
        suggestions_df,
        ["mapping_type", "loosely"],
    ).select(
        "table_name", "column_name", "value", "mapping_type", "row_count", "suggestion"
    )


def _fingerprint(columns: Sequence[str]) -> Column:
    """Hash the columns to 128 bits to reduce shuffle size. Null flags are included because xxhash64 skips nulls."""
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return expr(f"struct(xxhash64(1, {hash_args}), xxhash64(2, {hash_args}))")


def audit_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count the duplicate natural keys in each extract, and how many of them have conflicting rows."""
    models = Models(spark, location)
    hashed_df = union_by_name(
        models[table].select(
            lit(table).alias("table_name"),
            array(*key_columns).alias("key"),
            _fingerprint(
                [column for column in EXTRACTS[table] if column not in key_columns]
            ).alias("rest"),
        )
        for table, key_columns in NATURAL_KEYS.items()
    )
    key_stats_df = (
        _count_rows(hashed_df)
        .groupBy("table_name", "key")
        .agg(F.sum("row_count").alias("copies"), count("*").alias("variants"))
    )
    table_stats_df = key_stats_df.groupBy("table_name").agg(
        F.sum("copies").alias("row_count"),
        F.sum("variants").alias("distinct_rows"),
        count("*").alias("key_count"),
        count_if(col("copies") > 1).alias("repeated_keys"),
        count_if(col("variants") > 1).alias("conflicting_keys"),
        F.max("copies").alias("max_rows_per_key"),
    )
    all_tables_df = create_summary_df(
        spark, [[table] for table in NATURAL_KEYS], "table_name string"
    )
    return all_tables_df.join(table_stats_df, "table_name", "left").fillna(0)


def audit_orphan_references(
    spark: SparkSession, location: str, settings: Settings | None = None
) -> DataFrame:
    """Return foreign keys in staged facts that are missing from their parent table, with the affected row counts."""
    models = Models(spark, location, settings)
    # A model that is both a child and a parent is read once, up to its last key column.
    last_key_by_model = {model: column for column, model in PARENT_MODEL_BY_KEY.items()}
    last_key_by_model |= {model: columns[-1] for model, columns in FOREIGN_KEYS.items()}
    model_dfs = {
        model: models.upto(model, column) for model, column in last_key_by_model.items()
    }
    foreign_keys_df = union_by_name(
        unpivot_columns(model_dfs[model], columns, model=model)
        for model, columns in FOREIGN_KEYS.items()
    )
    parent_keys_df = union_by_name(
        unpivot_columns(model_dfs[model], [column])
        for column, model in PARENT_MODEL_BY_KEY.items()
    ).distinct()
    orphans_df = _count_rows(foreign_keys_df.dropna(subset="value")).join(
        parent_keys_df, ["column_name", "value"], "left_anti"
    )
    return orphans_df.selectExpr(
        "model", "column_name", "value AS missing_value", "row_count"
    )
