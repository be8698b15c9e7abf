"""Split fact tables into certified rows for reporting and quarantined rows for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    concat_ws,
    count,
    expr,
    lit,
    size,
    when,
)

from chainmart.functions.measures import total
from chainmart.models.catalog import MODELS, Models
from chainmart.models.facts import RETAIL
from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name
from chainmart.quality.rules import BUSINESS_RULES, RowRule
from chainmart.session import run_concurrently, new_scratch_path, temporary_copy
from chainmart.settings import Settings
from chainmart.sources.warehouse import CERTIFIED, Warehouse

SALES = "fact_commercial_sales"

# Each fact's primary measure, and the staging model whose columns, and therefore rules, it inherits.
FACTS = {
    SALES: ("units", None),
    "fact_inventory_position": ("available_qty", "stg_inventory_snapshots"),
    "fact_shipment_fulfillment": ("shipped_units", "stg_shipments"),
    "fact_inbound_supply": ("ordered_qty", "stg_purchase_orders"),
    "fact_marketing_performance": ("clicks", "stg_marketing_performance"),
}


def with_rule_violations(models: Models, fact_name: str) -> DataFrame:
    """Return the fact table with a ``broken_rules`` column: the sorted names of the business rules each row violates."""
    fact_df = models[fact_name]
    staging_model = FACTS[fact_name][1]
    row_rules = (rule for rule in BUSINESS_RULES if isinstance(rule, RowRule))
    conditions = {
        rule.name: rule.broken_when
        for rule in row_rules
        if rule.model in (fact_name, staging_model)
    }
    enriched_df = fact_df
    if fact_name == SALES:
        products_df = (
            models["dim_products"]
            .selectExpr("product_sku", "true AS is_known")
            .distinct()
        )
        enriched_df = lookup_join(fact_df, products_df, ["product_sku"])
        conditions["orphan_product"] = "is_known IS NULL"
        conditions["negative_pos"] = (
            f"source_type = '{RETAIL}' AND least(units, gross_amount) < 0"
        )
    violated_rules = array(
        *[when(expr(conditions[name]), name) for name in sorted(conditions)]
    )
    return enriched_df.select(
        *fact_df.columns, array_compact(violated_rules).alias("broken_rules")
    )


def publish_certified_facts(
    spark: SparkSession,
    location: str,
    output_dir: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Write each fact's valid rows to ``certified_<fact>`` and its invalid rows to ``quarantined_<fact>``.

    The tables are written to `output_dir` (by default the warehouse at `location`, or else a new scratch directory)
    and registered as temp views. The original fact tables are unchanged. Returns the row count and primary measure
    total for each fact and combination of violated rules; the combination is empty for certified rows.
    """
    models = Models(spark, location, settings)
    warehouse = Warehouse(
        spark,
        output_dir
        or (location if models.warehouse else new_scratch_path(spark, "certified")),
    )
    flagged_dfs = {
        fact_name: with_rule_violations(models, fact_name) for fact_name in FACTS
    }

    def publish_table(name: str, df: DataFrame, date_column: str) -> DataFrame:
        table = warehouse.table(CERTIFIED, name, date_column)
        published_df = table.read(table.overwrite(df))
        published_df.createOrReplaceTempView(name)
        return published_df

    def split_and_publish(fact_name: str) -> DataFrame:
        is_valid = size("broken_rules") == 0
        date_column = MODELS[fact_name].dated_by
        with temporary_copy(flagged_dfs[fact_name]) as df:
            quarantined_df = publish_table(
                f"quarantined_{fact_name}", df.filter(~is_valid), date_column
            )
            certified_df = publish_table(
                f"certified_{fact_name}",
                df.filter(is_valid).drop("broken_rules"),
                date_column,
            )
        return (
            union_by_name([certified_df, quarantined_df])
            .groupBy(
                lit(fact_name).alias("model"),
                concat_ws(",", "broken_rules").alias("broken_rules"),
            )
            .agg(
                count("*").alias("row_count"),
                total(FACTS[fact_name][0]).cast("double").alias("quantity"),
            )
        )

    return union_by_name(run_concurrently(spark, split_and_publish, FACTS))
