"""Stage and apply the taxonomy rules that map raw source values to standard values."""

from datetime import date
from functools import lru_cache
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim

from chainmart.functions.parsing import read_date
from chainmart.operators.lookup import prepare_lookup_table

# Values of mapping_type in the taxonomy.
SKU = "sku_normalization"
WAREHOUSE = "warehouse_normalization"
UNIT = "uom"
CHANNEL = "channel"
REGION = "region"
COUNTRY = "country"
STATUS = "status"


def stage_taxonomy(raw: DataFrame, rules_before: date | None = None) -> DataFrame:
    """Return the active rules with their values trimmed. Duplicates are retained.

    If `rules_before` is set, rules with a parseable start date on or after it are excluded.
    """
    active_rules = raw.filter(col("active_flag") == "Y")
    if rules_before:
        active_rules = active_rules.filter(
            coalesce(read_date("effective_start_date") < rules_before, lit(True))
        )
    return active_rules.withColumns(
        {column: trim(column) for column in ("raw_value", "standard_value")}
    )


def get_mapping_rules(taxonomy: DataFrame, mapping_type: str) -> DataFrame:
    return taxonomy.filter(col("mapping_type") == mapping_type).select(
        "raw_value", "standard_value"
    )


def apply_taxonomy(
    df: DataFrame,
    taxonomy: DataFrame,
    several_rules: Literal["greatest", "distinct", "all"] = "greatest",
    **mapping_types: str,
) -> DataFrame:
    """Map raw values to standard values, e.g. ``apply_taxonomy(orders, taxonomy, product_sku=SKU)``.

    Matching is exact and mappings are not transitive. A value is unchanged if no rule matches or the rule's standard
    value is null. SKU rules grow with the product catalog, so rules are broadcast only when small enough.

    Args:
        several_rules: How to handle a row that matches multiple rules. ``"greatest"`` keeps one row with the maximum
            mapped value, ``"distinct"`` returns one row per distinct mapped value and ``"all"`` one row per rule.
            Any deduplication is applied to the rules before the join to avoid unnecessary fan-out.
    """
    select_exprs = [
        (
            f"coalesce(_mapped_{column}, {column}) AS {column}"
            if column in mapping_types
            else f"`{column}`"
        )
        for column in df.columns
    ]
    for column, mapping_type in mapping_types.items():
        df = df.join(
            _get_mapping_table(taxonomy, mapping_type, several_rules, column),
            column,
            "left",
        )
    return df.selectExpr(*select_exprs)


@lru_cache(maxsize=32)
def _get_mapping_table(
    taxonomy: DataFrame, mapping_type: str, several_rules: str, column: str
) -> DataFrame:
    """Build the lookup table for `column`. Memoized so its size is checked once across models and micro-batches."""
    mapped_col = f"_mapped_{column}"
    rules = get_mapping_rules(taxonomy, mapping_type).selectExpr(
        f"raw_value AS {column}", f"coalesce(standard_value, raw_value) AS {mapped_col}"
    )
    if several_rules == "greatest":
        rules = rules.groupBy(column).agg(F.max(mapped_col).alias(mapped_col))
    elif several_rules == "distinct":
        rules = rules.distinct()
    return prepare_lookup_table(rules)
