"""Staging models for the product master and product hierarchy.

Each ``clean_*`` function keeps every row and preserves its original values in the ``raw`` struct column, which is used
as a tie-breaker during deduplication.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from chainmart.functions.parsing import QUANTITY_TYPE, read_date, read_number, read_time
from chainmart.functions.text import ascii_upper, replace_substring, remove_substring
from chainmart.models.taxonomy import SKU, UNIT, apply_taxonomy, get_mapping_rules
from chainmart.operators.dedupe import deduplicate_by_max
from chainmart.operators.lookup import prepare_lookup_table


def clean_products(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Standardize SKUs, clean and cast product columns, and add ``updated_ts`` parsed from ``updated_at``."""
    products = raw.withColumns(
        {
            "raw": struct(*raw.columns),
            "unit_cost": replace_substring("unit_cost", "unknown", "0"),
        }
    )
    products = apply_taxonomy(products, taxonomy, "distinct", product_sku=SKU)
    return apply_taxonomy(products, taxonomy, unit_of_measure=UNIT).withColumns(
        {
            "alt_sku": remove_substring("alt_sku", "-"),
            "brand_family": remove_substring("brand_family", " "),
            "franchise": remove_substring("franchise", " "),
            "category": replace_substring("category", "Play Sets", "Playsets"),
            "age_grade": replace_substring("age_grade", "Ages 4 and up", "4+"),
            "lifecycle_status": ascii_upper("lifecycle_status"),
            "launch_date": read_date("launch_date"),
            "unit_cost": F.round(read_number("unit_cost"), 2).try_cast(QUANTITY_TYPE),
            "updated_ts": read_time("updated_at"),
        }
    )


def stage_products(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Deduplicate products by standard SKU, keeping the record with the latest update date."""
    latest = deduplicate_by_max(
        clean_products(raw, taxonomy), ["product_sku"], ["date(updated_ts)", "raw"]
    )
    return latest.drop("raw", "updated_ts")


def clean_product_hierarchy(raw: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Clean and cast hierarchy records for all effective periods.

    ``mapped_sku`` has only the taxonomy mapping applied. ``product_sku`` also normalizes values like ``sku123`` that
    have no mapping rule.
    """
    rules = (
        get_mapping_rules(taxonomy, SKU)
        .withColumnRenamed("raw_value", "product_sku")
        .distinct()
    )
    sku = col("product_sku")
    normalized_sku = when(sku.startswith("SKU-"), sku).otherwise(
        replace_substring(sku, "sku", "SKU-")
    )
    return raw.join(prepare_lookup_table(rules), "product_sku", "left").select(
        coalesce("standard_value", normalized_sku).alias("product_sku"),
        read_date("effective_start_date").alias("effective_start_date"),
        read_date("effective_end_date").alias("effective_end_date"),
        "division",
        remove_substring("brand_family_std", " ").alias("brand_family"),
        remove_substring("franchise_std", " ").alias("franchise"),
        col("category_std").alias("category"),
        col("sub_category_std").alias("sub_category"),
        ascii_upper("status_std").alias("lifecycle_status"),
        coalesce("standard_value", sku).alias("mapped_sku"),
        struct(*raw.columns).alias("raw"),
    )


def stage_product_hierarchy(
    raw: DataFrame, taxonomy: DataFrame, compare_versions_as_dates: bool = False
) -> DataFrame:
    """Return the latest effective period for each SKU.

    Deduplication uses the SKU before format normalization, so a SKU without a taxonomy rule can appear twice. This
    model's uniqueness check then surfaces the missing rule.
    """
    start_col = (
        "effective_start_date"
        if compare_versions_as_dates
        else "raw.effective_start_date"
    )
    latest = deduplicate_by_max(
        clean_product_hierarchy(raw, taxonomy),
        ["mapped_sku"],
        [start_col, "raw", "product_sku"],
    )
    return latest.drop("mapped_sku", "raw")
