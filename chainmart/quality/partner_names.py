"""Detect duplicate partners by fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from chainmart.functions.text import folded
from chainmart.models.catalog import Models
from chainmart.operators.lookup import lookup_join
from chainmart.operators.similarity import find_single_edit_pairs
from chainmart.session import materialize

# Characters ignored when comparing names. ASCII case is ignored as well.
PUNCTUATION = " -.,"

# Approximate number of same-name records per block. One task pairs a block with all its matching records.
BLOCK_RECORDS = 200


def find_similar_partners(partners: DataFrame) -> DataFrame:
    """Return pairs of same-type partner records whose normalized names are within an edit distance of 1.

    Matching runs on distinct names, however many records share them. Records are joined back last, so only records
    with matching names are ever paired.
    """
    records = materialize(
        partners.select("partner_type", "partner_id", "partner_name")
        .dropna()
        .distinct()
        .select(
            "partner_type",
            folded("partner_name", ignoring=PUNCTUATION).alias("plain"),
            struct(
                col("partner_id").alias("id"), col("partner_name").alias("name")
            ).alias("record"),
        )
        .filter("plain != ''")
    )
    name_counts = records.groupBy("partner_type", "plain").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "partner_type", "plain AS text_a", "plain AS text_b", "0 AS distance"
    )
    matches = (
        find_single_edit_pairs(name_counts, "partner_type", "plain")
        .withColumn("distance", lit(1))
        .unionByName(exact_matches)
    )

    # A name shared by many records yields far more pairs than records and skews the join, so salt its records into
    # blocks to spread the pairing across tasks.
    skewed_names = name_counts.filter(col("count") > BLOCK_RECORDS).selectExpr(
        "partner_type", "plain AS text_b", f"ceil(count / {BLOCK_RECORDS}) AS blocks"
    )
    num_blocks = coalesce("blocks", lit(1))
    matches = lookup_join(matches, skewed_names, ["partner_type", "text_b"])
    side_a = lookup_join(
        records.toDF("partner_type", "text_a", "a"),
        matches,
        ["partner_type", "text_a"],
        "inner",
    )
    side_b = lookup_join(
        records.toDF("partner_type", "text_b", "b"),
        skewed_names,
        ["partner_type", "text_b"],
    )
    pairs = lookup_join(
        side_a.withColumn("block", explode(sequence(lit(0), num_blocks - 1))).drop(
            "blocks"
        ),
        side_b.withColumn("block", pmod(xxhash64("b"), num_blocks)).hint("merge"),
        ["partner_type", "text_b", "block"],
        "inner",
    )
    return pairs.filter("distance = 1 OR a < b").selectExpr(
        "partner_type",
        "least(a, b).id AS id_a",
        "least(a, b).name AS name_a",
        "greatest(a, b).id AS id_b",
        "greatest(a, b).name AS name_b",
        "distance",
    )


def audit_similar_partner_names(spark: SparkSession, location: str) -> DataFrame:
    """Return potential duplicate customers, suppliers, warehouses and carriers; see `find_similar_partners`."""
    return find_similar_partners(Models(spark, location)["partners_raw"])
