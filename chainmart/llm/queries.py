"""Queries that run the text operators with production settings on the tables in a directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from chainmart.llm.blocklist import Blocklist
from chainmart.llm.corpus import read_table
from chainmart.llm.decontamination import find_contamination
from chainmart.llm.licenses import find_licenses
from chainmart.llm.line_frequency import strip_frequent_lines
from chainmart.llm.mixing import plan_mix
from chainmart.llm.near_duplicates import find_near_duplicates
from chainmart.llm.pseudonyms import pseudonymise
from chainmart.llm.quality_classifier import score_quality
from chainmart.llm.repeats import remove_repeats
from chainmart.llm.secret_scan import PATTERN_KINDS, find_secrets
from chainmart.sources.files import Folder

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.chainmart.pseudonyms.secret"
_DEMO_KEY = "a public key for trial runs"

log = logging.getLogger(__name__)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def line_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's base metrics, its amount of source-level boilerplate and whether it is kept."""
    return strip_frequent_lines(read_table(spark, sf_dir, "documents")).drop("text")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a classifier trained on the corpus's weak labels, and flag whether it is kept."""
    docs = read_table(spark, sf_dir, "documents")
    return score_quality(docs, blocklist=build_blocklist_from_labels(docs, sf_dir))


def build_blocklist_from_labels(docs: DataFrame, data_dir: str) -> Blocklist:
    """Build a blocklist from documents marked toxic in the ``labels`` table, or an empty one if the table is missing."""
    if not Folder(docs.sparkSession, data_dir).contains("labels.parquet"):
        log.warning("%s has no labels table, so toxic documents will pass.", data_dir)
        return Blocklist()
    return Blocklist.learn(docs, read_table(docs.sparkSession, data_dir, "labels"))


def license_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licences that each document quotes or references, with the coverage and span of every match."""
    findings = find_licenses(read_table(spark, sf_dir, "documents"))
    return findings.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated passages, returning each document's removal statistics, remaining ``text`` and its digest.

    The digest is computed on the raw bytes. In ``text``, truncated UTF-8 sequences are replaced with U+FFFD.
    """
    return remove_repeats(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(remaining) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(remaining, 256) AS kept_sha256",
        "size(spans) > 0 AS has_repeats",
        "make_valid_utf8(string(remaining)) AS text",
    )


def pseudonymised_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document using the key configured in `PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY)
    if key == _DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_SETTING
        )
    rewritten = pseudonymise(read_table(spark, sf_dir, "documents"), key.encode())
    return rewritten.selectExpr(
        "doc_id", "text", "bigint(size(spans)) AS n_replaced", "spans"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(
        read_table(spark, sf_dir, "documents"), whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the matching items and their positions."""
    findings = find_contamination(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )
    return findings.selectExpr(
        "doc_id", "contaminated", "NOT contaminated AS kept", "matches"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)
