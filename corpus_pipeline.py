"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate, redact secrets and mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame with the same columns as ``docs``. See each
operator's docstring for how it handles null text, duplicate rows and other edge cases. All stages accept empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from chainmart.llm.corpus import read_table
from chainmart.llm.decontamination import drop_contaminated
from chainmart.llm.mixing import mix_sources
from chainmart.llm.near_duplicates import drop_near_duplicates
from chainmart.llm.quality_classifier import drop_low_quality
from chainmart.llm.queries import SOURCE_WEIGHTS, build_blocklist_from_labels
from chainmart.llm.secret_scan import redact_secrets
from chainmart.session import materialize_result, release_freed_memory

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_memory_release(job: Stage) -> Stage:
    """Wrap `job` to first release memory freed by earlier stages, which would otherwise accumulate over a session."""

    @wraps(job)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        release_freed_memory(spark)
        return job(spark, docs, sf_dir)

    return wrapper


@_with_memory_release
def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk, blank and toxic documents using a classifier trained on the input's weak labels."""
    return drop_low_quality(docs, blocklist=build_blocklist_from_labels(docs, sf_dir))


@_with_memory_release
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


@_with_memory_release
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_memory_release
def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


@_with_memory_release
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two copies of each."""
    return mix_sources(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in `sf_dir`.

    Each stage's output is materialized to shared storage. It is deleted once the next stage's output is written, along
    with that stage's intermediate tables, so at most two stage outputs are stored at a time.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))
