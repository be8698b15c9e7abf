"""Shared utilities for the text operators: table loading, row keys, word hashing and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize

# Matches the same words as ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_VALUES = 2_000_000

_SAMPLE_TASKS = 8
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def row_key(*extra_cols: str) -> Column:
    """Build a key for joining results back to their source rows, even when ``doc_id`` is null or not unique."""
    # Spark's hash functions skip nulls, so without the null flags (x, null) and (null, x) would collide.
    hash_inputs = (
        column for name in ("text", *extra_cols) for column in (col(name), isnull(name))
    )
    return struct("doc_id", xxhash64(*hash_inputs).alias("content"))


def apply_text_udf(func: Callable[[bytes], Any], return_type: str) -> Column:
    """Apply `func` to each row's ``text`` as UTF-8 bytes. `return_type` is the SQL type of the result."""
    return apply_batch_udf(lambda texts: map(func, texts), return_type)


def apply_batch_udf(
    func: Callable[[Iterator[bytes]], Iterable], return_type: str
) -> Column:
    """Like `apply_text_udf`, but `func` takes a batch of texts and returns one result per text, in order."""
    sql_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(sql_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(func(text.as_py() for text in texts)), arrow_type)

    return arrow_udf(process_batch, sql_type)(text_bytes())


def batch_by_bytes(texts: Iterable[bytes], batch_bytes: int) -> Iterator[list[bytes]]:
    """Group consecutive texts into batches of about `batch_bytes`, so that array operations fit in the CPU cache."""
    batch, size = [], 0
    for text in texts:
        batch.append(text)
        size += len(text)
        if size >= batch_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def fold_case(text: bytes) -> bytes:
    """Apply Unicode case folding to UTF-8 text. The length may change, e.g. ``ß`` becomes ``ss``."""
    if text.isascii():
        return text.lower()
    return (
        text.decode(errors="surrogateescape")
        .casefold()
        .encode(errors="surrogateescape")
    )


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine every `n` consecutive hashes into a 64-bit n-gram hash."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, n):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes ^= ngram_hashes >> np.uint64(32)
        ngram_hashes += hashes[offset : offset + count]
    return ngram_hashes


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every pair ``(i, j)`` with ``j < counts[i]``, in order, as two arrays."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric DataFrame if it has at most `MAX_BROADCAST_VALUES` values.

    This avoids shuffling the text on the other side of the join. Larger DataFrames fall back to a shuffle join.
    """
    return broadcast(df) if df.count() * len(df.columns) <= MAX_BROADCAST_VALUES else df


def deduplicate_with_counts(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Deduplicate `df` and add each row's occurrence count as ``copies``.

    `keys_df` holds a few small key columns for every row of `df`. Only rows with duplicate keys are grouped, which
    avoids shuffling the text of all other rows.
    """
    default_counts_df = df.withColumn("copies", lit(1).cast("long"))
    duplicate_keys_df = materialize(
        keys_df.groupBy(*keys_df.columns).count().where("count > 1").drop("count")
    )
    if duplicate_keys_df.isEmpty():
        return default_counts_df
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    counts_df = (
        lookup_join(df, duplicate_keys_df, keys_df.columns, "semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
    )
    return lookup_join(
        default_counts_df, duplicate_keys_df, keys_df.columns, "anti"
    ).union(materialize(counts_df))


def take_bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic, hash-based sample of at most `limit` rows, independent of partitioning and row order."""
    row_count = df.count()
    if row_count <= limit:
        return df
    # Prefilter to a small multiple of the limit so that the sort input doesn't grow with the table.
    hash_bucket = pmod(xxhash64(*df.columns), lit(row_count))
    sample_df = (
        df.where(hash_bucket < 3 * limit).orderBy(hash_bucket, *df.columns).limit(limit)
    )
    return sample_df.repartition(_SAMPLE_TASKS)
