"""Deduplicate DataFrames to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from chainmart.functions.parsing import read_date
from chainmart.operators.sieve import BloomFilter, should_use_bloom_filter


def deduplicate_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the SQL expressions in `order_by`. Null keys group like any other value.

    Spark applies the limit both before and after the shuffle, so each input partition emits at most one row per key,
    regardless of the number of duplicates.
    """
    if len(keys) > 1:
        # Spark sorts fastest when the 8-byte prefixes of the first sort key differ, which is rarely true of IDs.
        # A single key is left unhashed so that a downstream join on it can reuse this shuffle.
        keys = [f"xxhash64({', '.join(keys)})", *keys]
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _position")
        .filter("_position = 1")
        .drop("_position")
    )


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], max_by: Sequence[str]
) -> DataFrame:
    """Return the row per key that maximizes the SQL expressions in `max_by`, compared left to right with null lowest.

    The result is deterministic as long as rows that tie on `max_by` are interchangeable.
    """
    return deduplicate_by_order(
        df, keys, [f"{expr} DESC NULLS LAST" for expr in max_by]
    )


def deduplicate_repeated_keys(
    df: DataFrame, keys: Sequence[str], dedupe_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate a DataFrame whose keys are mostly unique, using `dedupe_fn` to select one row per key.

    For large inputs, only key hashes and candidate duplicates are shuffled. All other rows keep their partition and
    order. `df` is evaluated three times and must be deterministic.
    """
    if not should_use_bloom_filter(df):
        return dedupe_fn(df)
    key_hash = xxhash64(*keys)
    duplicate_filter = BloomFilter(
        df.groupBy(key_hash.alias("key")).count().filter("count > 1").select("key")
    )
    return duplicate_filter.missed(df, key_hash).unionByName(
        dedupe_fn(duplicate_filter.caught(df, key_hash))
    )


def keep_latest_version(
    raw_df: DataFrame, keys: Sequence[str], date_col: str, *, as_date: bool = False
) -> DataFrame:
    """Return the latest raw row per key by `date_col`, compared as a string or, if `as_date` is set, as a date.

    Ties are broken by the remaining columns in descending order, so input order and duplicates do not affect the result.
    """
    tie_breakers = [column for column in raw_df.columns if column not in keys]

    def select_latest(df: DataFrame) -> DataFrame:
        if not as_date:
            return deduplicate_by_max(df, keys, [date_col, *tie_breakers])
        return deduplicate_by_max(
            df.withColumn("_day", read_date(date_col)), keys, ["_day", *tie_breakers]
        ).drop("_day")

    return deduplicate_repeated_keys(raw_df, keys, select_latest)
