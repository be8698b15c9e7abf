"""Bloom filter pre-filtering for large tables, so that only the rows needing a join or window are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    shiftright,
    xxhash64,
)

# Below this source size in bytes, shuffling all rows is cheaper than scanning them more than once.
MIN_SIEVED_BYTES = 3 << 20

_WORDS = 1 << 19


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit hashes.

    The filter holds at most `_WORDS` (word index, bits) rows, so it can be broadcast regardless of input size. It has no
    false negatives. The false positive rate is about 6% at five million hashes and nearly 100% at fifty million, so
    matches still need an exact check.
    """

    def __init__(self, hashes_df: DataFrame):
        word_index, mask = _place(col(hashes_df.columns[0]))
        words_df = hashes_df.groupBy(word_index.alias("_word")).agg(
            coalesce(bit_or(mask), lit(0)).alias("_bits")
        )
        self._words = broadcast(words_df)

    def caught(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose `hash_col` may be in the filter, including false positives."""
        return self._join(df, hash_col, "left_semi")

    def missed(self, df: DataFrame, hash_col: Column) -> DataFrame:
        """Return the rows whose `hash_col` is definitely not in the filter."""
        return self._join(df, hash_col, "left_anti")

    def _join(self, df: DataFrame, hash_col: Column, how: str) -> DataFrame:
        word_index, mask = _place(hash_col)
        return df.join(
            self._words,
            (col("_word") == word_index) & (col("_bits").bitwiseAND(mask) == mask),
            how,
        )


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the source files of `df` are large enough to justify a filter."""
    return (
        df.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
        and estimate_largest_source_bytes(df) >= MIN_SIEVED_BYTES
    )


def estimate_largest_source_bytes(df: DataFrame) -> int:
    """Estimate the size in bytes of the largest source table in the plan of `df`, without running a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    nodes = (leaves.apply(i) for i in range(leaves.size()))
    return max(
        (
            node.relation().sizeInBytes()
            for node in nodes
            if node.nodeName() == "LogicalRelation"
        ),
        default=0,
    )


def fingerprint(columns: Sequence[Column | str]) -> Column:
    """Return a 64-bit hash of `columns`. Unlike Spark's built-in hashes, it is sensitive to the position of nulls."""
    return xxhash64(*[part for column in columns for part in (isnull(column), column)])


def _place(hash_col: Column) -> tuple[Column, Column]:
    """Return the word index for a hash and the mask of its three bits within that word."""
    one = lit(1).cast("long")
    bit_positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    mask1, mask2, mask3 = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return hash_col.bitwiseAND(_WORDS - 1), mask1.bitwiseOR(mask2).bitwiseOR(mask3)
