"""Operators for dates and date ranges.

Windows partitioned by key are safe from skew here because rows are first reduced to a few per key and day. Partition
size is therefore bounded by the number of days, not by data volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    date_add,
    explode,
    explode_outer,
    expr,
    last,
    least,
    lit,
    sequence,
    struct,
    when,
)

from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name
from chainmart.session import materialize

_DAYS_PER_CHUNK = 1000

# No aligned block of more than 2 ** 21 days fits between the years 1 and 9999.
_LONGEST_BLOCK_LEVEL = 21


def explode_date_range(
    df: DataFrame, start_col: str, end_col: str, day: str
) -> DataFrame:
    """Explode each row into one row per `day` from `start_col` to `end_col`, inclusive.

    A row with a null bound is kept once, with a null day. Long ranges are split into chunks first, so a mistyped year
    never puts millions of dates into one array.
    """
    chunk_starts = explode_outer(
        sequence(start_col, end_col, expr(f"INTERVAL {_DAYS_PER_CHUNK} DAYS"))
    )
    chunk_end = least(date_add("_chunk", _DAYS_PER_CHUNK - 1), end_col)
    days = explode_outer(sequence("_chunk", chunk_end))
    return df.withColumn("_chunk", chunk_starts).withColumn(day, days).drop("_chunk")


def as_of_join(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str], day: str
) -> DataFrame:
    """Join each row to the latest change for its key on or before its `day`, with nulls if there is none.

    `changes_df` must have at most one row per key and day, and `df` should also be aggregated to daily grain. The two
    are unioned and sorted once, so no row is ever paired with more than one change.
    """
    value_cols = [column for column in changes_df.columns if column not in (*keys, day)]
    packed_df = changes_df.dropna(subset=[*keys, day]).select(
        *keys, day, struct(*value_cols).alias("_change")
    )
    is_left_row = col("_change").isNull()
    window = (
        Window.partitionBy(*keys)
        .orderBy(day, is_left_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = union_by_name([df, packed_df]).withColumn(
        "_in_force", last("_change", ignorenulls=True).over(window)
    )
    return filled_df.filter(is_left_row).select(*df.columns, "_in_force.*")


def periods_to_changes(
    periods_df: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    value_col: str,
    day: str,
) -> DataFrame:
    """Convert periods into change records for `as_of_join`, each giving the `value_col` of `key` effective from `day`.

    Both bounds are inclusive, a null end is open-ended, and periods with a null start are ignored. Where periods overlap,
    the latest start takes precedence, then the greatest value. In gaps between periods the value is null.

    A period takes effect on its start date. When it ends, an earlier one may apply again. To find it, periods are
    decomposed into dyadic intervals (aligned blocks of 1, 2, 4, ... days), and the day is joined to the block containing
    it at each level. This yields a few dozen rows per period regardless of overlap, and distributes a key's blocks
    across all tasks.
    """
    end_sentinel = date_add(lit("9999-12-31"), 1)
    intervals_df = materialize(
        periods_df.dropna(subset=[key, start_col])
        .groupBy(key, struct(start_col, value_col).alias("_claim"))
        .agg(F.max(coalesce(date_add(end_col, 1), end_sentinel)).alias("_after"))
        .withColumn("_start", col("_claim")[start_col])
        .filter("_start < _after")
    )
    start_changes_df = intervals_df.groupBy(key, col("_start").alias(day)).agg(
        F.max("_claim").alias("_claim")
    )
    exclusive_ends_df = intervals_df.filter(col("_after") < end_sentinel).select(
        key, col("_after").alias(day)
    )
    ends_df = exclusive_ends_df.subtract(start_changes_df.drop("_claim"))

    level = explode(sequence(lit(0), lit(_LONGEST_BLOCK_LEVEL))).alias("_level")
    start_block = expr("-shiftright(-unix_date(_start), _level)")
    end_block = expr("shiftright(unix_date(_after), _level)")
    # Only boundary blocks can be unpaired; interior blocks pair up into blocks at the next level.
    unpaired_blocks = array(
        when(start_block % 2 != 0, start_block), when(end_block % 2 != 0, end_block - 1)
    )
    blocks_df = (
        lookup_join(intervals_df, ends_df.select(key).distinct(), [key], "inner")
        .select("*", level)
        .filter(start_block < end_block)
        .withColumn("_block", explode(array_compact(unpaired_blocks)))
        .groupBy(key, "_level", "_block")
        .agg(F.max("_claim").alias("_claim"))
    )
    probe_df = ends_df.select("*", level).withColumn(
        "_block", expr(f"shiftright(unix_date({day}), _level)")
    )
    end_changes_df = (
        lookup_join(probe_df, blocks_df, [key, "_level", "_block"])
        .groupBy(key, day)
        .agg(F.max("_claim").alias("_claim"))
    )
    return start_changes_df.unionByName(end_changes_df).select(
        key, day, col("_claim")[value_col].alias(value_col)
    )
