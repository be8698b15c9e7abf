"""Distributed ranks and running totals that avoid sorting a whole table, or a whole key, in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from chainmart.operators.lookup import lookup_join
from chainmart.operators.stacking import union_by_name
from chainmart.session import materialize


def with_ranks(df: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add descending rank columns. `rank_cols` maps each output column to the column that it ranks.

    A rank is 1 plus the number of rows with a strictly greater value, so ties share a rank and leave a gap. Null values
    get a null rank. Rows are first counted by value, so a heavily skewed value reduces to one row. The distinct values
    are then range-partitioned, ranked in parallel, and offset by the row counts of the higher partitions.
    """
    df = materialize(df)
    value_cols = list(dict.fromkeys(rank_cols.values()))
    # Keep each value in a column of its original type; casting to a common type could round distinct values into a tie.
    values_df = union_by_name(
        df.selectExpr(f"'{rank_col}' AS _rank", column).dropna()
        for rank_col, column in rank_cols.items()
    )
    counts_df = values_df.groupBy("_rank", *value_cols).agg(count("*").alias("_rows"))
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitioning.
    partitioned_df = materialize(
        counts_df.repartitionByRange("_rank", *value_cols).withColumn(
            "_range", spark_partition_id()
        )
    )

    sizes_df = partitioned_df.groupBy("_rank", "_range").agg(
        F.sum("_rows").alias("_rows")
    )
    offset_window = Window.partitionBy("_rank").orderBy(desc("_range"))
    offsets_df = sizes_df.select(
        "_rank",
        "_range",
        (F.sum("_rows").over(offset_window) - col("_rows")).alias("_above"),
    )

    local_window = Window.partitionBy("_rank", "_range").orderBy(*map(desc, value_cols))
    local_ranks_df = partitioned_df.withColumn(
        "_ahead", F.sum("_rows").over(local_window) - col("_rows")
    )
    ranked_df = local_ranks_df.join(offsets_df, ["_rank", "_range"])

    for rank_col, column in rank_cols.items():
        lookup_df = ranked_df.filter(col("_rank") == rank_col).selectExpr(
            column, f"1 + _above + _ahead AS {rank_col}"
        )
        df = lookup_join(df, lookup_df, [column])
    return df


def with_preceding_sum(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    amount_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the running total of `amount_col` per `key`, excluding the current row.

    `order_by` must be unique within a key. Rows are range-partitioned and summed in parallel, and only one subtotal per
    key and partition is combined across partitions.
    """
    # Range boundaries are sampled, so materialize to give both downstream steps the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(key, *order_by).withColumn("_range", spark_partition_id())
    )
    subtotals_df = partitioned_df.groupBy(key, "_range").agg(
        F.sum(amount_col).alias("_sum")
    )
    partition_offset = F.sum("_sum").over(
        Window.partitionBy(key).orderBy("_range")
    ) - col("_sum")
    offsets_df = subtotals_df.select(key, "_range", partition_offset.alias("_offset"))
    local_sum = F.sum(amount_col).over(
        Window.partitionBy(key, "_range").orderBy(*order_by)
    ) - col(amount_col)
    joined_df = lookup_join(
        partitioned_df, offsets_df, [key, "_range"], match_nulls=True
    )
    return joined_df.select(*df.columns, (col("_offset") + local_sum).alias(output_col))
