"""Window functions for skewed keys that may have too many rows for one task.

A standard window sends all rows of a key to one task. Here each key is first split into blocks that are processed in
parallel, and only their boundary rows are combined afterwards. The `block` expression must be non-null and
non-decreasing in the ascending sort order; a typical choice is the ordering timestamp truncated to the hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add each row's 1-based ``position`` within its key, and the `columns` of its ``previous`` and ``next`` rows.

    ``previous`` and ``next`` are structs, null where there is no such row. `order` must be unique within a key. Spark
    prunes the computation of any of the three columns that is unused.
    """
    row_struct = struct(*columns)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    local_df = df.withColumn("_block", block).withColumns(
        {
            "_place": row_number().over(block_window),
            "_is_last": lead(lit(False), default=True).over(block_window),
            "previous": lag(row_struct).over(block_window),
            "next": lead(row_struct).over(block_window),
        }
    )

    # The first and last rows of all blocks share one window partition per key. Interior rows stay partitioned by block.
    is_interior = (col("_place") > 1) & ~col("_is_last")
    boundary_window = Window.partitionBy(*keys, "_apart").orderBy(*order)
    block_size = when(col("_is_last"), col("_place"))
    combined_df = local_df.withColumn(
        "_apart", when(is_interior, col("_block"))
    ).withColumns(
        {
            "previous": coalesce("previous", lag(row_struct).over(boundary_window)),
            "next": coalesce("next", lead(row_struct).over(boundary_window)),
            "_earlier": F.sum(block_size).over(
                boundary_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )

    block_offset = coalesce(first("_earlier").over(block_window), lit(0))
    return combined_df.select(
        *df.columns,
        (block_offset + col("_place")).alias("position"),
        "previous",
        "next"
    )
