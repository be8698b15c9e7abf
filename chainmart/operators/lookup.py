"""Join a large, possibly skewed table to a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, concat_ws, expr, octet_length

# Per-row hash table overhead, in addition to the string data itself.
_ROW_OVERHEAD_BYTES = 48


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df` to `lookup_df` on `keys` without sending all rows of a hot key to one task.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise adaptive query execution (AQE) splits the skewed
    partitions of `df`, but only when each side reads directly from its own shuffle. A table just grouped by the join
    key would reuse that shuffle and silently disable skew handling. A null-safe comparison hashes differently from the
    grouping, which forces a dedicated shuffle on both sides and keeps later stages from relying on its partitioning.

    Null keys do not match unless `match_nulls` is set. The result has the columns of `df`, followed by the non-key
    columns of `lookup_df`.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()]
    if not match_nulls:
        conditions += [
            f"`{column}` IS NOT NULL" for column in (*keys, *key_aliases.values())
        ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def prepare_lookup_table(lookup_df: DataFrame) -> DataFrame:
    """Prepare a table of string columns as the right side of a plain left join from a large, skewed table.

    The table is broadcast if it fits within the session's broadcast threshold. Spark estimates a filtered table at the
    size of its source files and would shuffle an entire fact table to join a dozen rows from a large file, so the actual
    size is measured when the estimate exceeds the threshold. A table that really is too large is rebalanced, which lets
    AQE split skewed partitions as in `lookup_join`.

    Unlike `lookup_join`, this join is pruned from the plan when the table is grouped by its key and is otherwise unused.
    """
    threshold = lookup_df.sparkSession._jconf.autoBroadcastJoinThreshold()
    if (
        lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    ):
        return lookup_df
    row_bytes = octet_length(concat_ws("", *lookup_df.columns)) + _ROW_OVERHEAD_BYTES
    if (
        threshold >= 0
        and (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold
    ):
        return broadcast(lookup_df)
    return lookup_df.hint("rebalance")
