"""Graph traversal to arbitrary depth in O(log depth) iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from chainmart.functions.measures import zero_if_null
from chainmart.operators.lookup import lookup_join
from chainmart.session import materialize


def find_roots(forest_df: DataFrame, subtree_sum: str | None = None) -> DataFrame:
    """Return each ``node`` with its ``root`` and ``depth`` (edges to the root), given ``node`` and ``parent`` columns.

    Nodes must be unique and non-null. A node with a null parent is its own root. A parent that is not listed as a
    node is also a root, but has no output row. `subtree_sum` names a column to sum over each node and all its
    descendants. All columns except ``node`` are null for a node that is part of a cycle or leads into one.

    Uses pointer jumping: each iteration doubles the distance covered and keeps one row per node, so the transitive
    closure is never built.
    """
    sum_cols = [subtree_sum] if subtree_sum else []
    max_hops = 1
    state_df = materialize(
        forest_df.selectExpr(
            "node",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            *sum_cols,
        )
    )
    active_count = state_df.filter(col("depth") == max_hops).count()
    prev_active_count = None
    # Depths are contiguous, so if an iteration resolves no nodes, all remaining nodes are in or lead into a cycle.
    while active_count not in (0, prev_active_count):
        state_df = materialize(_jump_pointers(state_df, max_hops, subtree_sum))
        max_hops *= 2
        active_count, prev_active_count = (
            state_df.filter(col("depth") == max_hops).count(),
            active_count,
        )
    is_resolved = col("depth") < max_hops
    return state_df.withColumns(
        {
            column: when(is_resolved, col(column))
            for column in ("root", "depth", *sum_cols)
        }
    )


def _jump_pointers(
    state_df: DataFrame, max_hops: int, subtree_sum: str | None
) -> DataFrame:
    """Replace each node's ``root``, an ancestor at most `max_hops` edges away, with that ancestor's ``root``."""
    ancestors_df = state_df.filter("depth > 0").selectExpr(
        "node AS root", "root AS _further", "depth AS _extra"
    )
    updated_df = lookup_join(state_df, ancestors_df, ["root"]).withColumns(
        {
            "root": coalesce("_further", "root"),
            "depth": col("depth") + zero_if_null("_extra"),
        }
    )
    if subtree_sum:
        # Each sum covers descendants fewer than `max_hops` edges away. Extend it with the sums at exactly that distance.
        frontier_df = state_df.filter(col("depth") == max_hops)
        frontier_sums_df = frontier_df.groupBy(col("root").alias("node")).agg(
            F.sum(subtree_sum).alias("_below")
        )
        updated_sum = (col(subtree_sum) + zero_if_null("_below")).cast(
            state_df.schema[subtree_sum].dataType
        )
        updated_df = updated_df.join(frontier_sums_df, "node", "left").withColumn(
            subtree_sum, updated_sum
        )
    return updated_df.select(*state_df.columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given undirected edges ``a``, ``b``.

    The smallest node itself has no output row. Each iteration links every node to its minimum neighbor, if that neighbor
    is smaller, contracts each resulting tree into its root, and continues with the edges between trees. Every two
    iterations at least halve the number of remaining nodes.
    """
    edges_df = _canonicalize_edges(edges_df)
    labels_df = edges_df.selectExpr("a AS node", "b AS component").filter("false")
    while not edges_df.isEmpty():
        forest_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots_df = find_roots(forest_df).selectExpr("node", "root AS component")
        labels_df = _relabel(labels_df, "component", roots_df).unionByName(roots_df)
        edges_df = _canonicalize_edges(
            _relabel(_relabel(edges_df, "a", roots_df), "b", roots_df)
        )
    return labels_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a`` > ``b``, and deduplicate."""
    return materialize(
        edges_df.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, roots_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, roots_df.toDF(column, "_merged_into"), [column])
    return joined_df.withColumn(column, coalesce("_merged_into", column)).drop(
        "_merged_into"
    )
