"""Connected components of a document graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainmart.operators.graphs import connected_components
from chainmart.session import materialize

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to its ``component``, the smallest node id connected to it.

    The smallest node of each component has no output row. Each task first contracts a bounded partition of the edges
    into star graphs. Components that span partitions are then merged by distributed pointer jumping.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    n_partitions = max(1, math.ceil(edges_df.count() / links_per_task))
    contracted_df = edges_df.repartition(n_partitions).mapInArrow(
        _contract_edges, "a long, b long"
    )
    return materialize(
        contracted_df.toDF("node", "component")
        if n_partitions == 1
        else connected_components(contracted_df)
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    a, b = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    is_non_root = nodes[root] != nodes
    yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[root][is_non_root]})
