"""Connected components by repeated local contraction (after Łącki, Mirrokni and Włodarczyk, 2018).

Each component is represented by its node with the lowest hash. Hashes are used instead of ids
because increasing ids along a chain would make nearly every node a representative, growing the graph
instead of contracting it. Distinct 64-bit integers have distinct ``xxhash64`` values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadsignal.functions.sql import aliased_columns
from roadsignal.runtime import MaterializedTable, materialize_with_metrics


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to its component representative using only the edges in one partition."""
    if not (batches := list(batches)):
        return
    a, b, hash_a, hash_b = (
        column.to_numpy() for column in pa.Table.from_batches(batches)
    )
    _, first_idx, endpoints = np.unique(
        np.concatenate([hash_a, hash_b]), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([a, b])[first_idx]
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Partition edges by node. Adaptive query execution splits the skewed partitions of high-degree nodes."""
    bidirectional_edges = edges.selectExpr("stack(2, a, b, b, a) as (a, b)")
    is_adaptive = (
        edges.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    )
    return (
        bidirectional_edges.hint("rebalance", "a")
        if is_adaptive
        else bidirectional_edges.repartition("a")
    )


def connected_components(edges: DataFrame) -> MaterializedTable:
    """Map each ``node`` to its ``component`` representative, given edges (``a``, ``b``) between long ids.

    Components are first computed per partition. When partitions assign a node different representatives,
    those representatives are linked into a much smaller graph, which is solved recursively.
    """
    hashed_edges = _partition_by_node(edges).select(
        "*", *aliased_columns(hash_a="xxhash64(a)", hash_b="xxhash64(b)")
    )
    local_labels = materialize_with_metrics(
        hashed_edges.mapInArrow(_local_components, "node long, component long")
    )
    if local_labels.rows.rdd.getNumPartitions() <= 1:
        return local_labels

    node_labels = materialize_with_metrics(
        local_labels.rows.groupBy("node").agg(
            *aliased_columns(component="min_by(component, xxhash64(component))")
        )
    )
    label_pairs = local_labels.rows.toDF("node", "a").join(
        node_labels.join_side().toDF("node", "b"), "node"
    )
    contracted_edges = materialize_with_metrics(
        label_pairs.where("a != b").select("a", "b").distinct()
    )
    if not contracted_edges.n_rows:
        return node_labels
    merged_labels = (
        connected_components(contracted_edges.rows)
        .join_side()
        .toDF("component", "merged")
    )
    relabelled = node_labels.rows.join(merged_labels, "component", "left")
    return materialize_with_metrics(
        relabelled.selectExpr("node", "coalesce(merged, component) as component")
    )
