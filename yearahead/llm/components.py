"""Distributed connected components, using union-find on partitions of bounded size."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, min_by

from yearahead.llm.arrays import splitmix64
from yearahead.operators.joins import skew_aware_left_join
from yearahead.session import materialize

EDGES_PER_TASK = 1_000_000


def union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def _find_roots(edges: DataFrame, edges_per_task: int, level: int = 0) -> DataFrame:
    """Return ``(id, root)`` for each node, where the root is an arbitrary node of its component.

    Each task contracts the edges in its partition. Local roots that share a node are then
    connected, and the smaller graph is solved recursively. Each level picks roots with a different
    hash, so even a long chain shrinks by a constant factor.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = [np.column_stack([batch["left"], batch["right"]]) for batch in batches]
        endpoints = np.concatenate([np.empty((0, 2), np.int64), *pairs]).ravel()
        hashes = splitmix64(
            splitmix64(endpoints.view(np.uint64)) + np.uint64(level)
        ).view(np.int64)
        priority, first_idx, node_idx = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        root = union_find(len(first_idx), node_idx[::2], node_idx[1::2])
        ids = endpoints[first_idx]
        yield pa.record_batch(
            {"id": ids, "root": ids[root], "priority": priority[root]}
        )

    edges = materialize(edges)
    n_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    local_roots = edges.repartition(n_tasks).mapInArrow(
        contract_partition, "id long, root long, priority long"
    )
    if n_tasks == 1:
        return materialize(local_roots.drop("priority"))

    parent = min_by("root", "priority").over(Window.partitionBy("id"))
    local_roots = materialize(local_roots.withColumn("parent", parent))
    root_edges = (
        local_roots.filter("root != parent")
        .selectExpr("root AS left", "parent AS right")
        .distinct()
    )
    parent_roots = _find_roots(root_edges, edges_per_task, level + 1).withColumnRenamed(
        "id", "parent"
    )
    nodes = local_roots.select("id", "parent").distinct()
    parents = nodes.groupBy("parent").count().join(parent_roots, "parent", "left")
    joined = skew_aware_left_join(nodes, parents, "parent", weight="count", spread="id")
    return materialize(joined.select("id", coalesce("root", "parent").alias("root")))


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``id`` and ``component`` (smallest reachable id) per node of ``left, right`` edges."""
    roots = _find_roots(edges.select("left", "right"), edges_per_task)
    components = roots.groupBy("root").agg(
        F.min("id").alias("component"), count("*").alias("n")
    )
    return skew_aware_left_join(
        roots, components, "root", weight="n", spread="id"
    ).select("id", "component")
