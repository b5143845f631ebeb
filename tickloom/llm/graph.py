"""Find connected components, labelling each node with the smallest node id in its component."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from tickloom.llm.arrays import mix64
from tickloom.llm.lineage import materialize_with_metrics, settle_sized
from tickloom.operators.skew import broadcast_or_salted_join

EDGES_PER_TASK = 500_000


def find_connected_components(edges: DataFrame, n_edges: int) -> tuple[DataFrame, int]:
    """Return a ``node, component`` DataFrame for the edge endpoints ``a`` and ``b``, and its size in bytes.

    Each iteration hash-partitions the edges, finds the components within each partition, and merges every
    node into the lowest-ranked node it is connected to in any partition. Nodes are ranked by id in the first
    iteration and by a reseeded hash afterwards, so even a path graph shrinks by a constant factor each time.
    """
    labels, size = settle_sized(_elect_leaders(edges, n_edges, seed=0))
    leaders, leaders_size, seed = labels, size, 0
    while n_edges > EDGES_PER_TASK:
        seed += 1
        contracted = _relabel(
            _relabel(edges, "a", leaders, leaders_size), "b", leaders, leaders_size
        )
        contracted = contracted.filter("a != b").select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(
            contracted.distinct(), edges=count("*")
        )
        n_edges = metrics["edges"]
        leaders, leaders_size = settle_sized(_elect_leaders(edges, n_edges, seed))
        labels, size = settle_sized(
            _relabel(labels, "component", leaders, leaders_size)
        )
    if seed:
        min_node_labels = (
            labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        labels, size = settle_sized(
            _relabel(labels, "component", min_node_labels, size)
        )
    return labels, size


def _elect_leaders(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    def find_local_leaders(partition: pa.Table) -> pa.Table:
        endpoints = np.concatenate(
            [partition["a"].to_numpy(), partition["b"].to_numpy()]
        )
        ranks = mix64(endpoints ^ seed).view(np.int64) if seed else endpoints
        ranks, first_index, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        roots = find_local_roots(len(ranks), *local_ids.reshape(2, -1))
        return pa.table(
            {
                "node": endpoints[first_index],
                "leader": endpoints[first_index[roots]],
                "rank": ranks[roots],
            }
        )

    n_partitions = max(1, math.ceil(n_edges / EDGES_PER_TASK))
    bucketed = edges.select(
        "a", "b", pmod(xxhash64("a", "b"), lit(n_partitions)).alias("share")
    )
    candidates = bucketed.groupBy("share").applyInArrow(
        find_local_leaders, "node bigint, leader bigint, rank bigint"
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("component"))


def find_local_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, using in-memory hooking and pointer jumping."""
    parent = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[a] != parent[b]
        a = parent[a[roots_differ]]
        b = parent[b[roots_differ]]
    return parent


def _relabel(rows: DataFrame, column: str, labels: DataFrame, size: int) -> DataFrame:
    lookup = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = broadcast_or_salted_join(rows, lookup, [column], "left", size)
    return joined.withColumn(column, coalesce("_label", column)).select(*rows.columns)
