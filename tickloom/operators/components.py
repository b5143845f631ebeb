"""Connected components by randomised contraction.

In each iteration, every node selects as its leader the node with the lowest hash among itself and its
neighbours, and the graph is contracted to those leaders. This removes a constant fraction of the nodes,
so even a long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tickloom.operators.skew import ROW_OVERHEAD_BYTES, broadcast_or_salted_join
from tickloom.session import checkpoint_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``node, component`` row per node, given an edge list of two bigint columns.

    Nodes that have only self-loops are omitted. Each component is labelled with the ID of one of its nodes.
    """
    edges, num_edges = checkpoint_and_count(_normalize_edges(edges.toDF("a", "b")))
    levels: list[tuple[DataFrame, int]] = []
    while num_edges:
        leaders, num_nodes = checkpoint_and_count(
            _select_leaders(edges, seed=len(levels))
        )
        size_bytes = num_nodes * ROW_OVERHEAD_BYTES
        levels.append((leaders, size_bytes))
        contracted = _relabel(
            _relabel(edges, "a", leaders, size_bytes), "b", leaders, size_bytes
        )
        edges, num_edges = checkpoint_and_count(_normalize_edges(contracted))

    if not levels:
        return edges.toDF("node", "component")
    labels, size_bytes = levels.pop()
    for leaders, leaders_size_bytes in reversed(levels):
        labels = _relabel(leaders, "leader", labels, size_bytes)
        size_bytes = leaders_size_bytes
    return labels.select("node", col("leader").alias("component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        struct(xxhash64(column, lit(seed)).alias("hash"), col(column).alias("id"))
        for column in "ab"
    ]
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer.id", "offer.hash").alias("leader")
    )


def _relabel(
    df: DataFrame, column: str, leaders: DataFrame, size_bytes: int
) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = broadcast_or_salted_join(df, lookup, [column], "left", size_bytes)
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
