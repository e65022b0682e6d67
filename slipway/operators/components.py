"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with a representative of its `component`.

    `edges` has the non-null columns `a` and `b`. The label is deterministic, but not necessarily
    the smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Every node merges into the neighbour with the smallest hash, and the hash is
    reseeded at each level. The graph shrinks by a constant factor per level, so even a chain takes
    only O(log n) levels, and the edges of a high-degree node are never collected in one task.
    """
    levels = []
    edges, edge_count = materialize_with_metric(_deduplicate_edges(edges))
    while edge_count:
        merges = materialize(
            _find_merge_targets(edges, seed=len(levels), edge_count=edge_count)
        )
        levels.append((merges, 2 * edge_count))
        contracted = _relabel(
            _relabel(edges, "a", merges, edge_count), "b", merges, edge_count
        )
        previous_edges = edges
        edges, edge_count = materialize_with_metric(_deduplicate_edges(contracted))
        release(previous_edges)

    labels = edges.toDF("node", "component")
    for merges, node_count in reversed(levels):
        labels = _relabel(merges, "component", labels, node_count)
    labels = materialize(labels)
    release(edges, *(merges for merges, _ in levels))
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int, edge_count: int) -> DataFrame:
    """Follow each node's minimum-hash neighbour for two hops. A node counts as its own neighbour."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
            )
            for endpoint in ("a", "b")
        )
    )
    min_neighbours = (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )
    return _relabel(min_neighbours, "component", min_neighbours, 2 * edge_count)


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, row_count: int
) -> DataFrame:
    """Replace the nodes in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = salted_join(
        df, labels.toDF(column, "_label"), [column], row_count=row_count
    )
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
