"""Connected components by alternating large-star and small-star.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected components in MapReduce
and beyond", 2014. This implementation never collects adjacency lists. Each node's minimum neighbour
is aggregated, materialized and joined to the edges, so Spark's skew join handling can split
high-degree nodes across tasks.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from slipway.llm.support.sizing import compact, broadcast_if_small
from slipway.sinks.scratch import materialize_with_metric, release


def star_components(
    input_edges: DataFrame, estimated_edges: int | None = None
) -> DataFrame:
    """Return each non-root `node` with its `component`, identified by its root (smallest node id).

    `input_edges` must have two non-null id columns. The result is also an edge list, so more edges can
    be added to it later. `estimated_edges`, an approximate edge count, sizes the first step's partitions.
    """
    pairs = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = pairs.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    ).distinct()
    edges, edge_count = materialize_with_metric(
        edges if estimated_edges is None else compact(edges, estimated_edges)
    )
    for step in cycle((_large_star, _small_star)):
        lowest, unconverged_count = materialize_with_metric(
            compact(_find_min_neighbours(edges), edge_count),
            count_if(col("degree") > 1),
        )
        if not unconverged_count:
            break
        next_edges = step(edges, broadcast_if_small(lowest.drop("degree"), edge_count))
        previous_edges = edges
        edges, edge_count = materialize_with_metric(
            compact(next_edges.distinct(), edge_count)
        )
        release(previous_edges, lowest)
    release(lowest)
    return edges.toDF("node", "component")


def find_local_roots(adjacency: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the smallest id in each node's component, given a small graph's symmetric adjacency matrix."""
    roots = ids.copy()
    is_unvisited = adjacency.any(axis=1)
    for node in np.argsort(ids).tolist():
        frontier = [node] if is_unvisited[node] else []
        while len(frontier):
            roots[frontier], is_unvisited[frontier] = ids[node], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & is_unvisited)
    return roots


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour and degree of each node that has a smaller neighbour.

    The graph has converged to a set of stars once all of these nodes have degree 1.
    """
    return (
        edges.select(explode(array("high", "low")).alias("node"), "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
        .filter(col("lowest") < col("node"))
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(lowest, col("low") == col("node"), "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that one."""
    joined = edges.join(lowest, col("high") == col("node"))
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("lowest").alias("low"))
