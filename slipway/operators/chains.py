"""Parallel traversal of linked chains from multiple start nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize_with_metric, release


def traverse_chains(links: DataFrame) -> DataFrame:
    """Return the nodes reachable from each start node, as `start`, `node`, `steps` and `weight_before`.

    `links` has one row per `node`, with a nullable `next_node`, a non-negative `weight`, and
    `is_start`. Chains may merge or contain cycles; a traversal stops before revisiting a node.

    Uses pointer doubling. Alongside the traversed paths, the table holds one jump pointer per node
    to the node `span` links ahead. Extending every row by one jump doubles the length of both the
    paths and the jumps, so a chain of n nodes takes log2(n) joins.
    """
    jumps = links.filter(col("next_node").isNotNull()).select(
        lit(False).alias("is_walk"),
        col("node").alias("start"),
        col("next_node").alias("node"),
        lit(1).cast("long").alias("steps"),
        col("weight").cast("long").alias("weight_before"),
    )
    start_nodes = links.filter("is_start").select(
        lit(True), "node", "node", lit(0), lit(0)
    )
    paths = jumps.union(start_nodes)
    row_count = None
    span = 1
    max_length = 1
    metrics = struct(count("*"), F.max(when(col("is_walk"), col("steps") + 1)))
    while max_length == span:
        previous_paths = paths
        paths, (row_count, max_length) = materialize_with_metric(
            _extend_paths(previous_paths, row_count), metrics
        )
        release(previous_paths)
        span *= 2
    return paths.filter("is_walk").drop("is_walk")


def _extend_paths(paths: DataFrame, row_count: int | None) -> DataFrame:
    jumps = paths.filter(~col("is_walk")).select(
        col("start").alias("node"),
        struct("node", "steps", "weight_before").alias("leap"),
    )
    extended = salted_join(paths, jumps, ["node"], "inner", row_count=row_count).select(
        "is_walk",
        "start",
        "leap.node",
        (col("steps") + col("leap.steps")).alias("steps"),
        (col("weight_before") + col("leap.weight_before")).alias("weight_before"),
    )
    return (
        paths.filter("is_walk")
        .unionByName(extended)
        .groupBy("is_walk", "start", "node")
        .agg(
            F.min("steps").alias("steps"), F.min("weight_before").alias("weight_before")
        )
    )
