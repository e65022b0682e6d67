"""Pairwise comparison of hash bucket members in bounded-size tiles, without generating a row per pair.

Members are rows of `bucket`, `id`, `weight` and `label`. Members with the same label are already in the
same cluster and need no comparison. A bucket whose total weight exceeds the tile size is split into
blocks, and each tile covers one pair of blocks. The dominant label (by total weight) gets dedicated
blocks that are never paired with each other, so the cost of a huge duplicate cluster is only its size
times the number of members with other labels.

Bucket statistics are aggregated and materialized before being joined to the members, so Spark's skew
join handling can split very large buckets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from slipway.llm.support.arrays import rebatch_by_key
from slipway.llm.support.sizing import compact, broadcast_if_small
from slipway.sinks.scratch import materialize, materialize_with_metric

_OUTPUT_ROWS = 10_000


def find_mixed_label_buckets(
    members: DataFrame, max_members: int, tile_size: int
) -> tuple[DataFrame, float]:
    """Return the buckets with more than one label and the estimated tile count for the oversized ones.

    Columns: `bucket`, `size` (total weight), `main_label` (the dominant label), `main_parts` (block count
    for that label, or 0 if the bucket fits in one tile) and `other_parts` (block count for the rest).
    """
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight")
    )
    buckets = label_weights.groupBy("bucket").agg(
        F.sum("weight").alias("size"), F.max(struct("weight", "label")).alias("main")
    )
    size = col("size")
    main_weight = col("main.weight")
    mixed_buckets = buckets.filter(size > main_weight).select(
        "bucket",
        "size",
        col("main.label").alias("main_label"),
        when(size > tile_size, ceil(main_weight / tile_size))
        .otherwise(0)
        .alias("main_parts"),
        ceil((size - main_weight) / tile_size).alias("other_parts"),
    )
    tile_count = col("other_parts") * (col("other_parts") / 2 + col("main_parts"))
    materialized, (bucket_count, oversized_tile_count) = materialize_with_metric(
        compact(mixed_buckets, max_members),
        struct(count("*"), F.sum(when(is_oversized_bucket(), tile_count))),
    )
    return broadcast_if_small(materialized, bucket_count), oversized_tile_count or 0.0


def assign_bucket_leaders(members: DataFrame, max_members: int) -> DataFrame:
    """Pair each `id` with the `leader` of each of its buckets and that leader's `rank`, including self-pairs.

    `members` has `bucket`, `id` and the bucket's `size`. Members are ranked by the total size of their
    buckets, and a bucket's leader is its highest-ranked member. Among near-duplicates this is the most
    representative one, often the original.
    """
    total_bucket_size = F.sum("size").over(Window.partitionBy("id")).alias("company")
    ranks = members.select(
        "bucket", "id", struct(total_bucket_size, "id").alias("rank")
    )
    ranked = materialize(compact(ranks, max_members))
    max_ranks = ranked.groupBy("bucket").agg(F.max("rank").alias("rank"))
    leaders = broadcast_if_small(
        *materialize_with_metric(compact(max_ranks, max_members))
    )
    assignments = ranked.drop("rank").join(leaders, "bucket")
    return assignments.select("id", col("rank.id").alias("leader"), "rank").distinct()


def is_oversized_bucket() -> Column:
    """Return whether a mixed-label bucket is large enough for its tile count to grow superlinearly."""
    return col("other_parts") > 1


def assign_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Replicate each member of a mixed-label bucket once per `tile` that it belongs to.

    `is_right` marks the rows of the tile's second block. Any two members of a bucket with different
    labels are compared in exactly one tile.
    """
    other_blocks = col("other_parts")
    main_blocks = col("main_parts")
    id_hash = xxhash64("id")
    is_main = (col("label") == col("main_label")) & (main_blocks > 0)
    block = when(is_main, other_blocks + pmod(id_hash, main_blocks)).otherwise(
        pmod(id_hash, other_blocks)
    )
    tile_count = when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
    return (
        members.join(buckets, "bucket")
        .select(
            *members.columns,
            block.alias("part"),
            explode(sequence(lit(0), tile_count - 1)),
        )
        .select(
            *members.columns,
            xxhash64("bucket", least("part", "col"), greatest("part", "col")).alias(
                "tile"
            ),
            (col("part") > col("col")).alias("is_right"),
        )
        .drop("bucket", "weight")
    )


def map_tiles(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], tuple[np.ndarray, ...]],
    *columns: str,
) -> DataFrame:
    """Apply `work` to the rows of each `tile`. It must return one integer array per output column."""

    def to_record_batch(results: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        arrays = [
            np.concatenate(chunks).astype(np.int64)
            for chunks in zip(*results, strict=True)
        ]
        return pa.record_batch(arrays, list(columns))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_size = [], 0
        for tile in rebatch_by_key(batches, "tile"):
            results.append(work(tile))
            buffered_size += 1 + len(results[-1][0])
            if buffered_size >= _OUTPUT_ROWS:
                yield to_record_batch(results)
                results, buffered_size = [], 0
        if results:
            yield to_record_batch(results)

    schema = ", ".join(f"{name} long" for name in columns)
    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(process_partition, schema)
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a boolean matrix marking the pairs to compare."""
    is_right = tile["is_right"].to_numpy(zero_copy_only=False)
    labels = tile["label"].to_numpy()
    left = np.flatnonzero(is_right == 0)
    right = np.flatnonzero(is_right)
    if len(right):
        return left, right, labels[left, None] != labels[right]
    return left, left, labels[:, None] < labels
