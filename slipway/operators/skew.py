"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from slipway.sinks.scratch import materialize_with_metric

HOT_KEY_ROWS_CONF = "spark.slipway.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 200
# Producing this many pairs in a join costs about as much as shuffling one row.
_PAIRS_PER_ROW = 50
_JOIN_TYPES = ("left", "inner", "left_semi", "left_anti")
_SALT_COL = "_salt"
_KEY_STRUCT_COL = "_key"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows that one task may process without skew handling."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """A set of hot keys, identified by their hashes. Falsy when empty."""

    fingerprint: Column
    sizes: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.sizes)

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return self.fingerprint.isin(list(self.sizes))

    def share_of(self, task_count: int) -> Column:
        """Return the number of tasks for a row's key, proportional to its size; 1 if the key is not hot."""
        hot_row_count = sum(self.sizes.values())
        shares = [
            math.ceil(task_count * size / hot_row_count) for size in self.sizes.values()
        ]
        shares_by_key = map_from_arrays(
            lit(list(self.sizes)).cast("array<long>"), lit(shares)
        )
        return when(
            self.is_hot(), element_at(shares_by_key, self.fingerprint)
        ).otherwise(1)


def find_hot_keys(
    df: DataFrame, key: Sequence[str], row_count: int | None = None
) -> HotKeys:
    """Detect hot keys from a sample. Sampling is skipped if `row_count` shows that the input is small.

    Only the key columns are read. The counts affect partitioning, never results. If very many keys exceed
    the threshold, the tasks are large too, so the threshold rises to a quarter of a task's rows.
    """
    spark = df.sparkSession
    fingerprint = xxhash64(lit(0), *key)
    threshold = get_hot_key_threshold(spark)
    if row_count is not None and row_count <= threshold:
        return HotKeys(fingerprint, {})
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / max(threshold, 1), 1.0)
    sample = df.select(*key).sample(fraction, seed=0)
    max_hot_keys = max(4 * get_shuffle_partitions(spark), 1_000)
    key_counts = sample.groupBy(fingerprint).count()
    hot_key_counts = (
        key_counts.filter(col("count") > fraction * threshold)
        .orderBy("count")
        .take(max_hot_keys)
    )
    if len(hot_key_counts) == max_hot_keys:
        hot_key_counts = key_counts.filter(
            col("count") >= sample.count() / max_hot_keys
        ).collect()
    return HotKeys(fingerprint, dict(hot_key_counts))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    row_count: int | None = None,
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join `df`, which may have hot keys, to a `lookup` table that has few rows per key.

    Rows with a hot key are salted by source partition ID, which spreads even exact duplicates and
    is deterministic across task retries. Lookup rows are replicated per salt, and the total number
    of salts across all hot keys is roughly the number of tasks. Neither side needs to be small.

    Spark's AQE skew join optimization doesn't cover these joins, because it skips any join whose
    other side comes directly from an aggregate.

    Args:
        key: Join columns, with the same types on both sides.
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        nulls_match: Whether to use null-safe equality for the join key.
        row_count: An upper bound on the number of rows in `df`, if known.
        measured_on: A DataFrame with the same hot keys as `df` that is cheaper to sample.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"A salted join can't be of the type {how!r}.")
    # Hot keys are identified by their hash, which depends on the data type.
    if df.select(*key).dtypes != lookup.select(*key).dtypes:
        raise TypeError(f"The key {key} must have the same types on both sides.")

    left_columns, join_columns = df.columns, list(key)
    if hot_keys := find_hot_keys(
        df if measured_on is None else measured_on, key, row_count
    ):
        salt_count = hot_keys.share_of(get_shuffle_partitions(df.sparkSession))
        df = df.withColumn(_SALT_COL, spark_partition_id() % salt_count)
        lookup = lookup.withColumn(_SALT_COL, explode(sequence(lit(0), salt_count - 1)))
        join_columns.append(_SALT_COL)
    if nulls_match:
        df = df.withColumn(_KEY_STRUCT_COL, struct(*join_columns))
        lookup = lookup.withColumn(_KEY_STRUCT_COL, struct(*join_columns)).drop(
            *join_columns
        )
        join_columns = [_KEY_STRUCT_COL]
    joined = df.join(lookup, join_columns, how).drop(_SALT_COL, _KEY_STRUCT_COL)
    return joined.select(
        *left_columns, *(name for name in joined.columns if name not in left_columns)
    )


def shuffled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Force a sort-merge inner join, regardless of Spark's size estimates.

    Spark estimates exploded data at its pre-explode row count, and would collect it on the driver to broadcast.
    """
    return left.join(right.hint("merge"), list(key))


def find_skewed_join_keys(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the join keys with too many rows on either side for one task, and the number of such keys.

    `_left_parts` and `_right_parts` give the number of splits that each side needs.
    """
    split_size = max(
        math.isqrt(_PAIRS_PER_ROW * get_hot_key_threshold(left.sparkSession)), 1
    )
    tagged = left.select(*key, lit(True).alias("_is_left")).union(
        right.select(*key, lit(False))
    )
    left_count, right_count = (
        greatest(count_if(col("_is_left") == tag), lit(1)) for tag in (True, False)
    )
    split_counts = tagged.groupBy(*key).agg(
        ceil(left_count / split_size).alias("_left_parts"),
        ceil(right_count / split_size).alias("_right_parts"),
    )
    return materialize_with_metric(
        split_counts.filter(col("_left_parts") * col("_right_parts") > 1)
    )


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Each side is read twice and never broadcast.

    A key's cost is the product of its row counts on the two sides. If that is too much for one task, both sides
    are split and each pair of splits is joined as a separate tile. Every row pair is produced exactly once.
    """
    skewed_keys, skewed_key_count = find_skewed_join_keys(left, right, key)
    if not skewed_key_count:
        return shuffled_join(left, right, key)

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        split_count, other_split_count = (
            coalesce(f"{name}_parts", lit(1)) for name in (side, other_side)
        )
        return salted_join(df, skewed_keys, key).select(
            *df.columns,
            pmod(xxhash64(*df.columns), split_count).alias(side),
            explode(sequence(lit(0), other_split_count - 1)).alias(other_side),
        )

    tile_key = ["_left", "_right"]
    return shuffled_join(
        assign_tiles(left, *tile_key),
        assign_tiles(right, *reversed(tile_key)),
        [*key, *tile_key],
    ).drop(*tile_key)
