"""Skew-tolerant running sums, running minima and forward fills per key.

A window function sorts all rows of a key in one task, so only non-skewed keys use a plain window.
Hot keys are range-partitioned into consecutive blocks, one per task. Each block is scanned
independently and then combined with a one-row aggregate of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from slipway.operators.skew import find_hot_keys, get_shuffle_partitions
from slipway.sinks.scratch import materialize

_BLOCK_COL = "_block"
_CARRY_COL = "_carried"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over ordered rows, created by the `running_*` functions.

    Attributes:
        value: The expression to aggregate.
        includes_row: Whether the frame includes the current row or only preceding rows.
        accumulate: The window function, given a value and a frame.
        summarise: The aggregate over a whole block, given a value and a sort key.
        combine: Merges the result for the preceding blocks with the result within a block.
    """

    value: Column
    includes_row: bool
    accumulate: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def along(self, window: WindowSpec) -> Column:
        """Return the aggregate as a plain window expression."""
        frame_end = Window.currentRow if self.includes_row else -1
        return self.accumulate(
            self.value, window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column, *, includes_row: bool = True) -> RunningAggregate:
    """Build a running sum of an integer column; 0 for an empty frame."""
    return RunningAggregate(
        value,
        includes_row,
        accumulate=lambda column, frame: coalesce(F.sum(column).over(frame), lit(0)),
        summarise=lambda column, _: F.sum(column),
        combine=lambda preceding, current: preceding + current,
    )


def running_count(
    condition: Column | None = None, *, includes_row: bool = True
) -> RunningAggregate:
    """Build a running count of rows, restricted to those matching `condition` if given."""
    value = lit(1) if condition is None else condition.cast("int")
    return running_sum(value, includes_row=includes_row)


def running_min(value: Column, *, includes_row: bool = True) -> RunningAggregate:
    """Build a running minimum; null for an empty frame."""
    return RunningAggregate(
        value,
        includes_row,
        accumulate=lambda column, frame: F.min(column).over(frame),
        summarise=lambda column, _: F.min(column),
        combine=least,
    )


def running_last(value: Column, *, includes_row: bool = True) -> RunningAggregate:
    """Build a forward fill of the last non-null value; null for an empty frame."""
    return RunningAggregate(
        value,
        includes_row,
        accumulate=lambda column, frame: last(column, ignorenulls=True).over(frame),
        summarise=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        combine=lambda preceding, current: coalesce(current, preceding),
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *steps: Mapping[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `key` and sorted ascending by `order_by`.

    A step's aggregates may reference columns from earlier steps. Null keys are grouped like any
    other, and an empty `key` treats all rows as one group. Rows that tie on `order_by` are processed
    in arbitrary order, so they should be interchangeable. `row_count` is an upper bound, if known.

    `df` is read up to three times, so materialize it first if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, key, row_count)
    if not hot_keys:
        return _scan_by_key(df, key, order_by, steps)
    blocks = _split_into_blocks(
        materialize(df.filter(hot_keys.is_hot())), key, order_by
    )
    for step in steps:
        blocks = _scan_blocks(blocks, order_by, step)
    return _scan_by_key(
        df.filter(~hot_keys.is_hot()), key, order_by, steps
    ).unionByName(blocks.drop(_BLOCK_COL))


def with_opening_stock(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    delta_col: str,
    extra_aggregates: Mapping[str, RunningAggregate] | None = None,
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Add `stock`: the balance before each row's `delta_col` is applied, clamped at zero at every step.

    The clamped balance equals the running sum minus its own running minimum, so two running
    aggregates replace a sequential replay. Any `extra_aggregates` are computed alongside them.
    """
    aggregated = with_running_aggregates(
        df,
        key,
        order_by,
        {
            "_net": running_sum(col(delta_col), includes_row=False),
            **(extra_aggregates or {}),
        },
        {"_dip": running_min(col("_net"))},
        row_count=row_count,
    )
    return aggregated.withColumn("stock", col("_net") - col("_dip")).drop(
        "_net", "_dip"
    )


def _scan_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    steps: Sequence[Mapping[str, RunningAggregate]],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order_by)
    for step in steps:
        df = df.withColumns({name: agg.along(window) for name, agg in step.items()})
    return df


def _split_into_blocks(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and label each with its key and partition ID.

    The source partition ID is the last sort column, so that even duplicate rows are split up. The
    result is materialized because Spark would choose different range bounds if it reran the shuffle.
    """
    partitioned = df.withColumn(_BLOCK_COL, spark_partition_id()).repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *key, *order_by, _BLOCK_COL
    )
    block_id = struct(
        struct(lit(0), *key).alias("key"), spark_partition_id().alias("number")
    )
    return materialize(partitioned.withColumn(_BLOCK_COL, block_id))


def _scan_blocks(
    blocks: DataFrame, order_by: Sequence[str], step: Mapping[str, RunningAggregate]
) -> DataFrame:
    summaries = blocks.groupBy(_BLOCK_COL).agg(
        *(
            agg.summarise(agg.value, struct(*order_by)).alias(name)
            for name, agg in step.items()
        )
    )
    preceding_blocks = (
        Window.partitionBy(f"{_BLOCK_COL}.key")
        .orderBy(f"{_BLOCK_COL}.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_columns = [
        agg.accumulate(col(name), preceding_blocks).alias(name)
        for name, agg in step.items()
    ]
    block_window = Window.partitionBy(_BLOCK_COL).orderBy(*order_by)
    return (
        blocks.join(
            summaries.select(_BLOCK_COL, struct(*carry_columns).alias(_CARRY_COL)),
            _BLOCK_COL,
        )
        .withColumns(
            {
                name: agg.combine(col(_CARRY_COL)[name], agg.along(block_window))
                for name, agg in step.items()
            }
        )
        .drop(_CARRY_COL)
    )
