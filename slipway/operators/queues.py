"""Parallel replay of priority queue operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, when

from slipway.operators.ordered import (
    running_count,
    with_running_aggregates,
    with_opening_stock,
)
from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric

PUSH, PEEK, POP = 1, 0, -1
_FANOUT = 8


def heads_of_queues(
    steps: DataFrame, key: Sequence[str], step_count: int | None = None
) -> DataFrame:
    """Return the key, `turn`, `change` and head `priority` for each peek or pop on a non-empty queue.

    `steps` must be materialized and have the queue's `key`, a unique, sortable `turn`, and a `change` of
    PUSH, PEEK or POP. Each push has a sortable, non-null `priority`; the highest priority is the head.

    The number of items at or above a given priority is a counter clamped at zero: every pop decrements it
    unless it is already zero. A few running counts therefore identify which of eight priority buckets holds
    the head at each step. That bucket is then treated as its own queue, so n priorities take log8(n) passes.
    """
    is_push = col("change") == PUSH
    level = col("level")
    low = col("low")
    priorities = steps.filter(is_push).select(*key, "priority").distinct()
    rank = running_count(includes_row=False)
    levels, max_level = materialize_with_metric(
        with_running_aggregates(
            priorities, key, ["priority"], {"level": rank}, row_count=step_count
        ),
        F.max(level),
    )
    upper_bounds = levels.groupBy(*key).agg(F.max(level).alias("top"))
    ranked_steps = salted_join(
        steps, levels, [*key, "priority"], row_count=step_count
    ).drop("priority")
    steps = salted_join(
        ranked_steps,
        upper_bounds.withColumn("low", lit(0)),
        key,
        "inner",
        row_count=step_count,
    )

    width = 1
    while width * _FANOUT <= (max_level or 0):
        width *= _FANOUT
    while width:
        steps = materialize(
            _narrow_level_ranges(steps, key, width, step_count and _FANOUT * step_count)
        )
        width //= _FANOUT
    heads = steps.filter(~is_push).select(*key, "turn", "change", low.alias("level"))
    return salted_join(heads, levels, [*key, "level"], row_count=step_count).drop(
        "level"
    )


def _narrow_level_ranges(
    steps: DataFrame, key: Sequence[str], width: int, row_count: int | None
) -> DataFrame:
    """Set each step's `low` to the start of the bucket of `width` levels that it operates on."""
    is_push = col("change") == PUSH
    level = col("level")
    low = col("low")
    floor = col("floor")
    upper_bound = when(is_push, level).otherwise(
        least("top", low + _FANOUT * width - 1)
    )
    bucketed = steps.withColumn(
        "floor", explode(sequence(low, upper_bound, lit(width)))
    )
    with_stock = with_opening_stock(
        bucketed, [*key, "floor"], ["turn"], "change", row_count=row_count
    )
    group_columns = [name for name in steps.columns if name != "low"]
    return (
        with_stock.filter(is_push | (col("stock") > 0))
        .groupBy(*group_columns)
        .agg(F.max(floor).alias("low"))
    )
