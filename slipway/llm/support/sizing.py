"""Choose partition counts and join strategies for narrow edge or bucket tables from their known row counts.

These tables are usually far smaller than the corpus that the session's shuffle partition count was tuned
for, and iterative algorithms would incur the overhead of those extra partitions on every iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from slipway.operators.skew import get_hot_key_threshold

# Rows of a few longs are this many times cheaper than the typical rows the hot-key threshold assumes.
_NARROW_ROWS_PER_ROW = 5


def compact(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce shuffle output to the number of partitions needed for `max_rows` narrow rows."""
    return df.coalesce(1 + max_rows // _rows_per_task(df))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a materialized table if it fits in one task. Otherwise rely on Spark's skew join handling."""
    return broadcast(df) if max_rows <= _rows_per_task(df) else df


def _rows_per_task(df: DataFrame) -> int:
    return max(_NARROW_ROWS_PER_ROW * get_hot_key_threshold(df.sparkSession), 1)
