"""Incremental sessionization of events by key.

A session consists of its key, its `events` count, and its `first` and `last` event. Both events are
structs that have the timestamp `at` as their first field and sort in event order.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit

from slipway.functions.times import start_of_year, seconds_between


def build_partial_sessions(
    events: DataFrame, key: Sequence[str], event: Column, gap: timedelta
) -> DataFrame:
    """Build one session per key and time bucket of length `gap`, to be combined by `merge_sessions`.

    Events in the same bucket always belong to the same session. Each key is reduced to at most one
    row per bucket regardless of its event count, with partial aggregation before the shuffle.
    """
    time_bucket = floor(
        seconds_between(start_of_year(1970), event["at"]) / int(gap.total_seconds())
    )
    return (
        events.groupBy(*key, time_bucket.alias("_slot"))
        .agg(
            F.min(event).alias("first"),
            F.max(event).alias("last"),
            count("*").alias("events"),
        )
        .drop("_slot")
    )


def merge_sessions(
    sessions: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge sessions with the same key that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*key).orderBy("first")
    max_previous_end = F.max("last.at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first.at") > max_previous_end + lit(gap)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sessions.withColumn("_opens", is_new_session)
        .withColumn("_session", count_if("_opens").over(running_window))
        .groupBy(*key, "_session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("events").alias("events"),
        )
        .drop("_session")
    )
