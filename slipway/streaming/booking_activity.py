"""Monitoring for the booking feed: hourly counts of deliveries, rejections and distinct bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from slipway.functions.times import start_of_hour
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.scratch import materialize
from slipway.sources.schedule_hooks import ACTIONS, OK, parse_envelopes
from slipway.sources.schemas import LONG, TEXT, TIME, record
from slipway.streaming.base import start_foreach_batch

_GROUP_KEYS = ["hour_start", "category"]
_COUNTS_SCHEMA = record(hour_start=TIME, category=TEXT, deliveries=LONG, bookings=LONG)
_NUM_SALTS = 64


class HourlyActivity:
    """Maintains exact hourly counts in Spark's state store and upserts those updated by each batch."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.table = BucketedTable(spark, output_dir, _GROUP_KEYS)

    def start(
        self, schedule_hooks: DataFrame, checkpoint_dir: str, every: str | None = None
    ) -> StreamingQuery:
        """Start the hourly aggregation over a stream of booking envelopes."""
        counts = hourly_counts(schedule_hooks)
        return start_foreach_batch(
            counts, self.apply_batch, checkpoint_dir, every, output_mode="update"
        )

    def apply_batch(self, changed_counts: DataFrame, _batch_id: int) -> None:
        """Upsert the updated totals. They overwrite the previous ones, so replaying a batch is idempotent."""
        # The write needs adaptive query execution, which is disabled in a stateful query's own session.
        self.table.merge(materialize(changed_counts, self.table.spark))

    def read(self) -> DataFrame:
        """Read the counts, one row per hour and category (an action, 'other' or 'rejected')."""
        return self.table.read(_COUNTS_SCHEMA)


def hourly_counts(schedule_hooks: DataFrame) -> DataFrame:
    """Count deliveries and distinct bookings per hour and category.

    Streaming doesn't support distinct aggregations, so bookings are counted in a second branch,
    deduplicated to one delivery per booking and group. Deduplication runs in two stages, the first
    salted, so that a hot booking key doesn't send all its deliveries to a single task.
    """
    action = col("action")
    category = (
        when(col("status") != OK, "rejected")
        .when(action.isin(*ACTIONS), action)
        .otherwise("other")
    )
    deliveries = parse_envelopes(schedule_hooks).select(
        start_of_hour(col("received_at")).alias("hour_start"),
        category.alias("category"),
        "appointment_id",
        pmod(xxhash64("delivery_id"), lit(_NUM_SALTS)).alias("salt"),
    )
    first_deliveries = (
        deliveries.dropna(subset="appointment_id")
        .dropDuplicates()
        .dropDuplicates([*_GROUP_KEYS, "appointment_id"])
    )
    return (
        deliveries.withColumn("is_first", lit(False))
        .unionByName(first_deliveries.withColumn("is_first", lit(True)))
        .groupBy(*_GROUP_KEYS)
        .agg(
            count_if(~col("is_first")).alias("deliveries"),
            count_if("is_first").alias("bookings"),
        )
    )
