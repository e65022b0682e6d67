"""Shared helpers for streaming jobs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from slipway.sinks.scratch import scratch_scope


def start_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `apply_batch` on each micro-batch, resuming from `checkpoint_dir`.

    Spark may replay the last batch after a restart, so `apply_batch` must be idempotent.

    Args:
        every: A trigger interval such as '1 minute'. If omitted, the query processes all available
            data and then stops.
    """

    def apply_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            apply_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).foreachBatch(apply_with_cleanup).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, raising as soon as one fails."""
    running = list(queries)
    while running:
        running = [query for query in running if not query.awaitTermination(1)]


def repeat(spark: SparkSession, job: Callable[[], object], every: str | None) -> None:
    """Run `job` once, or at an interval such as '1 minute' until it fails or is interrupted."""
    interval = (
        spark.range(1).select(expr(f"INTERVAL {every}")).first()[0] if every else None
    )
    while True:
        start_time = time.monotonic()
        job()
        if interval is None:
            return
        time.sleep(max(start_time + interval.total_seconds() - time.monotonic(), 0))
