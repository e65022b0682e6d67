"""Sessionize booking events to build edit sessions and deduplicate webhook redeliveries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from slipway.operators.sessions import merge_sessions, build_partial_sessions
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.scratch import materialize_with_metric
from slipway.sources.schedule_hooks import parse_booking_events
from slipway.sources.schemas import LONG, TEXT, TIME, record
from slipway.streaming.base import start_foreach_batch

_EVENT_SCHEMA = record(at=TIME, delivery_id=LONG, action=TEXT)


class _IncrementalSessionizer:
    """Maintains a session table incrementally, one micro-batch at a time.

    The table itself is the state, so a late event can still merge two existing sessions. Each batch
    reads only the buckets for its bookings, filtered to sessions within `gap` of its time range.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, key: list[str], gap: timedelta
    ) -> None:
        self._key = key
        self._gap = gap
        self.table = BucketedTable(
            spark, output_dir, [*key, "session_start", "session_end"]
        )
        self._schema = record(
            **dict.fromkeys(key, TEXT),
            first=_EVENT_SCHEMA,
            last=_EVENT_SCHEMA,
            events=LONG,
            session_start=TIME,
            session_end=TIME,
            batch_id=LONG,
        )

    def start(
        self,
        schedule_hooks: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over booking webhook deliveries."""
        return start_foreach_batch(
            schedule_hooks, self.apply_batch, checkpoint_dir, trigger_interval
        )

    def apply_batch(self, schedule_hooks: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Each session stores the ID of the batch that last wrote it, to detect replays."""
        self.table.recover()
        checkpoint_mismatch_error = RuntimeError(
            f"The saved progress doesn't belong to the table {self.table.path}."
        )
        if batch_id and self.table.buckets() is None:
            raise checkpoint_mismatch_error

        event = struct(col("received_at").alias("at"), "delivery_id", "action")
        gap = lit(self._gap)
        partial_df, (lower_bound, upper_bound) = materialize_with_metric(
            build_partial_sessions(
                parse_booking_events(schedule_hooks), self._key, event, self._gap
            ),
            struct(
                (F.min("first.at") - gap).cast(TEXT),
                (F.max("last.at") + gap).cast(TEXT),
            ),
        )
        stored_df = self.table.read(
            self._schema, among=partial_df.select(*self._key)
        ).filter(
            (col("session_end") >= lit(lower_bound).cast(TIME))
            & (col("session_start") <= lit(upper_bound).cast(TIME))
        )
        candidates_df, last_batch_id = materialize_with_metric(
            stored_df, coalesce(F.max("batch_id"), lit(-1))
        )
        if last_batch_id > batch_id:
            raise checkpoint_mismatch_error
        if last_batch_id < batch_id:
            merged_df = merge_sessions(
                partial_df.union(candidates_df.select(*partial_df.columns)),
                self._key,
                self._gap,
            )
            bounds = {"session_start": col("first.at"), "session_end": col("last.at")}
            self.table.merge(
                merged_df.withColumns({**bounds, "batch_id": lit(batch_id).cast(LONG)}),
                replacing=candidates_df,
            )


class EditSessions(_IncrementalSessionizer):
    """Groups each booking's events into sessions, so a session needs only one lookup and one update."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, output_dir, ["appointment_id"], gap)

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that are still open."""
        return self.table.read(self._schema).select(
            "appointment_id",
            "session_start",
            "session_end",
            col("events").alias("deliveries"),
            col("first.action").alias("first_action"),
            col("last.action").alias("last_action"),
        )


class CleanedEvents(_IncrementalSessionizer):
    """Deduplicates events that repeat the same action on the same booking within `gap` of the previous one."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, output_dir, ["appointment_id", "action"], gap)

    def read(self) -> DataFrame:
        """Return one row per original delivery, with its duplicate count in `repeats`."""
        return self.table.read(self._schema).select(
            "first.delivery_id",
            col("session_start").alias("received_at"),
            "action",
            "appointment_id",
            (col("events") - 1).alias("repeats"),
        )
