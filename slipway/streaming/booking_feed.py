"""The booking webhook job: incrementally updates reservations, lessons and both transaction tables."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct
from pyspark.sql.types import StructType

from slipway.jobs.member_index import MemberIndex
from slipway.plans.bookings import reports
from slipway.plans.bookings.routing import (
    ADD_ROUTES,
    EDIT_ROUTES,
    IGNORED,
    NO_APPOINTMENT,
    route_events,
    is_routed_to,
)
from slipway.plans.bookings.state import filter_live_summaries, summarise_bookings
from slipway.sinks import folders
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.scratch import materialize, materialize_with_metric
from slipway.sinks.tables import BY_WORKSHEET, BY_YEAR, AppendTable
from slipway.sources.schedule_hooks import OK, parse_envelopes
from slipway.sources.schemas import (
    APPOINTMENTS,
    FLAG,
    INT,
    LONG,
    SCHEDULE_HOOKS,
    TEXT,
    TIME,
    record,
)
from slipway.streaming.base import await_all, start_foreach_batch

log = logging.getLogger(__name__)

_OVERVIEW_SCHEMA = record(
    delivery_id=LONG,
    appointment_id=TEXT,
    report_year=INT,
    worksheet=TEXT,
    name=TEXT,
    email=TEXT,
    phone=TEXT,
    answer_no=INT,
)
_EVENT_SCHEMA = record(
    delivery_id=LONG, received_at=TIME, appointment_id=TEXT, route=TEXT
)
_LOOKUP_SCHEMA = record(report_year=INT, has_forms=FLAG, member_status=TEXT)
_CHANGES_SCHEMA = StructType(
    [
        *_EVENT_SCHEMA,
        *_LOOKUP_SCHEMA,
        *(f for f in APPOINTMENTS if f.name not in ("id", "saved_at")),
    ]
)


class BookingTables:
    """The booking feed's tables, stored as plain Parquet under one folder."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.appointments = BucketedTable(spark, f"{output_dir}/appointments", ["id"])
        self.reservations = BucketedTable(
            spark, f"{output_dir}/reservations", ["appointment_id"], BY_YEAR
        )
        self.lessons = BucketedTable(
            spark, f"{output_dir}/lessons", ["appointment_id"], BY_WORKSHEET
        )
        self.lesson_transactions = AppendTable(
            spark, f"{output_dir}/lesson_transactions", BY_WORKSHEET
        )
        self.ledger = AppendTable(spark, f"{output_dir}/ledger", BY_YEAR)
        self.quarantine = AppendTable(spark, f"{output_dir}/quarantine")
        self.ignored = AppendTable(spark, f"{output_dir}/ignored")

    def read(self) -> DataFrame:
        """Union the four reports into one row per booking or transaction, labeled with its `target` table."""
        tables = {
            "reservations": (self.reservations, lit(reports.RESERVATIONS_SHEET)),
            "lessons": (self.lessons, col("worksheet")),
            "lesson_transactions": (self.lesson_transactions, col("worksheet")),
            "ledger": (self.ledger, lit(reports.LEDGER_SHEET)),
        }
        report_dfs = [
            table.read(_OVERVIEW_SCHEMA)
            .withColumn("worksheet", worksheet)
            .select(lit(target).alias("target"), "*")
            for target, (table, worksheet) in tables.items()
        ]
        is_first_row = coalesce("answer_no", lit(0)) <= 1
        return (
            reduce(DataFrame.unionByName, report_dfs)
            .filter(is_first_row)
            .drop("answer_no")
        )


class BookingFeed(BookingTables):
    """Applies booking events in `received_at` order, even when they are ingested out of order.

    The job runs two streaming queries, because a lookup can be pruned to a batch's keys only within that batch:

    1. `route_batch` looks up each event's appointment and member status, reading only the matching hash buckets.
       It appends the transactions and writes booking change events to files for the second query.
    2. The second query aggregates those events per booking in Spark's state store, retaining canceled bookings
       so that late events are applied correctly. `report_batch` rewrites the report rows of updated bookings.

    Both steps are idempotent, so the tables don't need to commit in one transaction.

    Args:
        members: The member index, reloaded for every batch. Rows show the member status as of processing time.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, members: MemberIndex
    ) -> None:
        super().__init__(spark, output_dir)
        self._members = members
        self._changes = f"{output_dir}/_changes/waiting"
        self._archive = f"{output_dir}/_changes/_replaced"

    def run(
        self,
        schedule_hooks: DataFrame,
        appointments: DataFrame,
        checkpoint_dir: str,
        every: str | None = None,
    ) -> None:
        """Process the booking envelope and appointment version streams until caught up, or indefinitely if `every` is set.

        A version must be ingested no later than the events that reference it, so don't limit the files per batch
        of the appointments stream.
        """
        folders.create_folder(self.spark, self._changes)
        changes_reader = self.spark.readStream.schema(_CHANGES_SCHEMA).options(
            cleanSource="archive", sourceArchiveDir=self._archive
        )
        summaries = summarise_bookings(
            changes_reader.parquet(folders.escape_glob(self._changes))
        )
        input_stream = schedule_hooks.unionByName(
            appointments, allowMissingColumns=True
        )
        with ExitStack() as stack:
            routing_query = start_foreach_batch(
                input_stream, self.route_batch, f"{checkpoint_dir}/routing", every
            )
            stack.callback(routing_query.stop)
            if not every:
                routing_query.awaitTermination()
            reporting_query = start_foreach_batch(
                summaries,
                self.report_batch,
                f"{checkpoint_dir}/bookings",
                every,
                "update",
            )
            stack.callback(reporting_query.stop)
            await_all(routing_query, reporting_query)

    def route_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch's appointment versions and route its envelopes."""
        batch_df, (delivery_count, version_count) = materialize_with_metric(
            parse_envelopes(batch_df), struct(count("delivery_id"), count("id"))
        )
        self.appointments.recover()
        if version_count:
            self.appointments.append(
                batch_df.dropna(subset="id").select(*APPOINTMENTS.names)
            )
        if not delivery_count:
            return

        envelopes = batch_df.dropna(subset="delivery_id").drop(*APPOINTMENTS.names)
        events = envelopes.filter(col("status") == OK)
        versions = self.appointments.candidates(
            APPOINTMENTS,
            events.select(col("appointment_id").alias("id")),
            delivery_count,
        )
        routed_df, ignored_count = materialize_with_metric(
            route_events(events, versions), count_if(is_routed_to(IGNORED))
        )
        log.info(
            "Batch %d: %d deliveries, %d with an unknown action",
            batch_id,
            delivery_count,
            ignored_count,
        )
        run_in_parallel(
            self.spark,
            partial(self._pass_on, routed_df, delivery_count),
            partial(self._set_aside, envelopes, routed_df),
        )

    def report_batch(self, summaries: DataFrame, _batch_id: int) -> None:
        """Upsert or delete each updated booking's report rows to match its summary."""
        # The writes need adaptive query execution, which is disabled in a stateful query's own session.
        summaries = materialize(summaries, self.spark)
        live_summaries = filter_live_summaries(summaries)
        run_in_parallel(
            self.spark,
            lambda: self.reservations.merge(
                reports.reservations(live_summaries), replacing=summaries
            ),
            lambda: self.lessons.merge(
                reports.build_lessons_long(reports.lessons(live_summaries)),
                replacing=summaries,
            ),
        )

    def _pass_on(self, routed_df: DataFrame, delivery_count: int) -> None:
        events = materialize(
            self._members.with_status(routed_df, delivery_count).select(
                *_CHANGES_SCHEMA.names
            )
        )
        transactions = reports.build_transactions(events)
        run_in_parallel(
            self.spark,
            lambda: events.filter(is_routed_to(*ADD_ROUTES, *EDIT_ROUTES))
            .write.mode("append")
            .parquet(self._changes),
            lambda: self.lesson_transactions.append_new(
                reports.build_class_transactions(transactions), "delivery_id"
            ),
            lambda: self.ledger.append_new(reports.ledger(transactions), "delivery_id"),
        )

    def _set_aside(self, envelopes: DataFrame, routed_df: DataFrame) -> None:
        raw_columns = SCHEDULE_HOOKS.names
        invalid_df = envelopes.filter(col("status") != OK).select(
            *raw_columns, col("status").alias("reason")
        )
        unmatched_df = routed_df.filter(is_routed_to(NO_APPOINTMENT)).select(
            *raw_columns, "route"
        )
        self.quarantine.append_new(invalid_df.union(unmatched_df), "delivery_id")
        ignored_df = routed_df.filter(is_routed_to(IGNORED))
        self.ignored.append_new(
            ignored_df.select("delivery_id", "received_at", "action", "appointment_id"),
            "delivery_id",
        )
