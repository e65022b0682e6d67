"""Build the booking reports and worksheets from the full event log."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipway.plans import worksheets
from slipway.plans.bookings import reports
from slipway.plans.bookings.routing import route_events
from slipway.plans.bookings.sheet_edits import apply_edits
from slipway.plans.bookings.sheet_replay import replay_workbooks
from slipway.plans.bookings.state import get_live_bookings
from slipway.sinks.csv import export_worksheets
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.scratch import materialize
from slipway.sinks.tables import (
    BY_WORKSHEET,
    BY_YEAR,
    AppendTable,
    CommitPartitionedTable,
    SnapshotTable,
)
from slipway.sources.schedule_hooks import OK, parse_envelopes, select_valid_events
from slipway.sources.schemas import SCHEDULE_HOOKS


class BookingReports:
    """Writer for the booking tables under one directory. Each `write_` method returns the rows it wrote.

    Reservations, lessons and worksheets are fully overwritten, so a year or class with no
    remaining bookings is removed. The transaction tables are append-only.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.quarantine = AppendTable(spark, f"{output_dir}/quarantine")
        self.reservations = SnapshotTable(spark, f"{output_dir}/reservations", BY_YEAR)
        self.lessons = SnapshotTable(spark, f"{output_dir}/lessons", BY_WORKSHEET)
        self.lesson_sheets = CommitPartitionedTable(
            spark, f"{output_dir}/lesson_sheets"
        )
        self.lesson_transactions = AppendTable(
            spark, f"{output_dir}/lesson_transactions", BY_WORKSHEET
        )
        self.ledger = AppendTable(spark, f"{output_dir}/ledger", BY_YEAR)
        self.edited_sheets = SnapshotTable(
            spark, f"{output_dir}/edited_sheets", BY_WORKSHEET
        )
        self.workbooks = SnapshotTable(spark, f"{output_dir}/workbooks", BY_YEAR)

    def rebuild(
        self, schedule_hooks: DataFrame, appointments: DataFrame, memberships: DataFrame
    ) -> None:
        """Refresh the four reports, decoding and routing the events only once."""
        events = select_valid_events(self.decode(schedule_hooks))
        routed_events = materialize(route_events(events, appointments))
        live_bookings = materialize(get_live_bookings(routed_events))
        transactions = materialize(
            reports.build_transactions(routed_events, memberships)
        )
        run_in_parallel(
            self.spark,
            partial(self.write_reservations, live_bookings, memberships),
            partial(self.write_lessons, live_bookings),
            partial(self.write_lesson_sheets, live_bookings),
            partial(self.write_lesson_transactions, transactions),
            partial(self.write_ledger, transactions),
        )

    def decode(self, schedule_hooks: DataFrame) -> DataFrame:
        """Quarantine malformed envelopes and return all envelopes with their status and parsed values."""
        envelopes = parse_envelopes(schedule_hooks)
        malformed = envelopes.filter(col("status") != OK).select(
            *SCHEDULE_HOOKS.names, "status"
        )
        self.quarantine.append_new(malformed, "delivery_id")
        return envelopes.drop("is_base64_encoded", "body")

    def write_reservations(
        self, live_bookings: DataFrame, memberships: DataFrame
    ) -> DataFrame:
        """Overwrite the reservations report."""
        return self.reservations.replace(
            reports.reservations(live_bookings, memberships).drop("delivery_id")
        )

    def write_lessons(self, live_bookings: DataFrame) -> DataFrame:
        """Overwrite the lessons report, which has one row per answer."""
        return self.lessons.replace(
            reports.build_lessons_long(reports.lessons(live_bookings)).drop(
                "delivery_id"
            )
        )

    def write_lesson_sheets(self, live_bookings: DataFrame) -> DataFrame:
        """Export one worksheet per year and class, with a column for each of the class's questions.

        The output is CSV because questions that differ only in case would collide as column names
        in a Spark table.
        """
        lessons_wide = materialize(
            reports.build_lessons_wide(reports.lessons(live_bookings))
        )
        self.lesson_sheets.replace_files(
            partial(export_worksheets, worksheets.format_class_lists(lessons_wide))
        )
        return lessons_wide

    def write_lesson_transactions(self, transactions: DataFrame) -> DataFrame:
        """Append transactions that are not already on their class's worksheet."""
        return self.lesson_transactions.append_new(
            reports.build_class_transactions(transactions), "delivery_id"
        )

    def write_ledger(self, transactions: DataFrame) -> DataFrame:
        """Append transactions that are not already in the ledger."""
        return self.ledger.append_new(reports.ledger(transactions), "delivery_id")

    def write_edited_sheets(
        self, sheet_rows: DataFrame, routed_events: DataFrame, memberships: DataFrame
    ) -> DataFrame:
        """Write the worksheets with all edits applied, leaving the `sheet_rows` source unchanged."""
        return self.edited_sheets.replace(
            apply_edits(sheet_rows, routed_events, memberships)
        )

    def write_workbooks(
        self, sheet_rows: DataFrame, routed_events: DataFrame, memberships: DataFrame
    ) -> DataFrame:
        """Replay all events and write each workbook's final state, including headers and duplicate rows."""
        return self.workbooks.replace(
            replay_workbooks(sheet_rows, routed_events, memberships)
        )
