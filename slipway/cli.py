"""Command-line interface with one subcommand per job, reading from a directory of input tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs import (
    compaction,
    hourly,
    member_lists,
    order_load,
    page_load,
    renewals,
    workbooks,
    yearly_reports,
    yearly_workbooks,
)
from slipway.jobs.booking_reports import BookingReports
from slipway.jobs.line_table import LineTable
from slipway.jobs.report_store import REPORT_COLUMNS, ReportStore
from slipway.plans.bookings.routing import route_events
from slipway.queries import get_all_queries
from slipway.session import build_session
from slipway.sinks import folders
from slipway.sinks.scratch import materialize
from slipway.sinks.tables import AppendTable
from slipway.sources.pages import FEEDS, ORDERS, PAYMENTS, read_feed_folders
from slipway.sources.schedule_hooks import parse_booking_events
from slipway.sources.tables import read_statement, read_table, stream_table
from slipway.streaming.booking_activity import HourlyActivity
from slipway.streaming.booking_feed import BookingFeed
from slipway.streaming.booking_sessions import CleanedEvents, EditSessions
from slipway.streaming.landed_pages import LandedPages
from slipway.streaming.memberships import CurrentMemberships
from slipway.streaming.order_load import OrderLoader
from slipway.streaming.unpaid_orders import UnpaidOrders

_OPTIONS = {
    "input": {
        "required": True,
        "help": "folder with the input tables, as <name>.parquet",
    },
    "output": {"required": True, "help": "folder for the job's tables"},
    "reports": {"required": True, "help": "folder that refresh-reports writes to"},
    "year": {
        "type": int,
        "default": datetime.now(UTC).year,
        "help": "default: this year",
    },
    "prior-years": {"type": int, "nargs": "+", "help": "default: the two years before"},
    "replace": {
        "action": "store_true",
        "help": "also rebuild the years that are stored",
    },
    "report": {"choices": list(REPORT_COLUMNS), "default": "memberships"},
    "feed": {"choices": list(FEEDS), "required": True},
    "page-files": {
        "help": "folder with .json replies under orders/ and payments/; default: api_pages"
    },
    "workbooks": {
        "choices": workbooks.WORKBOOKS,
        "nargs": "+",
        "default": workbooks.WORKBOOKS,
    },
    "heading": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("OLD", "NEW"),
    },
    "staff-headings": {
        "action": "store_true",
        "help": "'Child #1 DOB' rather than child1_dob",
    },
    "progress": {
        "required": True,
        "help": "folder in which the stream saves how far it is",
    },
    "every": {
        "help": "keep running, with a batch every e.g. '1 minute'; default: catch up and end"
    },
    "files-per-batch": {"type": int, "help": "default: all files that have landed"},
}
_STREAM_OPTIONS = ("input", "output", "progress", "every", "files-per-batch")


@dataclass(frozen=True)
class _Run:
    """The Spark session, parsed arguments and I/O helpers passed to each command."""

    spark: SparkSession
    args: argparse.Namespace

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.args.input, name)

    def table_if_any(self, name: str) -> DataFrame | None:
        return (
            self.table(name)
            if folders.exists(self.spark, f"{self.args.input}/{name}.parquet")
            else None
        )

    def all_pages(self) -> DataFrame:
        landing_dir = self.args.page_files
        return (
            read_feed_folders(self.spark, landing_dir)
            if landing_dir
            else self.table("api_pages")
        )

    def pages(self) -> page_load.Pages:
        landing_dir = self.args.page_files
        return (
            LandedPages(self.spark, landing_dir)
            if landing_dir
            else self.table("api_pages")
        )

    def prior_years(self) -> list[int]:
        return self.args.prior_years or [self.args.year - 1, self.args.year - 2]

    def memberships(self) -> DataFrame:
        store = ReportStore(self.spark, self.args.reports)
        if not store.years("memberships"):
            raise FileNotFoundError(
                f"No memberships report is stored in {store.folder}."
            )
        return store.read("memberships")

    def line_tables(self) -> tuple[LineTable, AppendTable]:
        """Return the order lines table, seeded from the input if available, and its quarantine table."""
        seed = self.table_if_any("order_lines")
        lines = order_load.open_line_table(
            self.spark, f"{self.args.output}/order_lines.parquet", seed
        )
        return lines, AppendTable(self.spark, f"{self.args.output}/refused_deliveries")

    def stream(self, name: str) -> DataFrame:
        return stream_table(
            self.spark, self.args.input, name, self.args.files_per_batch
        )

    def follow(self, job: Any, *table_names: str) -> None:
        job.start(
            *map(self.stream, table_names), self.args.progress, self.args.every
        ).awaitTermination()


def merge_and_refresh(run: _Run) -> list[str]:
    """Run the hourly job end to end: merge fetched API pages, then rebuild and export the year's reports."""
    args = run.args
    return hourly.merge_and_refresh(
        run.spark,
        run.pages(),
        args.year,
        args.input,
        args.output,
        dict(args.heading),
        args.staff_headings,
    )


def merge_and_list(run: _Run) -> None:
    """Run the renewal job end to end: merge fetched orders, then write and export the lapsed member lists."""
    renewals.merge_and_write_campaign_lists(
        run.prior_years(),
        run.args.year,
        run.pages(),
        run.table("order_docs"),
        run.args.output,
    )


def refresh_reports(run: _Run) -> list[str]:
    """Rebuild the five reports for one year; intended to run hourly."""
    return yearly_reports.refresh_reports(
        run.spark, run.args.year, run.args.input, run.args.output
    )


def backfill_reports(run: _Run) -> list[str]:
    """Backfill the five reports for all missing years."""
    args = run.args
    return yearly_reports.backfill_reports(
        run.spark, args.input, args.output, not args.replace
    )


def reports_from_pages(run: _Run) -> list[str]:
    """Rebuild the four shop reports for one year from fetched API pages."""
    return yearly_reports.refresh_from_pages(
        run.all_pages(), run.args.year, run.args.output
    )


def export_report(run: _Run) -> None:
    """Export one year of a stored report as CSV."""
    args = run.args
    store = ReportStore(run.spark, args.reports)
    store.export(
        args.report, args.year, args.output, dict(args.heading), args.staff_headings
    )


def export_year(run: _Run) -> list[str]:
    """Export a year's five reports as CSV worksheets with staff-facing column headers."""
    args = run.args
    return yearly_workbooks.export_yearly_workbooks(
        run.spark, args.year, args.input, args.output, dict(args.heading)
    )


def export_workbooks(run: _Run) -> None:
    """Export the member lists, reservations, class lists and ledgers as CSV worksheets."""
    args = run.args
    workbooks.export_workbooks(
        run.spark,
        args.workbooks,
        args.input,
        args.output,
        run.prior_years(),
        args.year,
        dict(args.heading),
    )


def lapsed_members(run: _Run) -> None:
    """Write the member lists for prior years, along with the lapsed members."""
    args = run.args
    member_lists.write_lapsed_members(
        run.table("order_docs"), run.prior_years(), args.year, args.output
    )


def load_orders(run: _Run) -> None:
    """Load order webhook deliveries into the order lines table."""
    order_load.load_deliveries(run.table("order_hooks"), *run.line_tables())


def backfill_lines(run: _Run) -> None:
    """Backfill the order lines table with lines that the order webhook missed."""
    order_load.backfill_lines(run.table("order_docs"), run.line_tables()[0])


def load_pages(run: _Run) -> None:
    """Parse one feed's API pages into a document table."""
    feed = FEEDS[run.args.feed]
    page_load.load_new_pages(run.pages(), feed, f"{run.args.output}/{feed.name}")


def load_statement(run: _Run) -> None:
    """Append new transactions from the card provider's JSON export (--input) to balance_txns."""
    transactions = read_statement(run.spark, run.args.input).dropDuplicates(["id"])
    AppendTable(run.spark, f"{run.args.output}/balance_txns.parquet").append_new(
        transactions, "id"
    )


def merge_orders(run: _Run) -> None:
    """Merge fetched orders into the nested order table."""
    orders = page_load.MergedDocuments(run.spark, run.args.output, ORDERS)
    orders.catch_up(run.pages(), seed=run.table_if_any("order_docs"))


def merge_payments(run: _Run) -> None:
    """Merge fetched payments into the nested payment table."""
    payments = page_load.MergedDocuments(run.spark, run.args.output, PAYMENTS)
    payments.catch_up(run.pages(), seed=run.table_if_any("payment_docs"))


def booking_reports(run: _Run) -> None:
    """Rebuild the booking reports from the full event log."""
    BookingReports(run.spark, run.args.output).rebuild(
        run.table("schedule_hooks"), run.table("appointments"), run.memberships()
    )


def booking_sheets(run: _Run) -> None:
    """Apply the booking events to the manually edited worksheets."""
    routed_events = route_events(
        parse_booking_events(run.table("schedule_hooks")), run.table("appointments")
    )
    inputs = (run.table("sheet_rows"), materialize(routed_events), run.memberships())
    writer = BookingReports(run.spark, run.args.output)
    writer.write_edited_sheets(*inputs)
    writer.write_workbooks(*inputs)


def follow_orders(run: _Run) -> None:
    """Stream order webhook deliveries into the order lines table."""
    OrderLoader(*run.line_tables()).run(
        run.stream("order_hooks"), run.args.progress, run.args.every
    )


def follow_bookings(run: _Run) -> None:
    """Stream booking events into the four booking reports."""
    args = run.args
    members = ReportStore(run.spark, run.args.reports).members
    if not members.exists():
        raise FileNotFoundError(f"No memberships report is stored in {args.reports}.")
    appointments = stream_table(run.spark, args.input, "appointments")
    feed = BookingFeed(run.spark, args.output, members)
    feed.run(run.stream("schedule_hooks"), appointments, args.progress, args.every)


def follow_redeliveries(run: _Run) -> None:
    """Stream deduplicated booking events into a table."""
    run.follow(CleanedEvents(run.spark, run.args.output), "schedule_hooks")


def follow_sessions(run: _Run) -> None:
    """Sessionize the event stream into a table of edit sessions per booking."""
    run.follow(EditSessions(run.spark, run.args.output), "schedule_hooks")


def follow_activity(run: _Run) -> None:
    """Aggregate the booking event stream into hourly counts."""
    run.follow(HourlyActivity(run.spark, run.args.output), "schedule_hooks")


def follow_unpaid(run: _Run) -> None:
    """Maintain a table of orders that were not paid within a day."""
    run.follow(UnpaidOrders(run.spark, run.args.output), "order_docs", "payment_docs")


def follow_memberships(run: _Run) -> None:
    """Update the memberships reports from the order stream."""
    run.follow(CurrentMemberships(run.spark, run.args.output), "order_docs")


def compact_tables(run: _Run) -> None:
    """Compact small files in all append-only tables under a directory."""
    compaction.compact_tables(run.spark, run.args.output)


def query(run: _Run) -> None:
    """Run a predefined query and show the result or save it as Parquet."""
    query_fn = get_all_queries()[run.args.name]
    parameters = {
        parameter.name: getattr(run.args, parameter.name)
        for parameter in _get_query_parameters(query_fn)
    }
    result = query_fn(run.spark, run.args.input, **parameters)
    if run.args.save_to:
        result.write.parquet(run.args.save_to)
    else:
        result.show(truncate=40)


# Maps each command to its CLI options. A command may return the names of the steps that failed.
_COMMANDS: dict[Callable[[_Run], list[str] | None], Sequence[str]] = {
    merge_and_refresh: (
        "input",
        "output",
        "year",
        "page-files",
        "staff-headings",
        "heading",
    ),
    merge_and_list: ("input", "output", "year", "prior-years", "page-files"),
    refresh_reports: ("input", "output", "year"),
    backfill_reports: ("input", "output", "replace"),
    reports_from_pages: ("input", "output", "year", "page-files"),
    export_report: ("reports", "output", "year", "report", "staff-headings", "heading"),
    export_year: ("input", "output", "year", "heading"),
    export_workbooks: (
        "input",
        "output",
        "workbooks",
        "year",
        "prior-years",
        "heading",
    ),
    lapsed_members: ("input", "output", "year", "prior-years"),
    load_orders: ("input", "output"),
    backfill_lines: ("input", "output"),
    load_pages: ("input", "output", "feed", "page-files"),
    load_statement: ("input", "output"),
    merge_orders: ("input", "output", "page-files"),
    merge_payments: ("input", "output", "page-files"),
    booking_reports: ("input", "output", "reports"),
    booking_sheets: ("input", "output", "reports"),
    follow_orders: _STREAM_OPTIONS,
    follow_bookings: (*_STREAM_OPTIONS, "reports"),
    follow_redeliveries: _STREAM_OPTIONS,
    follow_sessions: _STREAM_OPTIONS,
    follow_activity: _STREAM_OPTIONS,
    follow_unpaid: _STREAM_OPTIONS,
    follow_memberships: _STREAM_OPTIONS,
    compact_tables: ("output",),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("slipway").setLevel(args.log_level)
    failed = args.command(
        _Run(spark or build_session(f"slipway {args.command.__name__}"), args)
    )
    return 1 if failed else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slipway", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=["DEBUG", "INFO", "WARNING", "ERROR"]
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in {**_COMMANDS, query: ()}.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    _add_query_subcommands(subparsers.choices["query"])
    return parser


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per query, with an option for each query-specific parameter."""
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, query_fn in get_all_queries().items():
        subparser = subparsers.add_parser(
            name, help=query_fn.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--input", **_OPTIONS["input"])
        subparser.add_argument(
            "--save-to", help="a new folder; default: show the first rows"
        )
        for parameter in _get_query_parameters(query_fn):
            default = parameter.default
            is_list = isinstance(parameter.default, tuple)
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=type(default[0] if is_list else default),
                nargs="+" if is_list else None,
                default=default,
                help="default: %(default)r",
            )


def _get_query_parameters(
    query_fn: Callable[..., DataFrame],
) -> list[inspect.Parameter]:
    return list(inspect.signature(query_fn).parameters.values())[2:]
