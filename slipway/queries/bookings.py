"""Queries for the booking feed and its downstream reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs.booking_reports import BookingReports
from slipway.jobs.report_store import ReportStore
from slipway.jobs.workbooks import WORKBOOKS, export_workbooks, read_workbooks
from slipway.plans.bookings import (
    member_status,
    reports,
    routing,
    sheet_audit,
    sheet_edits,
    sheet_replay,
    state,
    statistics,
    usage,
)
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import memberships_report
from slipway.queries.defaults import CAMPAIGN_PRIOR_YEARS, CAMPAIGN_YEAR
from slipway.sinks.scratch import materialize, scratch_folder
from slipway.sources.schedule_hooks import parse_booking_events
from slipway.sources.tables import read_table


def schedule_hooks_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode booking webhook envelopes and quarantine malformed ones."""
    return _create_scratch_reports(spark).decode(
        read_table(spark, data_dir, "schedule_hooks")
    )


def schedule_events_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking event with its matched appointment version and route."""
    return _load_routed_events(spark, data_dir).select(
        "delivery_id",
        "received_at",
        "appointment_id",
        "action",
        "version_saved_at",
        "report_year",
        "route",
    )


def schedule_ignored_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ignored booking actions to detect when the upstream service adds or renames one."""
    return routing.summarise_ignored_actions(_load_routed_events(spark, data_dir))


def booking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings that remain active after applying all events."""
    return state.booking_state(_load_routed_events(spark, data_dir))


def booking_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remaining rows per booking, assuming each add appends a row and each removal deletes one."""
    return state.count_booking_rows(_load_routed_events(spark, data_dir))


def member_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the memberships report for all years and look up each appointment version's member status."""
    store = ReportStore(spark, scratch_folder(spark))
    store.replace("memberships", _load_memberships(spark, data_dir))
    appointments = read_table(spark, data_dir, "appointments")
    return member_status.get_appointment_statuses(
        appointments, store.read("memberships")
    )


def member_status_at_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member status as of each event and identify customers who joined later."""
    orders = enrich_orders(read_table(spark, data_dir, "order_docs"))
    return member_status.get_status_as_of_event(
        _load_routed_events(spark, data_dir), orders
    )


def reservations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active boat and dock reservations for all years, with member status."""
    return _create_scratch_reports(spark).write_reservations(
        _load_live_bookings(spark, data_dir), _load_memberships(spark, data_dir)
    )


def lessons_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active lesson and race entries by year and class, with all form answers."""
    return _create_scratch_reports(spark).write_lessons(
        _load_live_bookings(spark, data_dir)
    )


def lesson_sheets_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table per class and year with a column per question, and return the entries."""
    return _create_scratch_reports(spark).write_lesson_sheets(
        _load_live_bookings(spark, data_dir)
    )


def lesson_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders and canceled lessons, with one worksheet per class and year."""
    return _create_scratch_reports(spark).write_lesson_transactions(
        _load_transactions(spark, data_dir)
    )


def transactions_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the append-only ledger of each year's booking transactions."""
    return _create_scratch_reports(spark).write_ledger(
        _load_transactions(spark, data_dir)
    )


def workbooks_csv_export(
    spark: SparkSession,
    data_dir: str,
    workbooks: Sequence[str] = WORKBOOKS,
    prior_years: Sequence[int] = CAMPAIGN_PRIOR_YEARS,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Export the member lists, reservations, class lists and ledgers as CSV, and read the files back."""
    output_dir = scratch_folder(spark)
    export_workbooks(spark, workbooks, data_dir, output_dir, prior_years, year)
    return read_workbooks(spark, workbooks, output_dir)


def sheet_row_locate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the target worksheet row for each booking change or cancellation."""
    return sheet_edits.find_target_rows(
        read_table(spark, data_dir, "sheet_rows"), _load_routed_events(spark, data_dir)
    )


def sheet_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all booking changes and cancellations into the manually edited worksheets."""
    sheets = _create_scratch_reports(spark).write_edited_sheets(
        read_table(spark, data_dir, "sheet_rows"),
        _load_routed_events(spark, data_dir),
        _load_memberships(spark, data_dir),
    )
    return sheets.drop("tab_no")


def sheets_exact_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all events to reproduce each booking workbook exactly, including headers and duplicate rows."""
    return _create_scratch_reports(spark).write_workbooks(
        read_table(spark, data_dir, "sheet_rows"),
        materialize(_load_routed_events(spark, data_dir)),
        _load_memberships(spark, data_dir),
    )


def sheet_ghost_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find worksheet bookings that are duplicated, in the wrong year or still listed after cancellation."""
    routed_events = materialize(_load_routed_events(spark, data_dir))
    workbooks = sheet_replay.replay_workbooks(
        read_table(spark, data_dir, "sheet_rows"),
        routed_events,
        _load_memberships(spark, data_dir),
    )
    return sheet_audit.find_sheet_discrepancies(workbooks, routed_events)


def appointment_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect field changes between consecutive appointment versions."""
    return statistics.detect_field_changes(read_table(spark, data_dir, "appointments"))


def reservation_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent reservations per day and boat or berth type."""
    live_bookings = _load_live_bookings(spark, data_dir)
    return usage.compute_peak_load(
        live_bookings.filter(live_bookings["kind"] == state.RESERVATION)
    )


def overlapping_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active bookings that overlap in time and share an email address."""
    return usage.find_overlapping_bookings(_load_live_bookings(spark, data_dir))


def cancellation_notice_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cancellation notice periods by booking type and year."""
    return statistics.summarise_cancellation_notice(
        _load_routed_events(spark, data_dir)
    )


def lesson_dues_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise paid and outstanding amounts by class and member status."""
    return statistics.summarise_lesson_dues(
        _load_live_bookings(spark, data_dir), _load_memberships(spark, data_dir)
    )


def _load_routed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = parse_booking_events(read_table(spark, data_dir, "schedule_hooks"))
    return routing.route_events(events, read_table(spark, data_dir, "appointments"))


def _load_live_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return state.get_live_bookings(_load_routed_events(spark, data_dir))


def _load_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return memberships_report(enrich_orders(read_table(spark, data_dir, "order_docs")))


def _load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.build_transactions(
        _load_routed_events(spark, data_dir), _load_memberships(spark, data_dir)
    )


def _create_scratch_reports(spark: SparkSession) -> BookingReports:
    return BookingReports(spark, scratch_folder(spark))
