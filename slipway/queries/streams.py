"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs.member_index import MemberIndex
from slipway.jobs.order_load import open_line_table
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import memberships_report
from slipway.sinks.scratch import scratch_folder
from slipway.sinks.tables import AppendTable
from slipway.sources.tables import read_table, stream_table
from slipway.streaming.booking_activity import HourlyActivity
from slipway.streaming.booking_feed import BookingFeed
from slipway.streaming.booking_sessions import CleanedEvents, EditSessions
from slipway.streaming.memberships import CurrentMemberships
from slipway.streaming.order_load import OrderLoader
from slipway.streaming.unpaid_orders import UnpaidOrders


def order_lines_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order webhook deliveries into a copy of the flat table and return the appended lines."""
    table = open_line_table(
        spark, scratch_folder(spark), read_table(spark, data_dir, "order_lines")
    )
    job = OrderLoader(table, quarantine=AppendTable(spark, scratch_folder(spark)))
    job.catch_up(stream_table(spark, data_dir, "order_hooks"), scratch_folder(spark))
    return job.read().select(
        "id",
        "delivery_id",
        "received_at",
        "order_number",
        "created_on",
        "customer_email",
        "product_name",
        "quantity",
        "unit_price_paid",
        "grand_total",
    )


def schedule_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream booking events into the four booking reports and return their rows."""
    member_index = MemberIndex(spark, scratch_folder(spark))
    member_index.refresh(
        memberships_report(enrich_orders(read_table(spark, data_dir, "order_docs")))
    )
    job = BookingFeed(spark, scratch_folder(spark), member_index)
    schedule_hooks, appointments = (
        stream_table(spark, data_dir, name)
        for name in ("schedule_hooks", "appointments")
    )
    job.run(schedule_hooks, appointments, scratch_folder(spark))
    return job.read()


def schedule_redelivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate booking events that were redelivered within ten minutes."""
    job = CleanedEvents(spark, scratch_folder(spark))
    job.start(
        stream_table(spark, data_dir, "schedule_hooks"), scratch_folder(spark)
    ).awaitTermination()
    return job.read()


def booking_edit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each booking's events using a 30-minute inactivity gap."""
    job = EditSessions(spark, scratch_folder(spark))
    job.start(
        stream_table(spark, data_dir, "schedule_hooks"), scratch_folder(spark)
    ).awaitTermination()
    return job.read()


def schedule_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, rejected deliveries and affected bookings per hour in the booking feed."""
    job = HourlyActivity(spark, scratch_folder(spark))
    job.start(
        stream_table(spark, data_dir, "schedule_hooks"), scratch_folder(spark)
    ).awaitTermination()
    return job.read()


def unpaid_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no matching payment within one day."""
    job = UnpaidOrders(spark, scratch_folder(spark))
    job.start(
        stream_table(spark, data_dir, "order_docs"),
        stream_table(spark, data_dir, "payment_docs"),
        scratch_folder(spark),
    ).awaitTermination()
    return job.read()


def current_memberships_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the memberships reports for all years from the latest version of each order."""
    job = CurrentMemberships(spark, scratch_folder(spark))
    job.start(
        stream_table(spark, data_dir, "order_docs"), scratch_folder(spark)
    ).awaitTermination()
    return job.read()
