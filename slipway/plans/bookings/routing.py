"""Join booking events to their appointments and assign each event a route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, year

from slipway.functions.arrays import length
from slipway.functions.logic import first_matching_case
from slipway.functions.times import written_time
from slipway.operators.asof import asof_join
from slipway.sources.schedule_hooks import ARRIVAL_ORDER

ADD_ROUTES = ("add_lesson", "add_reservation")
UPDATE_ROUTE = "update"
REMOVAL_ROUTES = ("remove_and_ledger", "remove")
EDIT_ROUTES = (UPDATE_ROUTE, *REMOVAL_ROUTES)
TRANSACTION_ROUTES = ("ledger", "remove_and_ledger")
NO_APPOINTMENT = "no_appointment"
IGNORED = "ignored"


def arrival_order() -> Column:
    """Return a sort key that orders events by arrival."""
    return struct(*ARRIVAL_ORDER)


def is_routed_to(*routes: str) -> Column:
    """Return whether an event from `route_events` has one of the given routes."""
    return col("route").isin(*routes)


def booking_year() -> Column:
    """Extract the year as written in an appointment's `datetime`, or null if the timestamp is invalid."""
    return year(written_time(col("datetime")))


def route_events(events: DataFrame, appointments: DataFrame) -> DataFrame:
    """Join each event from `parse_booking_events` to its appointment as of arrival, and add a `route`.

    Appointments with forms are lessons and races; those without are reservations. A canceled
    lesson is both removed and recorded in the ledger.
    """
    versions = appointments.withColumnsRenamed(
        {"id": "appointment_id", "saved_at": "version_saved_at"}
    ).withColumns(
        {"report_year": booking_year(), "has_forms": length(col("forms")) > 0}
    )
    action = col("action")
    has_forms = col("has_forms")
    route = first_matching_case(
        {
            NO_APPOINTMENT: col("report_year").isNull(),
            "add_lesson": (action == "scheduled") & has_forms,
            "add_reservation": action == "scheduled",
            UPDATE_ROUTE: action.isin("rescheduled", "changed"),
            "remove_and_ledger": (action == "canceled") & has_forms,
            "remove": action == "canceled",
            "ledger": action == "order.completed",
        },
        otherwise=IGNORED,
    )
    enriched_events = asof_join(
        events, versions, ["appointment_id"], "received_at", "version_saved_at"
    )
    return enriched_events.withColumn("route", route)


def summarise_ignored_actions(routed_events: DataFrame) -> DataFrame:
    """Return the delivery count and the first and last arrival times of each unrecognised action."""
    return (
        routed_events.filter(is_routed_to(IGNORED))
        .groupBy("action")
        .agg(
            count("*").alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
