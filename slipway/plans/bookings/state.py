"""Determine which bookings are live after all events, without a sequential replay.

A booking is live if its latest add follows its latest removal, and its content comes from its latest add
or update. These three max aggregates are commutative, associative and idempotent, so the same summary
handles a full rebuild, a booking with unbounded events, and a stream with late-arriving events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, max_by, when

from slipway.operators.ordered import with_opening_stock
from slipway.operators.skew import salted_join
from slipway.plans.bookings.routing import (
    ADD_ROUTES,
    EDIT_ROUTES,
    REMOVAL_ROUTES,
    UPDATE_ROUTE,
    arrival_order,
    is_routed_to,
)
from slipway.sinks.scratch import materialize_with_metric
from slipway.sources.schedule_hooks import ARRIVAL_ORDER

LESSON = "lesson"
RESERVATION = "reservation"

_ROUTES_BY_MARKER = {
    "last_add": ADD_ROUTES,
    "last_removal": REMOVAL_ROUTES,
    "last_set": (*ADD_ROUTES, UPDATE_ROUTE),
}


def summarise_bookings(routed_events: DataFrame) -> DataFrame:
    """Return each booking's latest add, removal and write (add or update) markers, with that write's fields."""
    markers = {
        name: when(is_routed_to(*routes), arrival_order())
        for name, routes in _ROUTES_BY_MARKER.items()
    }
    return combine_summaries(
        routed_events.filter(is_routed_to(*ADD_ROUTES, *EDIT_ROUTES)).withColumns(
            markers
        )
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries into one row per booking."""
    payload_columns = [
        name
        for name in summaries.columns
        if name not in ("appointment_id", *_ROUTES_BY_MARKER)
    ]
    return summaries.groupBy("appointment_id").agg(
        *(F.max(name).alias(name) for name in _ROUTES_BY_MARKER),
        *(max_by(name, "last_set").alias(name) for name in payload_columns),
    )


def filter_live_summaries(summaries: DataFrame) -> DataFrame:
    """Filter the summaries to live bookings and add their `kind`."""
    kind = when(col("has_forms"), LESSON).otherwise(RESERVATION)
    return summaries.filter(_is_after_last_removal(col("last_add"))).withColumn(
        "kind", kind
    )


def get_live_bookings(routed_events: DataFrame) -> DataFrame:
    """Return the latest add or update event of each live booking, with the booking's `kind`."""
    return filter_live_summaries(summarise_bookings(routed_events))


def booking_state(routed_events: DataFrame) -> DataFrame:
    """Return the live bookings, with the time since which each has been continuously live."""
    detail_columns = ("report_year", "email", "type_name", "datetime")
    events, event_count = materialize_with_metric(
        routed_events.filter(is_routed_to(*ADD_ROUTES, *EDIT_ROUTES)).select(
            "appointment_id",
            *ARRIVAL_ORDER,
            "route",
            "version_saved_at",
            "has_forms",
            *detail_columns,
        )
    )
    live_bookings = get_live_bookings(events)
    adds = events.filter(is_routed_to(*ADD_ROUTES)).select(
        "appointment_id", *ARRIVAL_ORDER
    )
    removals = live_bookings.select("appointment_id", "last_removal")
    live_since = (
        salted_join(adds, removals, ["appointment_id"], "inner", row_count=event_count)
        .filter(_is_after_last_removal(arrival_order()))
        .groupBy("appointment_id")
        .agg(F.min("received_at").alias("live_since"))
    )
    return live_bookings.join(live_since, "appointment_id").select(
        "appointment_id",
        "delivery_id",
        "version_saved_at",
        "live_since",
        "kind",
        *detail_columns,
    )


def count_booking_rows(routed_events: DataFrame) -> DataFrame:
    """Count the rows per booking, assuming every add appends one and every removal deletes one.

    More than one live row indicates a duplicate delivery.
    """
    delta = when(is_routed_to(*ADD_ROUTES), 1).otherwise(-1).alias("change")
    operations, operation_count = materialize_with_metric(
        routed_events.filter(is_routed_to(*ADD_ROUTES, *REMOVAL_ROUTES)).select(
            "appointment_id", *ARRIVAL_ORDER, delta
        )
    )
    is_add = col("change") == 1
    missed_removals = count_if(~is_add & (col("stock") == 0))
    return (
        with_opening_stock(
            operations,
            ["appointment_id"],
            ARRIVAL_ORDER,
            "change",
            row_count=operation_count,
        )
        .groupBy("appointment_id")
        .agg(
            count_if(is_add).alias("adds"),
            count_if(~is_add).alias("removals"),
            missed_removals.alias("missed_removals"),
            (F.sum("change") + missed_removals).alias("live_rows"),
            F.max(col("stock") + is_add.cast("int")).alias("peak_rows"),
        )
    )


def _is_after_last_removal(arrival_key: Column) -> Column:
    return arrival_key.isNotNull() & (
        isnull("last_removal") | (arrival_key > col("last_removal"))
    )
