"""Statistics on booking changes, cancellations and dues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from slipway.functions.money import to_number, total
from slipway.functions.text import worksheet_title
from slipway.functions.times import seconds_between, utc_time
from slipway.operators.ordered import running_last, with_running_aggregates
from slipway.operators.quantiles import exact_median
from slipway.operators.versions import get_earliest_records
from slipway.plans.bookings.member_status import with_member_status
from slipway.plans.bookings.routing import REMOVAL_ROUTES, arrival_order, is_routed_to
from slipway.plans.bookings.state import LESSON
from slipway.sinks.scratch import materialize

AUDITED_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "datetime",
    "end_time",
    "type_name",
    "price",
    "amount_paid",
    "paid",
)
_SECONDS_PER_HOUR = 3600


def detect_field_changes(appointments: DataFrame) -> DataFrame:
    """Return one row per appointment version and audited field whose text differs from the previous version.

    A duplicate row is compared with its identical predecessor, so it produces no changes.
    """
    versions = appointments.select("id", "saved_at", *AUDITED_FIELDS)
    previous_version = running_last(
        struct("saved_at", *AUDITED_FIELDS), includes_row=False
    )
    comparisons = [
        struct(
            lit(name).alias("field_name"),
            col("previous.saved_at").alias("previous_saved_at"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in AUDITED_FIELDS
    ]
    return (
        with_running_aggregates(
            versions, ["id"], ["saved_at"], {"previous": previous_version}
        )
        .filter(col("previous").isNotNull())
        .select(
            col("id").alias("appointment_id"), "saved_at", inline(array(*comparisons))
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def summarise_cancellation_notice(routed_events: DataFrame) -> DataFrame:
    """Summarise the time from each booking's first cancellation to its start, by year and type."""
    notice_seconds = col("notice")
    removals = routed_events.filter(is_routed_to(*REMOVAL_ROUTES))
    first_removals = get_earliest_records(removals, ["appointment_id"], arrival_order())
    notice_periods = materialize(
        first_removals.select(
            struct("report_year", "type_name").alias("group"),
            seconds_between(col("received_at"), utc_time(col("datetime"))).alias(
                "notice"
            ),
        )
    )
    counts = {
        "cancellations": F.count("*"),
        "after_start": count_if(notice_seconds < 0),
        "within_day": count_if(
            (notice_seconds >= 0) & (notice_seconds < 24 * _SECONDS_PER_HOUR)
        ),
    }
    return (
        notice_periods.groupBy("group")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(exact_median(notice_periods, ["group"], "notice"), "group")
        .select(
            "group.*",
            *counts,
            (col("median") / _SECONDS_PER_HOUR).alias("median_notice_hours"),
        )
    )


def summarise_lesson_dues(
    live_bookings: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Sum the amounts paid and due by year, class and member status. Overpayments do not offset amounts due."""
    lesson_entries = live_bookings.filter(col("kind") == LESSON).select(
        "report_year",
        worksheet_title(col("type_name")).alias("worksheet"),
        "email",
        *(
            coalesce(to_number(col(name)), lit(0)).alias(name)
            for name in ("price", "amount_paid")
        ),
    )
    amount_due = col("price") - col("amount_paid")
    return (
        with_member_status(lesson_entries, memberships)
        .groupBy("report_year", "worksheet", "member_status")
        .agg(
            F.count("*").alias("bookings"),
            total(col("price")).alias("list_total"),
            total(col("amount_paid")).alias("paid_total"),
            count_if(amount_due > 0).alias("owing_bookings"),
            total(when(amount_due > 0, amount_due)).alias("due_total"),
        )
    )
