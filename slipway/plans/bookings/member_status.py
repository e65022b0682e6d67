"""Member status lookup for bookings.

A customer is a member if their email address exactly matches any cell of that year's memberships
report, so secondary members are included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from slipway.functions.logic import is_true
from slipway.functions.text import is_filled
from slipway.functions.times import start_of_hour
from slipway.operators.prefilter import MOST_BROADCAST_ROWS, prefilter
from slipway.operators.skew import salted_join
from slipway.plans.bookings.routing import (
    IGNORED,
    NO_APPOINTMENT,
    booking_year,
    is_routed_to,
)
from slipway.plans.shop.reports import MEMBERSHIP_COLUMNS, on_memberships_report
from slipway.sinks.scratch import materialize_with_metric

_JOIN_KEY = ("report_year", "email")


def with_member_status(
    df: DataFrame, memberships: DataFrame, columns: Sequence[str] = MEMBERSHIP_COLUMNS
) -> DataFrame:
    """Add `member_status` by `report_year` and `email`, searching the `columns` present in `memberships`."""
    joined = _lookup_membership(
        df, memberships.drop(*set(MEMBERSHIP_COLUMNS).difference(columns)), lit(True)
    )
    return joined.withColumn("member_status", _status_label(col("found"))).drop("found")


def build_member_lookup(memberships: DataFrame) -> DataFrame:
    """Return the distinct non-empty cell values per `report_year` as `email`, since any cell can match."""
    cells = memberships.select(
        "report_year", explode(array(*MEMBERSHIP_COLUMNS)).alias("email")
    )
    return cells.filter(is_filled(col("email"))).distinct()


def with_status_from_lookup(
    df: DataFrame, member_lookup: DataFrame, row_count: int | None = None
) -> DataFrame:
    """Add `member_status` using the output of `build_member_lookup`, or the subset of it relevant to `df`."""
    joined = salted_join(
        df, member_lookup.withColumn("found", lit(True)), _JOIN_KEY, row_count=row_count
    )
    return joined.withColumn("member_status", _status_label(col("found"))).drop("found")


def get_appointment_statuses(
    appointments: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return the member status of every appointment version."""
    versions = appointments.select(
        col("id").alias("appointment_id"),
        "saved_at",
        "email",
        booking_year().alias("report_year"),
    )
    return with_member_status(versions.distinct(), memberships)


def get_status_as_of_event(routed_events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each event's point-in-time member status, given that reports refresh from orders on the hour.

    `joined_later` flags customers who were treated as non-members at the time but are now on the report.
    """
    events = routed_events.filter(~is_routed_to(NO_APPOINTMENT, IGNORED)).select(
        "delivery_id", "appointment_id", *_JOIN_KEY, "received_at"
    )
    memberships = orders.filter(on_memberships_report(None))
    member_since = col("found")
    refreshed_at = start_of_hour(col("received_at"))
    return _lookup_membership(events, memberships, col("created_on")).select(
        "delivery_id",
        "appointment_id",
        *_JOIN_KEY,
        member_since.alias("member_since"),
        _status_label(member_since < refreshed_at).alias("status_then"),
        is_true(member_since >= refreshed_at).alias("joined_later"),
    )


def _lookup_membership(
    df: DataFrame, memberships: DataFrame, value: Column
) -> DataFrame:
    """Add `found`: the minimum `value` across the report rows that match each row's year and email."""
    email = col("email")
    is_malformed = is_filled(email) & ~email.contains("@")
    year = col("report_year")
    df, (row_count, malformed_count, min_year, max_year) = materialize_with_metric(
        df, struct(count("*"), count_if(is_malformed), F.min(year), F.max(year))
    )
    columns = [name for name in MEMBERSHIP_COLUMNS if name in memberships.columns]
    memberships = memberships.filter(year.between(min_year, max_year))
    # Most cells are names, streets and phone numbers, so prefilter to avoid shuffling them. Small inputs
    # filter on the exact email; large inputs collapse all values containing '@' into one filter key.
    if row_count <= MOST_BROADCAST_ROWS:
        filter_key, filter_key_count = email, row_count
    else:
        filter_key = when(email.contains("@"), "@").otherwise(email)
        filter_key_count = malformed_count + 1
    keys_df = df.filter(is_filled(email)).select(filter_key.alias("sought")).distinct()
    cells = memberships.select(
        "report_year", value.alias("found"), explode(array(*columns)).alias("email")
    ).filter(is_filled(email))
    candidates = prefilter(
        cells.withColumn("sought", filter_key), keys_df, ["sought"], filter_key_count
    )
    member_lookup = candidates.groupBy(*_JOIN_KEY).agg(F.min("found").alias("found"))
    return salted_join(df, member_lookup, _JOIN_KEY, row_count=row_count)


def _status_label(is_member: Column) -> Column:
    return when(is_member, "Member").otherwise("Non-Member")
