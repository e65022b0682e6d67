"""The four booking reports: reservations, lessons, transactions per class, and the ledger.

Member status is looked up in `memberships`. If that is omitted, the input must have a `member_status` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    posexplode_outer,
    sort_array,
    transform,
)

from slipway.functions.arrays import coalesce_to_empty
from slipway.functions.forms import flatten_booking_answers
from slipway.functions.money import dollar_text
from slipway.functions.text import full_name, worksheet_title
from slipway.operators.skew import salted_join
from slipway.plans.bookings.member_status import with_member_status
from slipway.plans.bookings.routing import TRANSACTION_ROUTES, is_routed_to
from slipway.plans.bookings.state import LESSON, RESERVATION
from slipway.sinks.scratch import materialize_with_metric

RESERVATIONS_SHEET = "Reservations"
LEDGER_SHEET = "All Transactions"
SHEET_KEY = ("report_year", "worksheet")
PERSON_COLUMNS = ("name", "email", "phone")
PAYMENT_COLUMNS = ("order_placed", "list_price", "amount_paid", "paid", "member_status")


def reservations(
    live_bookings: DataFrame, memberships: DataFrame | None = None
) -> DataFrame:
    """Return the live boat and dock reservations, each with the `delivery_id` of its latest add or update."""
    return _with_status(
        live_bookings.filter(col("kind") == RESERVATION),
        memberships,
        "delivery_id",
        "appointment_id",
        "report_year",
        *_person_columns(),
        col("date_text").alias("date_requested"),
        col("start_time").alias("time_in"),
        col("end_time").alias("time_out"),
        "type_name",
    )


def lessons(live_bookings: DataFrame) -> DataFrame:
    """Return the live lesson and race entries, each with its form answers as an array."""
    return live_bookings.filter(col("kind") == LESSON).select(
        "delivery_id",
        "appointment_id",
        "report_year",
        worksheet_title(col("type_name")).alias("worksheet"),
        *_person_columns(),
        col("date_text").alias("date_requested"),
        flatten_booking_answers(col("forms")).alias("form"),
    )


def build_lessons_long(lesson_entries: DataFrame) -> DataFrame:
    """Explode the output of `lessons` to one row per answer. An entry without answers gets one row, numbered 0."""
    return lesson_entries.select(
        "*", posexplode_outer("form").alias("at", "element")
    ).select(
        "delivery_id",
        "appointment_id",
        coalesce(col("at") + 1, lit(0)).alias("answer_no"),
        *SHEET_KEY,
        *PERSON_COLUMNS,
        "date_requested",
        col("element.name").alias("question"),
        col("element.value").alias("answer"),
    )


def build_lessons_wide(lesson_entries: DataFrame) -> DataFrame:
    """Return each entry from `lessons` with its worksheet's sorted `questions` and its first answer to each."""
    lesson_entries, entry_count = materialize_with_metric(lesson_entries)
    sheet_questions = (
        lesson_entries.select(*SHEET_KEY, explode("form.name").alias("question"))
        .groupBy(*SHEET_KEY)
        .agg(sort_array(collect_set("question")).alias("questions"))
    )

    def get_first_answer(question: Column) -> Column:
        position = array_position(col("form.name"), question).cast("int")
        return get("form", position - 1)["value"]

    questions = coalesce_to_empty(col("questions"))
    return salted_join(
        lesson_entries,
        sheet_questions,
        SHEET_KEY,
        nulls_match=True,
        row_count=entry_count,
    ).select(
        "appointment_id",
        *SHEET_KEY,
        *PERSON_COLUMNS,
        "date_requested",
        questions.alias("questions"),
        transform(questions, get_first_answer).alias("answers"),
    )


def build_transactions(
    routed_events: DataFrame, memberships: DataFrame | None = None
) -> DataFrame:
    """Return one row per completed order or canceled lesson, whether or not the booking was live."""
    return _with_status(
        routed_events.filter(is_routed_to(*TRANSACTION_ROUTES)),
        memberships,
        "delivery_id",
        "received_at",
        "report_year",
        worksheet_title(col("type_name")).alias("worksheet"),
        "appointment_id",
        *_person_columns(),
        "type_name",
        col("date_text").alias("order_placed"),
        dollar_text(col("price")).alias("list_price"),
        dollar_text(col("amount_paid")).alias("amount_paid"),
        "paid",
    )


def build_class_transactions(transactions: DataFrame) -> DataFrame:
    """Select the per-class worksheet columns from the output of `build_transactions`."""
    return transactions.select(
        "delivery_id", *SHEET_KEY, "appointment_id", *PERSON_COLUMNS, *PAYMENT_COLUMNS
    )


def ledger(transactions: DataFrame) -> DataFrame:
    """Select the yearly ledger columns from the output of `build_transactions`."""
    return transactions.select(
        "delivery_id",
        "report_year",
        "appointment_id",
        *PERSON_COLUMNS,
        "type_name",
        *PAYMENT_COLUMNS,
    )


def _with_status(
    df: DataFrame, memberships: DataFrame | None, *columns: Column | str
) -> DataFrame:
    if memberships is None:
        return df.select(*columns, "member_status")
    return with_member_status(df.select(*columns), memberships)


def _person_columns() -> list[Column]:
    name = full_name(col("first_name"), col("last_name"))
    return [name.alias("name"), col("email"), col("phone")]
