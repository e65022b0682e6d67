"""Build a change log of all workbook operations, with a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from slipway.functions.arrays import first_element
from slipway.plans.bookings.headers import (
    CLASS_TRANSACTION_HEADER,
    LEDGER_HEADER,
    LESSON_HEADER,
    RESERVATION_HEADER,
)
from slipway.plans.bookings.reports import (
    LEDGER_SHEET,
    PAYMENT_COLUMNS,
    PERSON_COLUMNS,
    RESERVATIONS_SHEET,
    build_transactions,
)
from slipway.plans.bookings.routing import (
    ADD_ROUTES,
    EDIT_ROUTES,
    REMOVAL_ROUTES,
    is_routed_to,
)
from slipway.plans.bookings.sheet_edits import (
    BOOKING_KEY,
    LESSONS_WORKBOOK,
    with_event_cells,
)

WATERFRONT_WORKBOOK = "waterfront"
TRANSACTIONS_WORKBOOK = "transactions"
BOOKING_WORKBOOKS = (WATERFRONT_WORKBOOK, LESSONS_WORKBOOK)

# Operation types for the `intent` column, encoded as the row count delta.
APPEND, OVERWRITE, DELETE = 1, 0, -1


def build_workbook_steps(
    sheet_rows: DataFrame, routed_events: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Union the existing rows, booking events and transactions into one change log.

    Each step has a unique sequence key (`turn`), a booking key, `cells` and an operation type (`intent`).
    Only appends have a `workbook`, a `worksheet` and the `header` to use if they create that worksheet.
    """
    return (
        _build_booking_steps(routed_events, memberships)
        .unionByName(_build_transaction_steps(routed_events, memberships))
        .unionByName(_build_existing_row_steps(sheet_rows))
    )


def _sequence_key(timestamp: Column, sequence_no: Column, part_no: Column) -> Column:
    """Build a step's `turn` sort key. Existing rows have a null timestamp, so they sort first."""
    return struct(
        timestamp.cast("timestamp_ntz").alias("time"),
        sequence_no.cast("long").alias("number"),
        part_no.cast("long").alias("part"),
    ).alias("turn")


def _build_existing_row_steps(sheet_rows: DataFrame) -> DataFrame:
    is_lessons = col("workbook") == LESSONS_WORKBOOK
    return sheet_rows.select(
        "workbook",
        "report_year",
        "worksheet",
        first_element(col("cells")).alias("appointment_id"),
        _sequence_key(lit(None), col("tab_no"), col("row_id")),
        lit(APPEND).alias("intent"),
        "cells",
        when(is_lessons, lit(LESSON_HEADER))
        .otherwise(lit(RESERVATION_HEADER))
        .alias("header"),
    )


def _build_booking_steps(routed_events: DataFrame, memberships: DataFrame) -> DataFrame:
    def choose_by_add_route(
        lesson_value: Column | str, reservation_value: Column | str
    ) -> Column:
        return when(is_routed_to("add_lesson"), lesson_value).when(
            is_routed_to("add_reservation"), reservation_value
        )

    operation_type = (
        when(is_routed_to(*ADD_ROUTES), APPEND)
        .when(is_routed_to(*REMOVAL_ROUTES), DELETE)
        .otherwise(OVERWRITE)
    )
    lesson_header = concat(lit(LESSON_HEADER), "questions")
    return with_event_cells(
        routed_events.filter(is_routed_to(*ADD_ROUTES, *EDIT_ROUTES)), memberships
    ).select(
        choose_by_add_route(LESSONS_WORKBOOK, WATERFRONT_WORKBOOK).alias("workbook"),
        choose_by_add_route(col("worksheet"), RESERVATIONS_SHEET).alias("worksheet"),
        *BOOKING_KEY,
        _sequence_key(col("received_at"), col("delivery_id"), lit(0)),
        operation_type.alias("intent"),
        "cells",
        choose_by_add_route(lesson_header, lit(RESERVATION_HEADER)).alias("header"),
    )


def _build_transaction_steps(
    routed_events: DataFrame, memberships: DataFrame
) -> DataFrame:
    def build_step(
        part_no: int, worksheet: Column, header: list[str], *extra_columns: str
    ) -> Column:
        common_columns = ("appointment_id", *PERSON_COLUMNS)
        return struct(
            worksheet.alias("worksheet"),
            _sequence_key(col("received_at"), col("delivery_id"), lit(part_no)),
            array(*common_columns, *extra_columns, *PAYMENT_COLUMNS).alias("cells"),
            lit(header).alias("header"),
        )

    steps = array(
        build_step(1, col("worksheet"), CLASS_TRANSACTION_HEADER),
        build_step(2, lit(LEDGER_SHEET), LEDGER_HEADER, "type_name"),
    )
    return build_transactions(routed_events, memberships).select(
        lit(TRANSACTIONS_WORKBOOK).alias("workbook"),
        *BOOKING_KEY,
        lit(APPEND).alias("intent"),
        inline(steps),
    )
