"""Format reports as worksheet rows with `report_year`, `worksheet`, `header` and `cells` columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
)

from slipway.plans.bookings import headers
from slipway.plans.bookings.reports import (
    LEDGER_SHEET,
    PAYMENT_COLUMNS,
    PERSON_COLUMNS,
    RESERVATIONS_SHEET,
)
from slipway.plans.members.cohorts import COHORT_COLUMNS

_IDENTITY_COLUMNS = ("appointment_id", *PERSON_COLUMNS)
# Overrides for staff-facing yearly report headings that can't be derived from the column name.
_SHOP_HEADINGS = {"order_number": "Order No", "photo_ok": "Child Photo Approved"}
_HOUSEHOLD_HEADINGS = {
    **_SHOP_HEADINGS,
    "name": "Primary Name",
    "email": "Primary Email",
}
_MOORING_HEADINGS = {
    **_SHOP_HEADINGS,
    "home_phone": "Phone",
    "mooring_location": "Row",
    "mooring_color": "Color / Position",
    "mooring_services": "Services",
}
_MONEY_HEADINGS = {
    "email": "Customer Email",
    "discount": "Discounts",
    "card_type": "Credit Card Type",
    "txn_type": "Type",
}
_HEADINGS_BY_REPORT = {
    "orders": _HOUSEHOLD_HEADINGS,
    "memberships": _HOUSEHOLD_HEADINGS,
    "moorings": _MOORING_HEADINGS,
    "payments": _MONEY_HEADINGS,
    "balance": _MONEY_HEADINGS,
}


def get_report_headings(report: str, columns: Sequence[str]) -> dict[str, str]:
    """Map a yearly report's columns to display headings, such as 'Home Phone' or 'Child #1 DOB'."""

    def format_heading(column: str) -> str:
        return (
            re.sub(r"\Achild(\d)", r"child #\1", column)
            .replace("_", " ")
            .title()
            .replace("Dob", "DOB")
        )

    return {
        column: _HEADINGS_BY_REPORT[report].get(column, format_heading(column))
        for column in columns
    }


def as_cells(columns: Sequence[str]) -> Column:
    """Return the column values as a string array, replacing nulls with empty strings."""
    return array(*(coalesce(col(name).cast("string"), lit("")) for name in columns))


def with_headings(df: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Replace values in the `header` array using `headings`, leaving unmapped values unchanged."""
    if not headings:
        return df
    replacements = map_from_arrays(lit(list(headings)), lit(list(headings.values())))
    header = transform(
        "header",
        lambda heading: coalesce(try_element_at(replacements, heading), heading),
    )
    return df.withColumn("header", header)


def format_member_lists(members_by_title: Mapping[str, DataFrame]) -> DataFrame:
    """Format cohort member lists as one worksheet per title, with a null `report_year`."""
    header = lit(list(get_report_headings("memberships", COHORT_COLUMNS).values()))
    null_year = lit(None).cast("int").alias("report_year")
    sheets = (
        members.select(
            null_year, *_sheet_row_columns(lit(title), header, as_cells(COHORT_COLUMNS))
        )
        for title, members in members_by_title.items()
    )
    return reduce(DataFrame.union, sheets)


def reservations(report: DataFrame) -> DataFrame:
    """Format the reservations report as one worksheet per year."""
    cells = as_cells(
        [
            *_IDENTITY_COLUMNS,
            "date_requested",
            "time_in",
            "time_out",
            "type_name",
            "member_status",
        ]
    )
    return report.select(
        "report_year",
        *_sheet_row_columns(
            lit(RESERVATIONS_SHEET), lit(headers.RESERVATION_HEADER), cells
        ),
    )


def format_class_lists(entries: DataFrame) -> DataFrame:
    """Format `build_lessons_wide` output as one worksheet per year and class, with a column per question."""
    header = concat(lit(headers.LESSON_HEADER), "questions")
    cells = concat(as_cells([*_IDENTITY_COLUMNS, "date_requested"]), "answers")
    return entries.select(
        "report_year", *_sheet_row_columns(col("worksheet"), header, cells)
    )


def format_transactions(transactions: DataFrame) -> DataFrame:
    """Emit two rows per transaction: one for its class worksheet and one for the yearly ledger."""
    class_cells, ledger_cells = (
        as_cells([*_IDENTITY_COLUMNS, *extra, *PAYMENT_COLUMNS])
        for extra in ([], ["type_name"])
    )
    class_row = _sheet_row_columns(
        col("worksheet"), lit(headers.CLASS_TRANSACTION_HEADER), class_cells
    )
    ledger_row = _sheet_row_columns(
        lit(LEDGER_SHEET), lit(headers.LEDGER_HEADER), ledger_cells
    )
    return transactions.select(
        "report_year", inline(array(struct(*class_row), struct(*ledger_row)))
    )


def _sheet_row_columns(
    worksheet: Column, header: Column, cells: Column
) -> list[Column]:
    return [worksheet.alias("worksheet"), header.alias("header"), cells.alias("cells")]
