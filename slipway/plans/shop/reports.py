"""Yearly orders, memberships and moorings reports.

Each report takes the output of `enrich_orders` and returns one row per stored document, including
duplicates and older versions, with `report_year` as the first column. If no year is given, all
years are included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from slipway.catalog import FormLabel
from slipway.plans.shop.fold import in_report_years

CHILD_NUMBERS = range(1, len(FormLabel.CHILDREN) + 1)

_IDENTITY_COLUMNS = ("order_number", "name", "email")
_PLAN_COLUMNS = ("secondary_name", "secondary_email", "membership_type", "renewal_type")
_HOUSEHOLD_COLUMNS = (
    "home_address",
    "home_phone",
    "cell_phone",
    "emergency_contact",
    "emergency_phone",
    *(
        f"child{number}_{detail}"
        for number in CHILD_NUMBERS
        for detail in ("name", "dob")
    ),
    "photo_ok",
)
_BOAT_COLUMNS = (
    "mooring_location",
    "mooring_color",
    "boat_type",
    "boat_color",
    "town_permit_no",
    "mooring_services",
)

MEMBERSHIP_COLUMNS = (*_IDENTITY_COLUMNS, *_PLAN_COLUMNS, *_HOUSEHOLD_COLUMNS)
MOORING_COLUMNS = (*_IDENTITY_COLUMNS, "home_phone", *_BOAT_COLUMNS)
ORDER_COLUMNS = (
    *_IDENTITY_COLUMNS,
    *_PLAN_COLUMNS,
    "fulfillment",
    "price",
    "discount",
    *_HOUSEHOLD_COLUMNS,
    *_BOAT_COLUMNS,
)


def on_memberships_report(*years: int | None) -> Column:
    """Return a predicate matching enriched orders in the memberships report for the given years."""
    return in_report_years(*years) & col("membership_type").isNotNull()


def memberships_report(orders: DataFrame, year: int | None = None) -> DataFrame:
    """Return membership orders with household details, children and photo consent."""
    return orders.filter(on_memberships_report(year)).select(
        "report_year", *MEMBERSHIP_COLUMNS
    )


def moorings_report(orders: DataFrame, year: int | None = None) -> DataFrame:
    """Return mooring orders with the location, boat details and mooring service flag."""
    mooring_orders = orders.filter(
        in_report_years(year) & col("mooring_location").isNotNull()
    )
    return mooring_orders.select("report_year", *MOORING_COLUMNS)


def orders_report(orders: DataFrame, year: int | None = None) -> DataFrame:
    """Return all membership and mooring orders with the columns of both reports and the price."""
    return select_reported_orders(orders, year).select("report_year", *ORDER_COLUMNS)


def select_reported_orders(orders: DataFrame, year: int | None = None) -> DataFrame:
    """Select only the rows and columns the three reports need, so they can share one input."""
    reported_orders = orders.filter(in_report_years(year) & col("is_reported"))
    return reported_orders.select(
        "report_year", "modified_on", "is_reported", *ORDER_COLUMNS
    )
