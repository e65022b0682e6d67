"""Reconcile the worksheets against the live bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull

from slipway.functions.arrays import first_element
from slipway.functions.logic import first_matching_case
from slipway.plans.bookings.routing import ADD_ROUTES, is_routed_to
from slipway.plans.bookings.sheet_steps import BOOKING_WORKBOOKS
from slipway.plans.bookings.state import get_live_bookings


def find_sheet_discrepancies(
    workbooks: DataFrame, routed_events: DataFrame
) -> DataFrame:
    """Find bookings added by the feed that are incorrect in the `replay_workbooks` output, for staff to fix.

    The `issue` is 'canceled_but_listed', 'missing', 'duplicated' or 'wrong_year'.
    """
    sheet_bookings = (
        workbooks.filter(col("workbook").isin(*BOOKING_WORKBOOKS) & (col("row_no") > 1))
        .groupBy(first_element(col("cells")).alias("appointment_id"))
        .agg(count("*").alias("sheet_rows"), F.min("report_year").alias("sheet_year"))
    )
    issue = first_matching_case(
        {
            "canceled_but_listed": isnull("report_year") & (col("sheet_rows") > 0),
            "missing": isnotnull("report_year") & (col("sheet_rows") == 0),
            "duplicated": col("sheet_rows") > 1,
            "wrong_year": col("sheet_year") != col("report_year"),
        }
    )
    added_ids = (
        routed_events.filter(is_routed_to(*ADD_ROUTES))
        .select("appointment_id")
        .distinct()
    )
    live_bookings = get_live_bookings(routed_events).select(
        "appointment_id", "report_year"
    )
    return (
        added_ids.join(live_bookings, "appointment_id", "left")
        .join(sheet_bookings, "appointment_id", "left")
        .fillna({"sheet_rows": 0})
        .withColumn("issue", issue)
        .filter(col("issue").isNotNull())
    )
