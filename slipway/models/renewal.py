"""Predict membership renewals from the renewal history of previous years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, exists, lead, log1p, row_number

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.functions.logic import is_true
from slipway.functions.text import is_filled, contains_any, normalised
from slipway.functions.times import start_of_year
from slipway.models.logistic import fit_logistic_regression
from slipway.plans.current import get_original_appointments, get_current_orders
from slipway.plans.members.history import get_plan_orders
from slipway.plans.shop.fold import enrich_orders
from slipway.sinks.scratch import materialize


def predict_renewals(
    order_docs: DataFrame,
    appointments: DataFrame,
    year: int,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Predict `renewal_probability` for each member in `year`, using the data available at year end.

    `renewed` is the actual outcome according to the available orders. It is for evaluation only and
    does not affect the prediction.
    """
    year_end = start_of_year(year + 1)
    history = materialize(
        _aggregate_member_years(
            order_docs.filter(col("created_on") < year_end),
            appointments.filter(col("saved_at") < year_end),
            catalog,
        )
    )
    member_year = col("member_year")
    probability = fit_logistic_regression(
        history.filter(member_year < year), _build_features(catalog), col("stayed")
    )
    members = (
        get_plan_orders(order_docs, catalog)
        .groupBy("email")
        .agg(
            bool_or(member_year == year).alias("is_member"),
            bool_or(member_year == year + 1).alias("renewed"),
        )
        .filter("is_member")
    )
    return members.join(history.filter(member_year == year), "email", "left").select(
        "email", "renewed", probability.alias("renewal_probability")
    )


def _build_features(catalog: Catalog) -> list[Column]:
    return [
        *(col("plan") == plan for plan in catalog.plans),
        col("has_mooring"),
        log1p("orders"),
        log1p("bookings"),
        log1p("earlier_years"),
        # Renewals are matched on exact email, and a non-normalised address is rarely typed the same way twice.
        col("email") != normalised(col("email")),
    ]


def _aggregate_member_years(
    order_docs: DataFrame, appointments: DataFrame, catalog: Catalog
) -> DataFrame:
    """Aggregate activity per member and year. `stayed` indicates a renewal in the following year."""
    has_mooring = exists(
        "line_items.product_name",
        lambda product: contains_any(product, "mooring", *catalog.moorings),
    )
    orders = get_current_orders(
        enrich_orders(order_docs, catalog),
        "email",
        F.year("created_on").alias("member_year"),
        catalog.plan_of(col("membership_type")).alias("plan"),
        has_mooring.alias("has_mooring"),
    )
    member_years = (
        orders.filter(is_filled(col("email")))
        .groupBy("email", "member_year")
        .agg(
            F.max("plan").alias("plan"),
            bool_or("has_mooring").alias("has_mooring"),
            count("*").alias("orders"),
        )
        .filter(col("plan").isNotNull())
    )
    booking_counts = (
        get_original_appointments(appointments, "email")
        .groupBy("email", F.year("saved_at").alias("member_year"))
        .agg(count("*").alias("bookings"))
    )
    member_window = Window.partitionBy("email").orderBy("member_year")
    return member_years.join(
        booking_counts, ["email", "member_year"], "left"
    ).withColumns(
        {
            "earlier_years": row_number().over(member_window) - 1,
            "stayed": is_true(
                lead("member_year").over(member_window) == col("member_year") + 1
            ),
        }
    )
