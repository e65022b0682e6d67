"""Predict booking cancellations from features available at booking time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, greatest, lit, log1p

from slipway.functions.arrays import length
from slipway.functions.logic import is_true
from slipway.functions.money import to_number
from slipway.functions.times import start_of_year, utc_time
from slipway.models.logistic import fit_logistic_regression
from slipway.plans.current import get_original_appointments
from slipway.sinks.scratch import materialize


def predict_cancellations(
    appointments: DataFrame, events: DataFrame, from_year: int
) -> DataFrame:
    """Predict `cancel_probability` for each booking made in or after `from_year`.

    The model is trained on earlier bookings, excluding those made before the `events` feed starts,
    which would all be labelled as not canceled. The `canceled` output is for evaluation only.
    """
    cutoff = start_of_year(from_year)
    cancellations = (
        events.filter(col("action") == "canceled")
        .groupBy(col("appointment_id").alias("id"))
        .agg(F.min("received_at").alias("canceled_at"))
    )
    features = _build_features()
    original_bookings = get_original_appointments(
        appointments, *(feature.alias(name) for name, feature in features.items())
    )
    bookings = materialize(original_bookings.join(cancellations, "id", "left"))
    feed_start = events.agg(F.min("received_at")).scalar()
    booked_at = col("saved_at")
    canceled_at = col("canceled_at")
    probability = fit_logistic_regression(
        bookings.filter((booked_at >= feed_start) & (booked_at < cutoff)),
        [col(name) for name in features],
        is_true(canceled_at < cutoff),
    )
    return bookings.filter(booked_at >= cutoff).select(
        col("id").alias("appointment_id"),
        booked_at.alias("booked_at"),
        canceled_at.isNotNull().alias("canceled"),
        probability.alias("cancel_probability"),
    )


def _build_features() -> dict[str, Column]:
    lead_days = date_diff(utc_time(col("datetime")), "saved_at")
    return {
        "log_lead": log1p(greatest(lead_days, lit(0))),
        "log_price": log1p(greatest(to_number(col("price")), lit(0))),
        "is_paid": col("paid") == "yes",
        "is_lesson": length(col("forms")) > 0,
    }
