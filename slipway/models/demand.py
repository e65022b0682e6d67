"""Forecast daily bookings per type by applying yearly and weekly seasonality to the previous year's volume.

All appointment types share the same seasonal profiles, since a single type has too few bookings
per day to estimate its own.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    dayofyear,
    greatest,
    lit,
    posexplode,
    when,
)

from slipway.functions.times import start_of_year, written_time
from slipway.plans.current import get_original_appointments
from slipway.sinks.scratch import materialize

_DAYS = 366
# A 7-day moving average applied twice weights all weekdays equally, removing them from the yearly profile.
_SMOOTHING_KERNEL = np.convolve(np.ones(7), np.ones(7))
_PRIOR_BOOKINGS = 0.01


def forecast_demand(appointments: DataFrame, year: int) -> DataFrame:
    """Return a `forecast` for each day of `year` and each appointment type booked before that year.

    `actual` counts all bookings made, including canceled ones, and is for evaluation only.
    """
    booking_date = col("booking_date")
    bookings = get_original_appointments(
        appointments,
        "type_name",
        written_time(col("datetime")).cast("date").alias("booking_date"),
    )
    daily_counts = materialize(
        bookings.dropna(subset=["type_name", "booking_date"])
        .groupBy("type_name", booking_date)
        .agg(
            count("*").alias("actual"),
            count_if(col("saved_at") < start_of_year(year)).alias("known"),
        )
    )
    history = daily_counts.filter(col("known") > 0)
    volumes = history.groupBy("type_name").agg(
        F.sum(when(F.year(booking_date) == year - 1, col("known")).otherwise(0)).alias(
            "volume"
        )
    )
    shares = _estimate_daily_shares(history.filter(F.year(booking_date) < year), year)
    return (
        volumes.select("*", posexplode(lit(shares)).alias("day_no", "share"))
        .withColumn("booking_date", date_add(lit(date(year, 1, 1)), "day_no"))
        .join(daily_counts, ["type_name", "booking_date"], "left")
        .select(
            "type_name",
            booking_date,
            coalesce("actual", lit(0)).alias("actual"),
            greatest(col("volume") * col("share"), col("known")).alias("forecast"),
        )
    )


def _estimate_daily_shares(history: DataFrame, year: int) -> np.ndarray:
    """Estimate each day's share of the year's bookings. Collects at most 366 * 7 rows to the driver."""
    counts = np.full((_DAYS, 7), _PRIOR_BOOKINGS)
    totals = history.groupBy(dayofyear("booking_date"), F.weekday("booking_date")).sum(
        "known"
    )
    for day_of_year, weekday, booking_count in totals.collect():
        counts[day_of_year - 1, weekday] += booking_count
    yearly_profile = np.convolve(counts.sum(axis=1), _SMOOTHING_KERNEL, mode="same")
    weekly_profile = counts.sum(axis=0)

    days = [date(year, 1, 1) + timedelta(days=i) for i in range(_DAYS)]
    weights = np.array(
        [
            yearly_profile[i] * weekly_profile[d.weekday()]
            for i, d in enumerate(days)
            if d.year == year
        ]
    )
    return weights / weights.sum()
