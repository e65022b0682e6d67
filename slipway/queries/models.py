"""Queries for predictions, forecasts, recommendations and customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipway.models import cancellation, demand, recommendations, renewal, segments
from slipway.queries.defaults import OPEN_YEAR, REPORT_YEAR
from slipway.sources.schedule_hooks import parse_booking_events
from slipway.sources.tables import read_table


def renewal_model(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict renewal probability for the year's members so those at risk of churn can be contacted."""
    return renewal.predict_renewals(
        read_table(spark, data_dir, "order_docs"),
        read_table(spark, data_dir, "appointments"),
        year,
    )


def cancellation_model(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Predict cancellation probability for each booking made in or after the given year."""
    events = parse_booking_events(read_table(spark, data_dir, "schedule_hooks"))
    return cancellation.predict_cancellations(
        read_table(spark, data_dir, "appointments"), events, year
    )


def booking_demand_forecast(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Forecast the year's daily bookings by type, for boat and staff capacity planning."""
    return demand.forecast_demand(read_table(spark, data_dir, "appointments"), year)


def booking_recommendations(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Recommend three lessons, races or boats to each customer for the given year."""
    return recommendations.recommend_bookings(
        read_table(spark, data_dir, "appointments"), year
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.segment_customers(read_table(spark, data_dir, "order_docs"))
