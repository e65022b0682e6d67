"""Usage of the club's boats and time slots: peak load and overlapping bookings.

Times have one-minute resolution, so bookings are pre-aggregated by minute or by interval.
This bounds the number of rows per day regardless of the number of bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    flatten,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from slipway.functions.arrays import first_element
from slipway.functions.text import is_filled
from slipway.functions.times import minute_of_day, written_time
from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize_with_metric

_CUSTOMER_DAY_KEY = ("email", "booking_date")
_INTERVAL_KEY = (*_CUSTOMER_DAY_KEY, "start", "end")


def compute_peak_load(live_bookings: DataFrame) -> DataFrame:
    """Compute the booking count, booked minutes and peak concurrency per type and day."""
    group_keys = ("type_name", "booking_date")
    boundary_deltas = create_map("start", lit(1), "end", lit(-1))
    deltas_per_minute = (
        _parse_booking_intervals(live_bookings)
        .select(*group_keys, explode(boundary_deltas).alias("minute", "change"))
        .groupBy(*group_keys, "minute")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 1).alias("starts"),
        )
    )
    concurrency = F.sum("change").over(
        Window.partitionBy(*group_keys).orderBy("minute")
    )
    return (
        deltas_per_minute.withColumn("in_use", concurrency)
        .groupBy(*group_keys)
        .agg(
            F.sum("starts").alias("bookings"),
            F.sum(-col("change") * col("minute")).alias("booked_minutes"),
            F.max("in_use").alias("peak"),
            max_by("minute", struct("in_use", -col("minute"))).alias("peak_minute"),
        )
    )


def find_overlapping_bookings(live_bookings: DataFrame) -> DataFrame:
    """Find bookings that overlap others with the same email address. Adjacent intervals do not overlap.

    This avoids a pairwise self-join. Two intervals overlap if and only if one contains the start of
    the other, so for each start minute it is enough to know how many bookings start then, how many
    are active, and which two have the smallest ids.
    """
    appointment_id = col("appointment_id")
    bookings, booking_count = materialize_with_metric(
        _parse_booking_intervals(live_bookings)
        .filter(is_filled(col("email")))
        .select(appointment_id, *_INTERVAL_KEY)
    )
    smallest_ids = bookings.groupBy(*_INTERVAL_KEY).agg(
        F.min(appointment_id).alias("smallest")
    )
    second_smallest_id = F.min(when(appointment_id != col("smallest"), appointment_id))
    intervals = (
        salted_join(bookings, smallest_ids, _INTERVAL_KEY, row_count=booking_count)
        .groupBy(*_INTERVAL_KEY)
        .agg(
            count("*").alias("size"),
            array(F.min(appointment_id), second_smallest_id).alias("ids"),
        )
    )
    first_overlap_id = first_element(array_remove("ids", appointment_id))
    return salted_join(
        bookings,
        _count_interval_overlaps(intervals),
        _INTERVAL_KEY,
        "inner",
        row_count=booking_count,
    ).select(
        appointment_id,
        *_CUSTOMER_DAY_KEY,
        "clashes",
        first_overlap_id.alias("first_clash_id"),
    )


def _count_interval_overlaps(intervals: DataFrame) -> DataFrame:
    """Count the overlaps of a booking in each interval, and find the two smallest `ids` of all bookings involved.

    `intervals` has each interval's booking count as `size`, and its two smallest booking `ids`.
    """
    start, minute = col("start"), col("minute")
    starts_in_interval = F.filter(
        "starts",
        lambda other_start: (other_start >= start) & (other_start < col("end")),
    )
    minute_window = Window.partitionBy(*_CUSTOMER_DAY_KEY, "minute")
    minute_aggregates = {
        "running": F.sum("size").over(minute_window),
        "starting": F.sum(when(start == minute, col("size"))).over(minute_window),
        "ids": collect_list(when(col("rank") <= 2, col("ids"))).over(minute_window),
    }
    # A booking overlaps all others active at its start, plus those that start later but before it ends.
    overlap_count = when(start == minute, col("running") - 1).otherwise(col("starting"))
    return (
        intervals.withColumn(
            "starts", collect_set(start).over(Window.partitionBy(*_CUSTOMER_DAY_KEY))
        )
        .select(
            *_INTERVAL_KEY, "size", "ids", explode(starts_in_interval).alias("minute")
        )
        .withColumn("rank", row_number().over(minute_window.orderBy("ids")))
        .withColumns(minute_aggregates)
        .groupBy(*_INTERVAL_KEY)
        .agg(
            F.sum(overlap_count).alias("clashes"),
            _two_smallest_ids(collect_set("ids")).alias("ids"),
        )
        .filter(col("clashes") > 0)
    )


def _parse_booking_intervals(live_bookings: DataFrame) -> DataFrame:
    """Add `booking_date`, and `start` and `end` as minutes of the day, dropping invalid intervals."""
    return live_bookings.withColumns(
        {
            "booking_date": written_time(col("datetime")).cast("date"),
            "start": minute_of_day(col("start_time")),
            "end": minute_of_day(col("end_time")),
        }
    ).filter(col("end") > col("start"))


def _two_smallest_ids(nested_id_pairs: Column) -> Column:
    ids = array_compact(array_distinct(flatten(flatten(nested_id_pairs))))
    return F.slice(sort_array(ids), 1, 2)
