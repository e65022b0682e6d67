"""Date and timestamp parsing and formatting, independent of the session time zone."""

from __future__ import annotations

import calendar
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    convert_timezone,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    timestamp_add,
    trim,
    try_to_date,
    when,
)

# A calendar date and optional time, with or without separators, followed by an optional UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\d(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?|\z)"
    r"|\d{8}(?:T\d\d(?:\d\d(?:\d\d(?:[.,]\d+)?)?)?|\z))"
    r"(Z|[+-](?:0\d|1[0-7])(?::?[0-5]\d)?)?\z"
)
_CLOCK_TIME_PATTERN = r"\A([1-9]|1[0-2]):([0-5]\d)[ap]m\z"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Date formats that members use on forms, as a mapping from full-match regex to datetime pattern.
_DATE_FORMATS = {
    r"\d\d?/\d\d?/(?!0000)\d{4}": "M/d/yyyy",
    r"(?!0000)\d{4}-\d\d-\d\d": "yyyy-MM-dd",
    rf"({_MONTHS}) \d\d?, (?!0000)\d{{4}}": "MMMM d, yyyy",
}


def start_of_year(year: int) -> Column:
    """Return midnight on January 1 of the year."""
    return lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def in_year(timestamp: Column, year: int) -> Column:
    """Return whether the timestamp falls in the year, using a range filter to allow predicate pushdown."""
    return (timestamp >= start_of_year(year)) & (timestamp < start_of_year(year + 1))


def epoch_in_year(seconds: Column, year: int) -> Column:
    """Return whether Unix epoch seconds fall in the year (UTC), using a range filter like `in_year`."""
    start, end = (calendar.timegm((y, 1, 1, 0, 0, 0)) for y in (year, year + 1))
    return (seconds >= start) & (seconds < end)


def from_epoch(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp, or null outside the years 1 to 9999."""
    min_seconds, max_seconds = (
        calendar.timegm(bound.timetuple()) for bound in (datetime.min, datetime.max)
    )
    return when(
        seconds.between(min_seconds, max_seconds),
        timestamp_add("SECOND", seconds, start_of_year(1970)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed duration from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def written_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a local timestamp, ignoring its offset. Return null if it is invalid."""
    with_dashes = regexp_replace(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1), r"\A(\d{4})(\d\d)", "$1-$2-"
    )
    with_colons = regexp_replace(with_dashes, r"(?<=T\d\d|T\d{4})(?=\d)", ":")
    return replace(with_colons, lit(","), lit(".")).try_cast("timestamp_ntz")


def utc_time(text: Column) -> Column:
    """Parse an ISO 8601 string and convert it to UTC. Strings without an offset are assumed to be UTC."""
    source_tz = concat(
        lit("UTC"), btrim(regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), lit("Z"))
    )
    return convert_timezone(source_tz, lit("UTC"), written_time(text))


def start_of_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the hour."""
    return timestamp_add(
        "HOUR", F.hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def format_long_date(timestamp: Column) -> Column:
    """Format the timestamp as a long date, e.g. 'March 05 2023'."""
    return F.date_format(timestamp.cast("date"), "MMMM dd yyyy")


def minute_of_day(clock: Column) -> Column:
    """Convert a 12-hour time such as '9:30am' to minutes since midnight, or null for any other format."""
    hour, minute = (
        regexp_extract(clock, _CLOCK_TIME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    return (hour % 12 + when(clock.endswith("pm"), 12).otherwise(0)) * 60 + minute


def free_text_date(text: Column) -> Column:
    """Parse a date formatted like '3/7/2015', '2015-03-07' or 'March 7, 2015'. Return null if it is invalid."""
    text = trim(text)
    return coalesce(
        *(
            when(text.rlike(rf"\A{regex}\z"), try_to_date(text, date_format))
            for regex, date_format in _DATE_FORMATS.items()
        )
    )
