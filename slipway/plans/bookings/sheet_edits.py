"""Apply updates and cancellations to worksheets that staff also edit manually.

A booking may appear in several rows. An event searches only the worksheets of its own year, preferring
the lessons workbook, then the last matching tab, then the first matching row on that tab.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    map_from_entries,
    map_keys,
    min_by,
    sort_array,
    struct,
    try_element_at,
    when,
)

from slipway.functions.arrays import first_element, length, overwrite_start
from slipway.functions.forms import flatten_booking_answers
from slipway.functions.text import full_name, worksheet_title
from slipway.operators.ordered import running_count, with_running_aggregates
from slipway.operators.skew import salted_join
from slipway.plans.bookings.member_status import with_member_status
from slipway.plans.bookings.routing import (
    EDIT_ROUTES,
    REMOVAL_ROUTES,
    arrival_order,
    is_routed_to,
)
from slipway.sinks.scratch import materialize_with_metric
from slipway.sources.schedule_hooks import ARRIVAL_ORDER

LESSONS_WORKBOOK = "lessons"
BOOKING_KEY = ("report_year", "appointment_id")


def find_target_rows(sheet_rows: DataFrame, routed_events: DataFrame) -> DataFrame:
    """Find the row that each update or cancellation would target in the unmodified worksheets."""
    location = struct("row_id", "workbook", "worksheet")
    targets_per_year = (
        _with_appointment_id(sheet_rows)
        .groupBy(*BOOKING_KEY)
        .agg(
            min_by(location, _search_order()).alias("place"),
            count("*").alias("candidates"),
        )
    )
    year_entries = collect_list(struct("report_year", struct("place", "candidates")))
    bookings = targets_per_year.groupBy("appointment_id").agg(
        map_from_entries(year_entries).alias("years")
    )
    events, event_count = materialize_with_metric(
        routed_events.filter(is_routed_to(*EDIT_ROUTES)).select(
            "delivery_id", "appointment_id", "report_year"
        )
    )
    target = try_element_at("years", col("report_year"))
    other_years = array_remove(map_keys("years"), col("report_year"))
    return salted_join(
        events, bookings, ["appointment_id"], row_count=event_count
    ).select(
        *events.columns,
        *(
            target["place"][name].alias(name)
            for name in ("row_id", "workbook", "worksheet")
        ),
        coalesce(target["candidates"], lit(0)).alias("candidates"),
        (length(other_years) > 0).alias("in_other_year"),
    )


def apply_edits(
    sheet_rows: DataFrame, routed_events: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Apply all updates and cancellations to the worksheets, adding an `updates` count to each row.

    A booking's rows are deleted in search order, so an event that follows n cancellations targets the row
    at zero-based index n. Joining on that index avoids a sequential replay. Adds are not applied.
    """
    numbered_rows = with_running_aggregates(
        _with_appointment_id(sheet_rows).withColumn("search_order", _search_order()),
        BOOKING_KEY,
        ["search_order"],
        {"copy_no": running_count(includes_row=False)},
    )
    numbered_edits = with_running_aggregates(
        with_event_cells(routed_events.filter(is_routed_to(*EDIT_ROUTES)), memberships),
        BOOKING_KEY,
        ARRIVAL_ORDER,
        {"copy_no": running_count(is_routed_to(*REMOVAL_ROUTES), includes_row=False)},
    )
    join_keys = (*BOOKING_KEY, "copy_no")
    writes = numbered_edits.withColumns(
        {"turn": arrival_order(), "removes": is_routed_to(*REMOVAL_ROUTES)}
    )
    merged_writes = merge_row_writes(writes, join_keys).withColumnRenamed(
        "cells", "written"
    )
    updated_cells = coalesce(
        overwrite_start(col("cells"), col("written")), col("cells")
    )
    return (
        numbered_rows.join(merged_writes, list(join_keys), "left")
        .filter(~col("is_removed").eqNullSafe(True))
        .withColumn("cells", updated_cells)
        .select(*sheet_rows.columns, coalesce("writes", lit(0)).alias("updates"))
    )


def with_event_cells(routed_events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Build the `cells` that each routed event would write to a booking's row.

    The cells are id, name, email, phone and date, followed by the answers for a lesson, or the times, type
    and member status for a reservation. `worksheet` and `questions` are only meaningful for lessons.
    """
    name = full_name(col("first_name"), col("last_name"))
    is_lesson = col("has_forms")
    form = flatten_booking_answers(col("forms"))
    common_cells = array("appointment_id", name, "email", "phone", "date_text")
    reservation_cells = array("start_time", "end_time", "type_name")
    events = routed_events.select(
        *BOOKING_KEY,
        *ARRIVAL_ORDER,
        "route",
        "email",
        is_lesson,
        worksheet_title(col("type_name")).alias("worksheet"),
        form["name"].alias("questions"),
        concat(
            common_cells, when(is_lesson, form["value"]).otherwise(reservation_cells)
        ).alias("cells"),
    )
    status_cells = when(is_lesson, array()).otherwise(array("member_status"))
    return with_member_status(events, memberships).withColumn(
        "cells", concat("cells", status_cells)
    )


def merge_row_writes(writes: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Merge all writes to each row into `cells`, `first_turn`, `writes` and `is_removed`.

    The input needs `cells`, a sortable `turn` and `removes`. A write replaces only the leading cells, so
    the trailing cells of a longer, earlier write are preserved. Only the latest write of each length
    matters, which bounds the number of writes to merge by the number of cells in the row.
    """
    writes_by_length = writes.groupBy(*key_columns, length(col("cells"))).agg(
        F.max(struct("turn", "cells")).alias("last_write"),
        F.min("turn").alias("first_turn"),
        count("*").alias("writes"),
        bool_or("removes").alias("is_removed"),
    )
    ordered_writes = sort_array(collect_list("last_write"))["cells"]
    return writes_by_length.groupBy(*key_columns).agg(
        aggregate(
            ordered_writes, lit(None).cast("array<string>"), overwrite_start
        ).alias("cells"),
        F.min("first_turn").alias("first_turn"),
        F.sum("writes").alias("writes"),
        bool_or("is_removed").alias("is_removed"),
    )


def _with_appointment_id(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.withColumn("appointment_id", first_element(col("cells")))


def _search_order() -> Column:
    """Return a sort key for a booking's rows that puts an event's target row first."""
    return struct(col("workbook") != LESSONS_WORKBOOK, bitwise_not("tab_no"), "row_id")
