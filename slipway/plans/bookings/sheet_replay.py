"""Reconstruct every cell of the booking workbooks as if the events were applied sequentially.

The reports have one row per booking. This module reproduces the worksheets that staff see, where:

- each add appends a row, so a duplicate delivery creates a duplicate row;
- a missing worksheet is created as the last tab, with the header of the booking being added;
- an update overwrites one row in place, and a cancellation deletes one (see `sheet_edits`);
- a worksheet is dropped when it becomes empty, and may be recreated later;
- each transaction is appended to its class's worksheet and to the ledger, and is never removed.

A booking that appears on several worksheets is `contested`. Its rows form a priority queue by tab order,
which resolves the target worksheet of all its edits in one pass. Tab order changes when a worksheet is
dropped and recreated, which is the only dependency between bookings. The queues are therefore replayed with
an estimate of when each tab was created, and replayed again wherever that estimate was wrong. Each iteration
corrects the earliest wrong estimate, so the loop converges to the same history as a sequential replay.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, greatest, lit, struct, when

from slipway.functions.logic import is_true
from slipway.operators.ordered import (
    running_count,
    running_last,
    with_running_aggregates,
    with_opening_stock,
    running_sum,
)
from slipway.operators.queues import heads_of_queues
from slipway.operators.skew import salted_join
from slipway.plans.bookings.sheet_edits import (
    BOOKING_KEY,
    LESSONS_WORKBOOK,
    merge_row_writes,
)
from slipway.plans.bookings.sheet_steps import (
    APPEND,
    BOOKING_WORKBOOKS,
    DELETE,
    OVERWRITE,
    build_workbook_steps,
)
from slipway.sinks.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metric,
    release,
)

_WORKBOOK_KEY = ("workbook", "report_year")
_SHEET_KEY = (*_WORKBOOK_KEY, "worksheet")
# Identifies the rows of one booking on one worksheet.
_SHEET_BOOKING_KEY = (*_SHEET_KEY, "appointment_id")


def replay_workbooks(
    sheet_rows: DataFrame, routed_events: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return every final worksheet row with its workbook, year, worksheet, `tab_no`, `row_no` and `cells`.

    Tabs and rows are numbered consecutively from 1, and row 1 is the header. Worksheets that
    existed before the first event get their workbook's default header.
    """
    steps, step_count = materialize_with_metric(
        build_workbook_steps(sheet_rows, routed_events, memberships)
    )
    operations = materialize(_build_operations(steps, step_count))
    resolved_edits, history = _resolve_contested_edits(operations, step_count)
    resolved_operations = operations.filter(col("workbook").isNotNull()).unionByName(
        resolved_edits
    )
    rows, row_count = materialize_with_metric(
        _build_final_rows(resolved_operations, steps, step_count)
    )
    sheets = materialize(_build_final_sheets(rows, history, steps, row_count))
    numbered_rows = with_running_aggregates(
        rows,
        _SHEET_KEY,
        ["first_turn"],
        {"row_no": running_count()},
        row_count=row_count,
    )
    data_rows = salted_join(
        numbered_rows,
        sheets.drop("header"),
        _SHEET_KEY,
        nulls_match=True,
        row_count=row_count,
    )
    return data_rows.select(
        *_SHEET_KEY, "tab_no", (col("row_no") + 1).alias("row_no"), "cells"
    ).union(sheets.select(*_SHEET_KEY, "tab_no", lit(1), "header"))


def _build_operations(steps: DataFrame, step_count: int) -> DataFrame:
    """Return the appends, and the edits of bookings that ever have a row, with their target workbook and worksheet.

    The target is null for edits of a `contested` booking. A booking's rows are `permanent` if it is never
    canceled. Rows outside `BOOKING_WORKBOOKS` cannot be edited.
    """
    is_append = col("intent") == APPEND
    step_sheet = struct("workbook", "worksheet")
    is_booking_step = ~is_append | col("workbook").isin(*BOOKING_WORKBOOKS)
    bookings = steps.groupBy(*BOOKING_KEY).agg(
        F.min(when(is_append & is_booking_step, step_sheet)).alias("one_sheet"),
        F.max(when(is_append & is_booking_step, step_sheet)).alias("another_sheet"),
        bool_or(col("intent") == DELETE).alias("is_canceled"),
    )
    is_contested = is_true(is_booking_step & (col("one_sheet") != col("another_sheet")))
    return (
        salted_join(steps, bookings, BOOKING_KEY, row_count=step_count)
        .filter(is_append | col("one_sheet").isNotNull())
        .withColumn(
            "sheet", when(is_append, step_sheet).when(~is_contested, col("one_sheet"))
        )
        .select(
            "sheet.*",
            *BOOKING_KEY,
            "turn",
            "intent",
            is_contested.alias("contested"),
            (~is_true(is_booking_step & col("is_canceled"))).alias("permanent"),
        )
    )


def _resolve_contested_edits(
    operations: DataFrame, operation_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the contested edits that match a row, with their worksheets, and the worksheet creation history.

    After the first iteration, only bookings with a stale `opened` are replayed, and only their years recomputed.
    """
    known_operations, known_count = materialize_with_metric(
        _get_dependent_operations(operations, operation_count)
    )
    edits, edit_count = materialize_with_metric(
        operations.filter(col("workbook").isNull())
    )
    row_count = known_count + edit_count
    is_contested_append = col("contested") & (col("intent") == APPEND)
    resolved_edits = edits.filter(lit(False))
    history = materialize(_with_last_opened(known_operations, row_count))
    previous_history = history.filter(lit(False))
    while True:
        changed_appends = history.filter(is_contested_append).join(
            previous_history, ["turn", "opened"], "left_anti"
        )
        stale_bookings, stale_years = materialize_with_metric(
            changed_appends.select(*BOOKING_KEY).distinct(), collect_set("report_year")
        )
        if not stale_years:
            return resolved_edits, history
        contested_operations = history.filter(is_contested_append).unionByName(
            edits, allowMissingColumns=True
        )
        superseded_dfs = resolved_edits, previous_history, stale_bookings
        resolved_edits = materialize_and_clean_up(
            partial(
                _retarget_stale_edits,
                contested_operations,
                stale_bookings,
                resolved_edits,
                row_count,
            )
        )

        is_stale_year = col("report_year").isin(stale_years)
        deletions = resolved_edits.filter(col("intent") == DELETE).withColumn(
            "change", col("intent")
        )
        recomputed_history = _with_last_opened(
            known_operations.unionByName(deletions).filter(is_stale_year), row_count
        )
        previous_history = history
        history = materialize(
            history.filter(~is_stale_year).unionByName(recomputed_history)
        )
        release(*superseded_dfs)


def _get_dependent_operations(operations: DataFrame, operation_count: int) -> DataFrame:
    """Return contested appends and known operations on worksheets that may still be dropped, with their `change`.

    A worksheet cannot be dropped once it has a permanent row, which usually happens very early.
    """
    known_operations = operations.filter(
        col("workbook").isNotNull() & (col("intent") != OVERWRITE)
    )
    first_permanent_appends = (
        known_operations.filter((col("intent") == APPEND) & col("permanent"))
        .groupBy(*_SHEET_KEY)
        .agg(F.min("turn").alias("secured"))
    )
    dependent_operations, dependent_count = materialize_with_metric(
        salted_join(
            known_operations,
            first_permanent_appends,
            _SHEET_KEY,
            nulls_match=True,
            row_count=operation_count,
        )
        .filter(col("contested") | ~is_true(col("turn") > col("secured")))
        .drop("secured")
    )
    running_counts = with_opening_stock(
        dependent_operations,
        _SHEET_BOOKING_KEY,
        ["turn"],
        "intent",
        row_count=dependent_count,
    )
    return running_counts.withColumn("change", greatest("intent", -col("stock"))).drop(
        "stock"
    )


def _with_last_opened(operations: DataFrame, count: int) -> DataFrame:
    """Add `opened`, the `turn` at which each operation's worksheet was most recently created."""
    delta = col("change")
    creation_turn = when((delta == APPEND) & (col("rows_before") == 0), col("turn"))
    rows_before = {"rows_before": running_sum(delta, includes_row=False)}
    return with_running_aggregates(
        operations,
        _SHEET_KEY,
        ["turn"],
        rows_before,
        {"opened": running_last(creation_turn)},
        row_count=count,
    )


def _retarget_stale_edits(
    contested: DataFrame, stale: DataFrame, aimed: DataFrame, count: int
) -> DataFrame:
    """Return the resolved edits in `aimed`, with targets recomputed for the `stale` bookings."""
    is_lessons = col("workbook") == LESSONS_WORKBOOK
    priority = struct(is_lessons.alias("is_lessons"), "opened", "workbook", "worksheet")
    steps, step_count = materialize_with_metric(
        salted_join(contested, stale, BOOKING_KEY, "left_semi", row_count=count).select(
            *BOOKING_KEY,
            "turn",
            col("intent").alias("change"),
            priority.alias("priority"),
        )
    )
    retargeted_edits = heads_of_queues(steps, BOOKING_KEY, step_count).select(
        "priority.workbook",
        "priority.worksheet",
        *BOOKING_KEY,
        "turn",
        col("change").alias("intent"),
        lit(True).alias("contested"),
        lit(False).alias("permanent"),
    )
    return salted_join(
        aimed, stale, BOOKING_KEY, "left_anti", row_count=count
    ).unionByName(retargeted_edits)


def _build_final_rows(
    operations: DataFrame, steps: DataFrame, operation_count: int
) -> DataFrame:
    """Return the remaining rows, with their `cells` and the `first_turn` at which they were appended.

    A booking's rows on a worksheet are numbered in append order, and an edit targets the
    oldest remaining row (FIFO).
    """
    is_append = col("intent") == APPEND
    rows_before = col("stock")
    prior_appends = {"appended": running_count(is_append, includes_row=False)}
    writes = (
        with_opening_stock(
            operations,
            _SHEET_BOOKING_KEY,
            ["turn"],
            "intent",
            prior_appends,
            row_count=operation_count,
        )
        .filter(is_append | (rows_before > 0))
        .select(
            *_SHEET_BOOKING_KEY,
            "turn",
            (col("appended") - when(is_append, 0).otherwise(rows_before)).alias(
                "copy_no"
            ),
            (col("intent") == DELETE).alias("removes"),
        )
        .join(steps.select("turn", "cells"), "turn")
    )
    remaining_rows = merge_row_writes(writes, (*_SHEET_BOOKING_KEY, "copy_no")).filter(
        ~col("is_removed")
    )
    return remaining_rows.select(*_SHEET_KEY, "first_turn", "cells")


def _build_final_sheets(
    rows: DataFrame, history: DataFrame, steps: DataFrame, row_count: int
) -> DataFrame:
    """Return the worksheets that are non-empty after the replay, with their `tab_no` and `header`."""
    latest_creations = history.groupBy(*_SHEET_KEY).agg(F.max("opened").alias("turn"))
    remaining_sheets = salted_join(
        rows.select(*_SHEET_KEY).distinct(),
        latest_creations,
        _SHEET_KEY,
        nulls_match=True,
        row_count=row_count,
    )
    numbered_sheets = with_running_aggregates(
        remaining_sheets,
        _WORKBOOK_KEY,
        ["turn"],
        {"tab_no": running_count()},
        row_count=row_count,
    )
    return numbered_sheets.join(steps.select("turn", "header"), "turn").select(
        *_SHEET_KEY, col("tab_no").cast("int"), "header"
    )
