"""Tests that compare the Spark workbooks with a sequential, in-memory event replay."""

from __future__ import annotations

import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from slipway.plans.bookings import headers, sheet_replay
from slipway.queries import bookings
from slipway.queries.definitions import build_query_sql
from tests.support import (
    appointment,
    run_duckdb_query,
    make_form,
    make_schedule_hooks,
    sort_rows,
    minutes_after_noon,
    collect_sorted_tuples,
    write_tables,
)


class Workbooks:
    """Reference model that stores each worksheet as a list of rows, header first, in dicts that preserve tab order."""

    def __init__(self, folder: str) -> None:
        self.books: dict[tuple, dict] = defaultdict(dict)
        for row in run_duckdb_query(
            folder, "SELECT * FROM sheet_rows ORDER BY tab_no, row_id"
        ):
            is_lessons = row["workbook"] == "lessons"
            header = headers.LESSON_HEADER if is_lessons else headers.RESERVATION_HEADER
            self.append(
                row["workbook"],
                row["report_year"],
                row["worksheet"],
                header,
                row["cells"],
            )
        self.statuses = {
            (row["appointment_id"], row["saved_at"]): row["member_status"]
            for row in run_duckdb_query(folder, build_query_sql("member_status_lookup"))
        }
        self.payments = {
            row["delivery_id"]: row
            for row in run_duckdb_query(folder, build_query_sql("booking_transactions"))
        }
        self.events = sorted(
            run_duckdb_query(folder, build_query_sql("routed_events")),
            key=lambda event: event["turn"],
        )

    def replay(self, with_appends: bool = True) -> list[tuple]:
        for event in self.events:
            route = event["route"]
            if route == "update" or route.startswith("remove"):
                self.edit(event)
            if with_appends and route.startswith("add"):
                self.add(event)
            if with_appends and route.endswith("ledger"):
                self.enter(self.payments[event["delivery_id"]])
        return sort_rows(
            (workbook, year, title, tab_no, row_no, cells)
            for (workbook, year), tabs in self.books.items()
            for tab_no, (title, rows) in enumerate(tabs.items(), 1)
            for row_no, cells in enumerate(rows, 1)
        )

    def append(self, workbook, year, title, header, cells) -> None:
        self.books[workbook, year].setdefault(title, [header]).append(cells)

    def add(self, event) -> None:
        year = event["report_year"]
        cells = self.cells(event)
        if event["has_forms"]:
            header = headers.LESSON_HEADER + self.from_form(event, "name")
            self.append("lessons", year, event["worksheet"], header, cells)
        else:
            self.append(
                "waterfront", year, "Reservations", headers.RESERVATION_HEADER, cells
            )

    def enter(self, transaction) -> None:
        booking_cells = [
            transaction[name] for name in ("appointment_id", "name", "email", "phone")
        ]
        payment_fields = (
            "order_placed",
            "list_price",
            "amount_paid",
            "paid",
            "member_status",
        )
        payment_cells = [transaction[name] for name in payment_fields]
        workbook_key = ("transactions", transaction["report_year"])
        self.append(
            *workbook_key,
            transaction["worksheet"],
            headers.CLASS_TRANSACTION_HEADER,
            booking_cells + payment_cells,
        )
        self.append(
            *workbook_key,
            "All Transactions",
            headers.LEDGER_HEADER,
            [*booking_cells, transaction["type_name"], *payment_cells],
        )

    def edit(self, event) -> None:
        for workbook in ("lessons", "waterfront"):
            tabs = self.books[workbook, event["report_year"]]
            for title, rows in reversed(tabs.items()):
                for index, cells in enumerate(rows):
                    if index and cells and cells[0] == event["appointment_id"]:
                        new_cells = self.cells(event)
                        rows[index : index + 1] = [
                            new_cells + cells[len(new_cells) :]
                        ] * (event["route"] == "update")
                        if len(rows) == 1:
                            del tabs[title]
                        return

    def cells(self, event) -> list:
        booking_cells = [
            event[name]
            for name in ("appointment_id", "name", "email", "phone", "date_text")
        ]
        if event["has_forms"]:
            return booking_cells + self.from_form(event, "value")
        status = self.statuses[event["appointment_id"], event["version_saved_at"]]
        return [
            *booking_cells,
            event["start_time"],
            event["end_time"],
            event["type_name"],
            status,
        ]

    @staticmethod
    def from_form(event, field: str) -> list:
        answers = [
            answer for form in event["forms"] if form for answer in form["values"] or []
        ]
        return [answer and answer[field] for answer in answers]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_workbooks_match_reference_replay(request, spark, folder):
    path = request.getfixturevalue(folder)
    assert (
        collect_sorted_tuples(bookings.sheets_exact_replay(spark, path))
        == Workbooks(path).replay()
    )


def test_replay_handles_bookings_moving_across_created_and_deleted_worksheets(
    spark, either_way, tmp_path
):
    rng = random.Random(11)
    actions = ["scheduled"] * 4 + ["canceled"] * 4 + ["changed"]
    events = [(rng.choice(actions), rng.choice("123")) for _ in range(70)]
    events += [("scheduled", "4"), ("canceled", "1"), ("changed", "2")]
    versions = [
        appointment(
            appointment_id,
            minutes_after_noon(event_no),
            phone=str(event_no),
            type_name=rng.choice("ABC"),
            forms=rng.choice(
                [
                    [],
                    *(
                        make_form(*[(f"q{event_no}", str(event_no))] * count)
                        for count in (0, 2, 6)
                    ),
                ]
            ),
        )
        for event_no, (_, appointment_id) in enumerate(events, 1)
    ]
    folder = write_tables(
        tmp_path, appointments=versions, schedule_hooks=make_schedule_hooks(*events)
    )
    assert (
        collect_sorted_tuples(bookings.sheets_exact_replay(spark, folder))
        == Workbooks(folder).replay()
    )


def test_replay_converges_in_two_passes_for_booking_on_fifty_worksheets(
    spark, tmp_path, monkeypatch
):
    classes = [f"Class {number}" for number in range(50)]
    actions = (
        ["scheduled"] * 50
        + ["canceled"] * 50
        + ["scheduled"] * 50
        + ["canceled"] * 25
        + ["changed"]
    )
    type_names = classes * 2 + random.Random(1).sample(classes, 50) * 2
    versions = [
        appointment(
            "1",
            minutes_after_noon(event_no),
            phone=str(event_no),
            type_name=type_name,
            forms=make_form(),
        )
        for event_no, type_name in enumerate(type_names, 1)
    ]
    events = make_schedule_hooks(*((action, "1") for action in actions))
    folder = write_tables(tmp_path, appointments=versions, schedule_hooks=events)
    monkeypatch.setattr(
        sheet_replay, "heads_of_queues", spy := Mock(wraps=sheet_replay.heads_of_queues)
    )
    assert (
        collect_sorted_tuples(bookings.sheets_exact_replay(spark, folder))
        == Workbooks(folder).replay()
    )
    assert spy.call_count == 2


def test_merged_changes_match_replay_without_appends(spark, small_dir):
    replayed_rows = Workbooks(small_dir).replay(with_appends=False)
    merged_df = bookings.sheet_changes_merge(spark, small_dir)
    expected = sort_rows((*row[:3], row[5]) for row in replayed_rows if row[4] > 1)
    assert (
        collect_sorted_tuples(
            merged_df, "workbook", "report_year", "worksheet", "cells"
        )
        == expected
    )


def test_reconciliation_flags_canceled_wrong_year_and_duplicate_rows(spark, tmp_path):
    events = [
        ("scheduled", appointment_id)
        for appointment_id in ("fine", "twice", "twice", "ghost", "ghost", "moved")
    ]
    events += [("canceled", "ghost"), ("rescheduled", "moved")]
    versions = [
        appointment(appointment_id)
        for appointment_id in ("fine", "twice", "ghost", "moved")
    ]
    versions.append(
        appointment("moved", minutes_after_noon(8), datetime="2024-05-01T10:00:00Z")
    )
    folder = write_tables(
        tmp_path, appointments=versions, schedule_hooks=make_schedule_hooks(*events)
    )
    assert collect_sorted_tuples(
        bookings.sheet_ghost_rows(spark, folder),
        "appointment_id",
        "sheet_rows",
        "issue",
    ) == [
        ("ghost", 1, "canceled_but_listed"),
        ("moved", 1, "wrong_year"),
        ("twice", 2, "duplicated"),
    ]


def test_reconciliation_finds_all_mismatches_between_replay_and_active_bookings(
    spark, odd_dir
):
    workbooks = Workbooks(odd_dir)
    listed_years = defaultdict(list)
    for workbook, year, _, _, row_no, cells in workbooks.replay():
        if workbook in ("lessons", "waterfront") and row_no > 1 and cells:
            listed_years[cells[0]].append(year)
    active_years = {
        row["appointment_id"]: [row["report_year"]]
        for row in run_duckdb_query(odd_dir, build_query_sql("booking_state"))
    }
    added_ids = {
        event["appointment_id"]
        for event in workbooks.events
        if event["route"].startswith("add")
    }
    expected = [
        (key, len(listed_years[key]))
        for key in added_ids
        if listed_years[key] != active_years.get(key, [])
    ]
    actual = collect_sorted_tuples(
        bookings.sheet_ghost_rows(spark, odd_dir), "appointment_id", "sheet_rows"
    )
    assert actual == sort_rows(expected) != []
