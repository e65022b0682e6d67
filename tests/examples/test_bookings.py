"""Tests for the booking feed's reports and statistics."""

from __future__ import annotations

from datetime import date

from tests.support import (
    NOON,
    appointment,
    make_form,
    make_schedule_hooks,
    line,
    minutes_after_noon,
    order,
)

ADA = "ada@example.org"
MEMBERSHIP = order("1", line("Family Membership"))


def make_scheduled_events(booking_ids: str) -> list[tuple[str, str]]:
    return [("scheduled", booking_id) for booking_id in booking_ids]


def test_reservations_report(example):
    slot = {
        "phone": " 1",
        "date_text": "July 27, 2023",
        "start_time": "2:30pm",
        "end_time": "4:00pm",
    }
    versions = [
        appointment("1", **slot),
        appointment(
            "1", minutes_after_noon(99), type_name="Saved after the last event"
        ),
        appointment("2"),
        appointment(
            "2",
            minutes_after_noon(6),
            datetime="2024-01-01T00:30:00+0100",
            last_name=None,
        ),
        *map(appointment, "34"),
        appointment("5", forms=make_form()),
    ]
    events = make_schedule_hooks(
        *make_scheduled_events("11235"),
        ("rescheduled", "2"),
        ("canceled", "3"),
        ("changed", "4"),
    )
    run_query = example(
        appointments=versions, schedule_hooks=events, order_docs=[MEMBERSHIP]
    )
    assert run_query("reservations_report") == [
        (
            "1",
            2023,
            "Ada Marsh",
            ADA,
            " 1",
            "July 27, 2023",
            "2:30pm",
            "4:00pm",
            "Kayak",
            "Member",
        ),
        ("2", 2024, None, ADA, None, None, None, None, "Kayak", "Non-Member"),
    ]


def test_lessons_report(example):
    forms = [
        *make_form(("Size", "M")),
        {"values": None},
        *make_form(("Size", None), (None, " x")),
    ]
    versions = [
        appointment("1", forms=forms, type_name="Été: Kids__(8+)"),
        appointment("2", forms=make_form(), type_name=None),
        appointment("3"),
    ]
    run_query = example(
        appointments=versions,
        schedule_hooks=make_schedule_hooks(*make_scheduled_events("123")),
    )
    assert run_query(
        "lessons_report",
        "appointment_id",
        "answer_no",
        "worksheet",
        "question",
        "answer",
    ) == [
        ("1", 1, "Été Kids   8 ", "Size", "M"),
        ("1", 2, "Été Kids   8 ", "Size", None),
        ("1", 3, "Été Kids   8 ", None, " x"),
        ("2", 0, None, None, None),
    ]


def test_sheet_row_locate(example):
    rows = [
        (1, "waterfront", 2023, "Reservations", 9, ["1"]),
        (2, "lessons", 2023, "First", 1, ["1"]),
        (4, "lessons", 2023, "Second", 2, ["1", "later row"]),
        (3, "lessons", 2023, "Second", 2, ["1"]),
        (5, "lessons", 2022, "Old", 1, ["2"]),
        (6, "lessons", 2023, "First", 1, [" 2", "2"]),
        (7, "lessons", 2023, "First", 1, None),
    ]
    columns = ("row_id", "workbook", "report_year", "worksheet", "tab_no", "cells")
    run_query = example(
        sheet_rows=[dict(zip(columns, row, strict=True)) for row in rows],
        appointments=list(map(appointment, "12")),
        schedule_hooks=make_schedule_hooks(
            ("canceled", "1"), ("changed", "1"), ("canceled", "2"), ("scheduled", "1")
        ),
    )
    assert run_query("sheet_row_locate") == [
        (1, "1", 2023, 3, "lessons", "Second", 4, False),
        (2, "1", 2023, 3, "lessons", "Second", 4, False),
        (3, "2", 2023, None, None, None, 0, True),
    ]


def test_member_status_at_event(example):
    partner_line = line(
        "Family Membership", ("Emergency Contact Name", "bo@example.org")
    )
    orders = [
        MEMBERSHIP,
        order("2", partner_line, at=minutes_after_noon(-1), customer_email=""),
    ]
    versions = [
        appointment("1"),
        appointment("2", email="bo@example.org"),
        appointment("3", email=""),
    ]
    events = make_schedule_hooks(
        *make_scheduled_events("123"), ("noted", "1"), ("changed", "9")
    ) + make_schedule_hooks(("changed", "1"), first_id=60)
    assert example(order_docs=orders, appointments=versions, schedule_hooks=events)(
        "member_status_at_event"
    ) == [
        (1, "1", 2023, ADA, NOON, "Non-Member", True),
        (2, "2", 2023, "bo@example.org", minutes_after_noon(-1), "Member", False),
        (3, "3", 2023, "", None, "Non-Member", False),
        (60, "1", 2023, ADA, NOON, "Member", False),
    ]


def test_appointment_field_changes(example):
    second_version = appointment(
        "1", minutes_after_noon(1), price="180.00", phone="", start_time="9:00am"
    )
    versions = [
        appointment("1", minutes_after_noon(2), price="180.00"),
        second_version,
        second_version,
        appointment("1", NOON, price="180"),
    ]
    assert example(appointments=[*versions, appointment("2")])(
        "appointment_field_changes"
    ) == [
        ("1", minutes_after_noon(1), "phone", NOON, None, ""),
        ("1", minutes_after_noon(1), "price", NOON, "180", "180.00"),
        ("1", minutes_after_noon(2), "phone", minutes_after_noon(1), "", None),
    ]


def test_reservation_peak_load(example):
    slots = [
        "9:00am-12:00pm",
        "12:00pm-2:00pm",
        "1:00pm-3:00pm",
        "2:00pm-2:30pm",
        "9:00am-9:00am",
        "9am-2:00pm",
    ]
    versions = [
        appointment(str(n), start_time=slot.split("-")[0], end_time=slot.split("-")[1])
        for n, slot in enumerate(slots)
    ]
    versions.append(
        appointment("6", start_time="12:00am", end_time="12:01am", type_name=None)
    )
    run_query = example(
        appointments=versions,
        schedule_hooks=make_schedule_hooks(*make_scheduled_events("0123456")),
    )
    assert run_query("reservation_peak_load") == [
        ("Kayak", date(2023, 7, 27), 4, 450, 2, 780),
        (None, date(2023, 7, 27), 1, 1, 1, 0),
    ]


def test_cancellation_notice_stats(example):
    # Cancellations arrive from 12:01 to 12:04 UTC, giving notice periods of -1, 0, 3 and 24 hours.
    start_times = [
        "06-01T11:01:00",
        "06-01T08:02:00-0400",
        "06-01T15:03:00Z",
        "06-02T12:04:00Z",
    ]
    versions = [
        appointment(str(n), datetime=f"2023-{start}")
        for n, start in enumerate(start_times)
    ]
    events = make_schedule_hooks(*(("canceled", booking_id) for booking_id in "01233"))
    run_query = example(appointments=versions, schedule_hooks=events)
    assert run_query("cancellation_notice_stats") == [(2023, "Kayak", 4, 1, 2, 1.5)]


def test_lesson_dues_by_status(example):
    dues = [
        (ADA, "100", "40.5"),
        (ADA, "10", "25"),
        (ADA, "5", "5,00"),
        ("bo@example.org", None, None),
    ]
    versions = [
        appointment(
            str(n),
            email=email,
            price=price,
            amount_paid=paid,
            forms=make_form(("A", "1"), ("B", "2")),
        )
        for n, (email, price, paid) in enumerate(dues)
    ]
    run_query = example(
        appointments=versions,
        schedule_hooks=make_schedule_hooks(*make_scheduled_events("00123")),
        order_docs=[MEMBERSHIP],
    )
    assert run_query("lesson_dues_by_status") == [
        (2023, "Kayak", "Member", 3, "115.00", "65.50", 2, "64.50"),
        (2023, "Kayak", "Non-Member", 1, "0.00", "0.00", 0, "0.00"),
    ]


def test_schedule_ignored_actions(example):
    events = make_schedule_hooks(
        ("noted", "1"),
        ("Scheduled", "1"),
        ("scheduled", "1"),
        ("noted", "1"),
        ("noted", "unknown"),
    )
    assert example(appointments=[appointment("1")], schedule_hooks=events)(
        "schedule_ignored_actions"
    ) == [
        ("Scheduled", 1, minutes_after_noon(2), minutes_after_noon(2)),
        ("noted", 2, minutes_after_noon(1), minutes_after_noon(4)),
    ]


def test_workbooks_csv_export(example):
    lesson_fields = {"type_name": None, "price": "180.00", "date_text": "July 27"}
    versions = [
        appointment("1", phone=' "0",\n1 '),
        appointment(
            "2", forms=make_form(("size", "M"), ("Size", None)), **lesson_fields
        ),
        appointment("3", forms=make_form(), type_name="Emptied"),
    ]
    events = make_schedule_hooks(
        *make_scheduled_events("123"), ("order.completed", "2"), ("canceled", "3")
    )
    lapsed_order = order("007", line("Junior Membership"), at=NOON.replace(year=2021))
    run_query = example(
        appointments=versions,
        schedule_hooks=events,
        order_docs=[MEMBERSHIP, lapsed_order, lapsed_order],
    )
    exported_rows = run_query("workbooks_csv_export")

    def make_cells(record_id: str, *extra_cells: str) -> list[str]:
        return [record_id, "Ada Marsh", ADA, *extra_cells]

    member_worksheets = sorted(["2021", "Not Renewed", "Prior 2022 All"] * 2)
    member_cells = make_cells(
        "007",
        "",
        "",
        "Junior Membership",
        "",
        "1 Quay Road, Reedham, ZZ 00001",
        *[""] * 14,
    )
    assert [(*row[:3], row[4]) for row in exported_rows] == [
        ("lessons", 2023, None, make_cells("2", "", "July 27", "", "M")),
        *(("members", None, title, member_cells) for title in member_worksheets),
        (
            "transactions",
            2023,
            "All Transactions",
            make_cells("2", "", "", "July 27", "$180.0", "", "", "Member"),
        ),
        (
            "transactions",
            2023,
            "All Transactions",
            make_cells("3", "", "Emptied", "", "", "", "", "Member"),
        ),
        (
            "transactions",
            2023,
            "Emptied",
            make_cells("3", "", "", "", "", "", "Member"),
        ),
        (
            "transactions",
            2023,
            None,
            make_cells("2", "", "July 27", "$180.0", "", "", "Member"),
        ),
        (
            "waterfront",
            2023,
            "Reservations",
            make_cells("1", ' "0",\n1 ', "", "", "", "Kayak", "Member"),
        ),
    ]
    assert exported_rows[0][3] == [
        "Order Id",
        "Name",
        "Email",
        "Phone",
        "Date Requested",
        "Size",
        "size",
    ]
    assert ", ".join(exported_rows[1][3][:14]) == (
        "Order No, Primary Name, Primary Email, Secondary Name, Secondary Email, Membership Type, "
        "Renewal Type, Home Address, Home Phone, Cell Phone, Emergency Contact, Emergency Phone, "
        "Child #1 Name, Child #1 DOB"
    )
    assert all(len(row[3]) == len(row[4]) for row in exported_rows)
