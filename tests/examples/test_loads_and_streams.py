"""Tests for paginated API pulls and streaming jobs. The malformed pages and webhook payloads are synthetic."""

from __future__ import annotations

from datetime import datetime

from tests.support import (
    NOON,
    appointment,
    make_charge,
    make_form,
    make_schedule_hooks,
    line,
    minutes_after_noon,
    money,
    order,
    page,
    payment,
)

ADA = "ada@example.org"
PLAN = "Family Membership"
SPRING = datetime(2024, 4, 1)
SUMMER = datetime(2024, 7, 1)


def test_payment_pages_load(example):
    split_payment = payment(
        "1",
        make_charge("4", "0.10", "x"),
        make_charge("6", "0.25"),
        voided=False,
        modified_on="2024-01-01T01:00+02",
    )
    malformed_payment = {
        "payment_id": "p-2",
        "voided": "true",
        "modified_on": "never",
        "total": money("1,5"),
    }
    pages = [
        page(1, split_payment, malformed_payment, feed="payments"),
        page(2, split_payment, feed="payments", http_status=500),
        page(3, feed="payments", body='{"documents": [{"paymentId": "cut"}, {'),
        page(4, split_payment),
    ]
    assert example(api_pages=pages)("payment_pages_load") == [
        (
            1,
            1,
            "p-1",
            "id-1",
            datetime(2023, 12, 31, 23),
            ADA,
            False,
            "10.00",
            2,
            "0.35",
        ),
        (1, 2, "p-2", None, None, None, None, None, 0, "0.00"),
    ]


def test_pull_health(example):
    pages = [
        page(1, order("1"), order("2"), next_url="a"),
        page(2, page_url="a", http_status=503),
        page(3, order("3"), page_url="a"),
        page(4, order("4"), order("5"), page_url="a"),
        page(5, feed="payments", next_url="a"),
        page(6, next_url="loop"),
        page(7, order("6"), page_url="loop", next_url="loop"),
        page(8, body='{"result": [], "pagination": {"hasNextPage": "false"}}'),
    ]
    assert example(api_pages=pages)("pull_health") == [
        (1, "orders", True, 2, 3, 3),
        (5, "payments", False, 1, 0, 5),
        (6, "orders", False, 2, 1, 7),
        (8, "orders", False, 1, 0, 8),
    ]


def test_memberships_report_changes(example):
    stored_orders = [
        order(number, line(PLAN), at=SPRING)
        for number in ("changed", "equal", "removed", "tied")
    ]
    incoming_orders = [
        order("added", line(PLAN), at=SUMMER),
        order(
            "changed", line(PLAN, ("Cell Phone", "")), at=SUMMER, customer_email=None
        ),
        order("equal", line(PLAN), at=SUMMER, channel="other"),
        order(
            "removed",
            line(PLAN),
            at=datetime(2024, 12, 30),
            customer_email="new@example.org",
        ),
        order("tied", line("Cap"), at=SPRING),
    ]
    assert example(order_docs=stored_orders, api_pages=[page(1, *incoming_orders)])(
        "memberships_report_changes"
    ) == [
        ("id-added", "added", "added", ADA, None),
        ("id-changed", "changed", "changed", None, "cell_phone,email"),
        ("id-removed", "removed", "removed", ADA, None),
    ]


def test_pulls_merge_refresh(example):
    late_evening_charge = make_charge("5", "0.3", paid_on="2024-03-05T23:30:00-08:00")
    pages = [
        page(
            1,
            order("tied", line("Cap"), at=SPRING),
            order("left", line(PLAN), at=datetime(2025, 1, 1)),
        ),
        page(3, payment("1", at=SUMMER, total=money("3")), feed="payments"),
        page(
            2,
            payment("1", late_evening_charge, at=SUMMER, total=money("-12.5")),
            feed="payments",
            next_url="lost",
        ),
        page(
            4,
            payment("2", at=SUMMER, payment_id=None),
            payment("3", modified_on=None),
            feed="payments",
        ),
    ]
    fee_txn = {
        "id": "t",
        "created": 1_711_929_600,
        "amount": -5,
        "fee": 0,
        "txn_type": "fee",
    }
    run_query = example(
        order_docs=[
            order("tied", line("Shoreline"), at=SPRING),
            order("left", line(PLAN), at=SPRING),
        ]
        * 2,
        payment_docs=[payment("1", at=SPRING)],
        balance_txns=[fee_txn, fee_txn],
        api_pages=pages,
    )
    customer_cells = ["tied", "Ada Marsh", ADA]
    home_address = "1 Quay Road, Reedham, ZZ 00001"
    mooring_cells = ["Shoreline", "", "", "", "", "No"]
    payment_cells = [
        "id-1",
        ADA,
        "March 05 2024",
        "-12.50",
        "",
        "0.30",
        "",
        "",
        "VISA",
        "CARDWAY",
        "",
        "No",
        "",
    ]
    assert run_query("pulls_merge_refresh") == [
        *[
            (
                "balance",
                2024,
                ["", "", "", "April 01 2024", "-0.05", "0.00", "-0.05", "", "fee", "t"],
            )
        ]
        * 2,
        ("moorings", 2024, [*customer_cells, "", *mooring_cells]),
        (
            "orders",
            2024,
            [
                *customer_cells,
                *[""] * 5,
                "10.00",
                "10.00",
                home_address,
                *[""] * 14,
                "Not Applicable",
                *mooring_cells,
            ],
        ),
        ("payments", 2024, payment_cells),
    ]


def test_schedule_feed_stream(example):
    forms = make_form(("A", "1"), ("B", "2"))
    versions = [
        *map(appointment, "12"),
        *(appointment(n, forms=forms, type_name="Kids!") for n in "34"),
    ]
    events = [
        *(("scheduled", booking_id) for booking_id in "1234"),
        ("changed", "1"),
        ("canceled", "2"),
        ("canceled", "4"),
    ]
    run_query = example(
        appointments=versions,
        schedule_hooks=make_schedule_hooks(*events, ("scheduled", "unknown"))[::-1],
    )
    assert run_query("schedule_feed_stream") == [
        ("ledger", 7, "4", 2023, "All Transactions", "Ada Marsh", ADA, None),
        ("lesson_transactions", 7, "4", 2023, "Kids ", "Ada Marsh", ADA, None),
        ("lessons", 3, "3", 2023, "Kids ", "Ada Marsh", ADA, None),
        ("reservations", 5, "1", 2023, "Reservations", "Ada Marsh", ADA, None),
    ]


def test_schedule_activity_stream(example):
    events = make_schedule_hooks(("changed", "1"), ("changed", "1"), ("Changed", "1"))
    events += [
        *make_schedule_hooks(("changed", "2"), ("changed", "2"), first_id=59),
        {"delivery_id": 0, "received_at": NOON},
    ]
    assert example(schedule_hooks=events)("schedule_activity_stream") == [
        (NOON, "changed", 3, 2),
        (NOON, "other", 1, 1),
        (NOON, "rejected", 1, 0),
        (minutes_after_noon(60), "changed", 1, 1),
    ]


def test_unpaid_orders_stream(example):
    delay_minutes = {
        "at once": 0,
        "just in time": 1440,
        "late": 1440.01,
        "early": -0.01,
    }
    payments = [
        payment(number, make_charge("1"), at=minutes_after_noon(delay))
        for number, delay in delay_minutes.items()
    ]
    payments += [payment("voided", make_charge("1"), voided=True), payment("failed")]
    orders = [
        *map(order, [*delay_minutes, "voided", "failed"]),
        order("free", grand_total=money("0")),
    ]
    orders += [
        order("free", at=minutes_after_noon(1)),
        order("late", at=minutes_after_noon(5), grand_total=money("99")),
    ]
    assert example(order_docs=orders, payment_docs=payments)(
        "unpaid_orders_stream"
    ) == [
        (f"id-{number}", number, NOON, ADA, "10.00")
        for number in ("early", "failed", "late", "voided")
    ]


def test_current_memberships_stream(example):
    newer_versions = [
        order("moved", line("Junior Membership"), at=SPRING),
        order("no plan", line("Cap"), at=minutes_after_noon(1)),
        order("closing", line(PLAN), at=datetime(2023, 12, 30)),
    ]
    older_versions = [
        order(number, line(PLAN))
        for number in ("moved", "no plan", "closing", "stays", "stays")
    ]
    columns = ("order_id", "report_year", "membership_type")
    assert example(order_docs=newer_versions + older_versions)(
        "current_memberships_stream", *columns
    ) == [
        ("id-moved", 2024, "Junior Membership"),
        ("id-stays", 2023, PLAN),
    ]
