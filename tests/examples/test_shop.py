"""Tests for the rosters, lists and audits built from shop orders."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tests.support import NOON, flat_line, line, minutes_after_noon, money, order

PLAN = "Family Membership"
ADA = "ada@example.org"
PARTNER_EMAIL_LABEL = "Secondary Member Email"


def test_nested_member_roster(example):
    answers = [
        ("Primary Membership Name", "Ada"),
        ("Home Phone", "1"),
        ("Home Phone", "2"),
        ("Home Phone", "1"),
        ("Secondary Member Name", ""),
        ("Child Family Member #5", "Fifth"),
        ("Child Family Member #1", "Nila"),
        ("Anything", "3/7/2015"),
        ("Child Family Member #4", " "),
    ]
    full_order = order(
        "1",
        line("Member Fee", *answers),
        line("member fee", ("Primary Member Name", "Lower")),
    )
    sparse_line = line(
        PLAN,
        ("Primary Member Name", None),
        ("Secondary Member Name", "Bo"),
        ("Address", "Quay"),
    )
    next_year = order(
        "3", line(PLAN, ("Primary Member Name", "Late")), at=datetime(2024, 1, 1)
    )
    run = example(
        order_docs=[
            full_order,
            full_order,
            order("2", sparse_line, at=datetime(2023, 12, 31, 23)),
            next_year,
        ]
    )
    columns = (
        "member_name",
        "relation",
        "home_phone",
        "address",
        "date_of_birth",
        "primary_member_name",
    )
    assert run("nested_member_roster", *columns) == [
        (" ", "Child Family Member #4", "1", None, None, "Ada"),
        (" ", "Child Family Member #4", "2", None, None, "Ada"),
        ("Ada", "Primary Membership Name", "1", None, None, None),
        ("Ada", "Primary Membership Name", "2", None, None, None),
        ("Bo", "Secondary Member Name", None, "Quay", None, None),
        ("Nila", "Child Family Member #1", "1", None, "3/7/2015", "Ada"),
        ("Nila", "Child Family Member #1", "2", None, "3/7/2015", "Ada"),
    ]


def test_mooring_services_propagate(example):
    mooring, service = line("Shoreline", ("Town Boat Permit #", "P1")), line(
        "Mooring Services"
    )
    orders = [
        order("both", mooring, service, customer_email="bo@example.org"),
        order("beside both", mooring, customer_email="bo@example.org"),
        *[order("twice", mooring), order("s1", service)] * 2,
        order("other case", mooring, customer_email="Ada@example.org"),
        *(order("empty", item, customer_email="") for item in (mooring, service)),
        order("too late", mooring, customer_email="cy@example.org"),
        order(
            "s2", service, customer_email="cy@example.org", at=datetime(2023, 12, 30)
        ),
    ]
    columns = ("order_number", "town_permit_no", "mooring_services", "service_source")
    assert example(order_docs=orders)("mooring_services_propagate", *columns) == [
        ("beside both", "P1", "No", None),
        ("both", "P1", "Yes", "same_order"),
        ("empty", "P1", "No", None),
        ("other case", "P1", "No", None),
        ("too late", "P1", "No", None),
        *[("twice", "P1", "Yes", "other_order")] * 2,
    ]


def test_moorings_without_membership(example):
    holder_emails = {
        "1": ADA,
        "2": "bo@example.org",
        "3": f"{ADA} ",
        "4": None,
        "5": "cy@example.org",
    }
    orders = [
        *(
            order(number, line("Water-Row A"), customer_email=email)
            for number, email in holder_emails.items()
        ),
        order("m1", line(PLAN, (PARTNER_EMAIL_LABEL, "bo@example.org"))),
        order("m2", line(PLAN), customer_email=None),
        order(
            "m3", line(PLAN), customer_email="cy@example.org", at=datetime(2020, 5, 1)
        ),
        order(
            "m4",
            line(PLAN, (PARTNER_EMAIL_LABEL, "cy@example.org")),
            at=datetime(2021, 5, 1),
        ),
        order(
            "m5", line(PLAN), customer_email="cy@example.org", at=datetime(2024, 5, 1)
        ),
    ]
    actual = example(order_docs=orders)(
        "moorings_without_membership", "order_number", "last_member_year"
    )
    assert actual == [("3", None), ("4", None), ("5", 2021)]


def test_mailing_list(example):
    def make_partner_order(number: str, email: str, name: str | None):
        return order(
            number,
            line(PLAN, (PARTNER_EMAIL_LABEL, email), ("Secondary Member Name", name)),
            customer_email=None,
        )

    orders = [
        *[order("10", line(PLAN), customer_email=" ADA@example.org ")] * 2,
        order("9", line(PLAN)),
        make_partner_order("99", ADA, "As partner"),
        *(
            make_partner_order("5", "bo@example.org", name)
            for name in (None, "bo", "Zed")
        ),
        *(
            make_partner_order("6", email, "Bad")
            for email in ("a b@x.example", "a@@x.example", "@x.example", "a.b@c")
        ),
    ]
    assert example(order_docs=orders)("mailing_list") == [
        (ADA, "primary", "Ada Marsh", "9", 3),
        ("bo@example.org", "secondary", "Zed", "5", 1),
    ]


def test_form_answers_long(example):
    first_line = line(
        "Cap",
        ("Q", " a "),
        (None, None),
        variant_options=[{"option_name": "Color", "value": "Red"}],
    )
    latest = order(
        "1",
        first_line,
        line("Bare", customizations=None),
        line(None, ("Q", "")),
        at=minutes_after_noon(1),
    )
    assert example(order_docs=[order("1", line("Old", ("Q", "old"))), latest, latest])(
        "form_answers_long"
    ) == [
        ("id-1", 1, "answer", 1, "Cap", "Q", " a ", None),
        ("id-1", 1, "answer", 2, "Cap", None, None, None),
        ("id-1", 1, "option", 1, "Cap", "Color", "Red", None),
        ("id-1", 3, "answer", 1, None, "Q", "", None),
    ]


def test_label_usage_by_year(example):
    lines = [
        flat_line("1", PLAN, ("Q", "🙂🙂🙂"), ("Q", " \t"), ("q", None)),
        flat_line("2", PLAN, ("Q", "🙂🙂🙂"), (None, "")),
        flat_line("3", PLAN, ("Q", "a"), created_on=datetime(2024, 1, 1)),
        flat_line("4", PLAN, customizations='{"label": "Q", "value": "no array"}'),
    ]
    assert example(order_lines=lines)("label_usage_by_year") == [
        (2023, "Q", 3, 2, 1, 1, 2, 3),
        (2023, "q", 1, 1, 0, 1, 0, None),
        (2023, None, 1, 1, 0, 1, 1, 0),
        (2024, "Q", 1, 1, 0, 0, 1, 1),
    ]


def test_mooring_permit_conflicts(example):
    def make_permit_line(line_id: str, email: str | None, *permits: str, **fields):
        answers = [("Town Boat Permit #", permit) for permit in permits]
        return flat_line(
            line_id,
            "Cap",
            *answers,
            customer_email=email,
            order_number=f"o{line_id}",
            **fields,
        )

    lines = [
        make_permit_line("2", "a@x", "ab-1", "AB 1", "none"),
        make_permit_line("10", " B@x", "aéb1", "none"),
        make_permit_line("0", "", "AB1"),
        make_permit_line("3", "c@x", "AB1", created_on=datetime(2022, 5, 1)),
        make_permit_line("4", "d@x", "7"),
        make_permit_line("5", "D@x ", "7"),
    ]
    assert example(order_lines=lines)("mooring_permit_conflicts") == [
        (2023, "AB1", 2, 2, "o10", "b@x")
    ]


def test_order_totals_audit(example):
    def make_order_with_totals(number: str, *lines, **overrides: str):
        totals = {
            "subtotal": "10",
            "shipping_total": "2",
            "tax_total": "1.5",
            "discount_total": "0.50",
        }
        totals |= {"grand_total": "13", "refunded_total": "13"} | overrides
        return order(
            number,
            *lines,
            at=minutes_after_noon(1),
            **{name: money(value) for name, value in totals.items()},
        )

    orders = [
        order("1"),
        make_order_with_totals("1", line("Cap")),
        make_order_with_totals("2", line("Cap"), refunded_total="13.01"),
        make_order_with_totals("3"),
        make_order_with_totals(
            "4", line("Cap"), line("Mug", quantity=None), tax_total="1,5"
        ),
    ]
    assert example(order_docs=orders)("order_totals_audit") == [
        ("id-2", "refund", "2", "13.01", "13.00"),
        ("id-3", "subtotal", "3", "10.00", "0.00"),
        ("id-4", "grand_total", "4", "13.00", None),
        ("id-4", "subtotal", "4", "10.00", None),
    ]


def test_year_end_gap_orders(example):
    cutoff = datetime(2023, 12, 30)
    orders = [
        order(
            "in time",
            line(PLAN),
            modified_on=datetime(2023, 12, 29, 23, 59, 59, 999_999),
        ),
        order(
            "lost",
            line("2023 Water-Row I"),
            modified_on=cutoff,
            grand_total=money("12,50"),
        ),
        order("unreported", line("Water-Row G"), modified_on=cutoff),
        order("moved", line(PLAN), modified_on=cutoff),
        order("moved", line(PLAN), modified_on=datetime(2024, 1, 1)),
    ]
    columns = ("order_number", "created_year", "report_year", "issue", "grand_total")
    assert example(order_docs=orders)("year_end_gap_orders", *columns) == [
        ("lost", 2023, None, "lost", None),
        ("moved", 2023, 2024, "moved", "10.00"),
    ]


def test_product_rule_coverage(example):
    products = [
        PLAN,
        PLAN,
        "MOORINGS and membership",
        "Mooring Services",
        "Shoreline",
        "Shoreline ",
        None,
    ]
    price = {"unit_price_paid": Decimal(2)}
    lines = [
        flat_line(str(i), name, quantity=i or None, **price)
        for i, name in enumerate(products)
    ]
    assert example(order_lines=lines)("product_rule_coverage") == [
        (PLAN, 2, "2.00", True, False, False, True, True, False, False),
        (
            "MOORINGS and membership",
            1,
            "4.00",
            False,
            False,
            False,
            False,
            True,
            True,
            False,
        ),
        ("Mooring Services", 1, "6.00", False, False, True, False, False, False, True),
        ("Shoreline", 1, "8.00", False, True, False, False, False, False, False),
        ("Shoreline ", 1, "10.00", *[False] * 7),
        (None, 1, "12.00", *[False] * 7),
    ]


def test_order_stores_reconcile(example):
    orders = [order(number, line("Cap", id=number)) for number in "abcde"]
    orders.append(
        order(
            "e",
            line("Cap", id="e"),
            line("Gift", id=None, quantity=None),
            at=minutes_after_noon(1),
        )
    )
    flat_rows = [
        ("b", "other", 10, 0),
        ("c", "c", 11, 0),
        ("d", "d", 10, -1),
        ("e", "e", 10, 2),
        ("f", "f", 10, 0),
    ]
    lines = [
        flat_line(
            line_id,
            "Cap",
            order_number=number,
            quantity=1,
            unit_price_paid=Decimal(price),
            modified_on=minutes_after_noon(minutes),
        )
        for number, line_id, price, minutes in flat_rows
    ]
    assert example(order_docs=orders, order_lines=lines)("order_stores_reconcile") == [
        ("a", 1, 0, "10.00", "0.00", NOON, None, "nested_only"),
        ("b", 1, 1, "10.00", "10.00", NOON, NOON, "lines_differ"),
        ("c", 1, 1, "10.00", "11.00", NOON, NOON, "amount_differs"),
        ("d", 1, 1, "10.00", "10.00", NOON, minutes_after_noon(-1), "flat_stale"),
        (
            "e",
            2,
            1,
            "10.00",
            "10.00",
            minutes_after_noon(1),
            minutes_after_noon(2),
            "matched",
        ),
        ("f", 0, 1, "0.00", "10.00", None, NOON, "flat_only"),
    ]
