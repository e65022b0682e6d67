"""Tests for membership history and customer history reports."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    NOON,
    appointment,
    line,
    minutes_after_noon,
    money,
    order,
    payment,
)


def make_plan_order(
    order_number: str,
    email: str | None,
    year: int,
    *plans: str,
    claim: str | None = None,
):
    lines = [
        line(f"{year} {plan} Membership", ("Confirm Membership Type", claim))
        for plan in plans
    ]
    return order(order_number, *lines, at=datetime(year, 12, 31), customer_email=email)


@pytest.fixture
def history(example):
    """Ada is a member in 2019, 2020 and 2022, Bo in 2019, and Cy in 2020. There are no members in 2021."""
    orders = [
        make_plan_order("1", "ada", 2019, "Junior", claim="Renewal"),
        make_plan_order("2", "ada", 2020, "Partner", claim="Renewal"),
        make_plan_order("3", "ada", 2020, "Junior", "Family", claim="new"),
        make_plan_order("4", "ada", 2022, "Family", claim="New"),
        *[make_plan_order("5", "bo", 2019, "Junior")] * 2,
        make_plan_order("6", "cy", 2020, "Family", claim="Renewal"),
        make_plan_order("7", "", 2021, "Family"),
        make_plan_order("8", "bo", 2021, "family"),
        make_plan_order("9", "bo", 2021, "Family"),
        order("9", line("Cap"), at=datetime(2022, 1, 1), customer_email="bo"),
    ]
    return example(order_docs=orders)


def test_membership_movements(history):
    assert history("membership_movements") == [
        (2019, 2, 2, 0, 0, 0),
        (2020, 2, 1, 1, 0, 1),
        (2021, 0, 0, 0, 0, 2),
        (2022, 1, 0, 0, 1, 0),
    ]


def test_retention_cohorts(history):
    assert history("retention_cohorts") == [
        (2019, 2019, 2, 2, 1.0),
        (2019, 2020, 2, 1, 0.5),
        (2019, 2021, 2, 0, 0.0),
        (2019, 2022, 2, 1, 0.5),
        (2020, 2020, 1, 1, 1.0),
        (2020, 2021, 1, 0, 0.0),
        (2020, 2022, 1, 0, 0.0),
    ]


def test_plan_transitions(history):
    assert history("plan_transitions") == [
        (2019, "Junior", "Family", 1, 0.5),
        (2019, "Junior", "Lapsed", 1, 0.5),
        (2020, "Family", "Lapsed", 2, 1.0),
    ]


def test_membership_streaks(history):
    assert history("membership_streaks") == [
        ("ada", 2019, 2020, 2, 3, None, False),
        ("ada", 2022, 2022, 1, 1, 1, True),
        ("bo", 2019, 2019, 1, 1, None, False),
        ("cy", 2020, 2020, 1, 1, None, False),
    ]


def test_renewal_claim_audit(history):
    assert history("renewal_claim_audit") == [
        ("id-4", "4", "ada", 2022, "New", 2020),
        ("id-6", "6", "cy", 2020, "Renewal", None),
    ]


def test_customer_address_history(example):
    addresses = [
        ("1", 0, "Quay", None),
        ("2", 1, "Quay", None),
        ("3", 1, "Quay", ""),
        ("4", 2, "", None),
        ("5", 3, "Quay", None),
    ]
    orders = [
        order(
            number,
            at=minutes_after_noon(minutes),
            billing_address={"address1": street, "address2": unit},
        )
        for number, minutes, street, unit in addresses
    ]
    columns = ("period_no", "address2", "valid_from", "valid_to", "order_count")
    assert example(order_docs=orders * 2)("customer_address_history", *columns) == [
        (1, None, NOON, minutes_after_noon(1), 2),
        (2, "", minutes_after_noon(1), minutes_after_noon(3), 1),
        (3, None, minutes_after_noon(3), None, 1),
    ]


def test_customer_profiles(example):
    overrides = {
        "billing_address": {"first_name": "Ada", "last_name": "Reed"},
        "grand_total": money("x"),
    }
    appointment_types = ["kayak", "Laser", None, None]
    run = example(
        order_docs=[
            order("1"),
            order("2", at=minutes_after_noon(1)),
            order("3", at=minutes_after_noon(1), **overrides),
        ],
        payment_docs=[
            payment("1", customer_email=" ADA@example.org"),
            payment("2", voided=True),
            payment("3", customer_email=" "),
        ],
        appointments=[
            *(
                appointment(str(i), type_name=type_name)
                for i, type_name in enumerate(appointment_types)
            ),
            appointment("9"),
            appointment("9", NOON, email="bo@example.org", type_name=None),
        ],
    )
    assert run("customer_profiles") == [
        (
            "ada@example.org",
            "Ada Reed",
            3,
            "20.00",
            NOON,
            minutes_after_noon(1),
            2,
            "10.00",
            4,
            "Laser",
        ),
        ("bo@example.org", None, 0, "0.00", None, None, 0, "0.00", 1, None),
    ]
