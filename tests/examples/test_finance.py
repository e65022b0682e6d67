"""Tests for the payment, provider statement, fee and revenue queries."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tests.support import (
    make_charge,
    flat_line,
    minutes_after_noon,
    money,
    order,
    payment,
)

SECONDS_PER_DAY = 86_400


def make_txn(
    txn_id: str,
    amount: int,
    fee: int = 0,
    at: int = 0,
    category: str = "charge",
    source: str | None = None,
):
    metadata = {
        "reporting_category": category,
        "txn_type": category,
        "source_id": source,
    }
    return {
        "id": txn_id,
        "amount": amount,
        "fee": fee,
        "created": at,
        "available_on": at,
        **metadata,
    }


def test_payments_report(example):
    first_charge = make_charge(
        "20",
        "0.30",
        "0,10",
        "0.25",
        paid_on="2023-03-05T23:30:00-08:00",
        external_transaction_id="c1",
    )
    discounts = [{"amount": money("1")}, {"amount": money("2")}]
    populated_payment = payment(
        "1",
        first_charge,
        make_charge("5", "9"),
        discounts=discounts,
        total_taxes=money("1.5"),
        voided=True,
    )
    payments = [
        populated_payment,
        populated_payment,
        payment(
            "2",
            payments=None,
            total=money(""),
            payment_gateway_error="declined",
            at=datetime(2023, 1, 1),
        ),
        payment(
            "3",
            make_charge("5", paid_on="soon"),
            payment_gateway_error="",
            total_net_payment=money("-4"),
        ),
        payment("4", at=datetime(2023, 12, 30)),
    ]
    email = "ada@example.org"
    visa_fields = ("VISA", "CARDWAY")
    assert example(payment_docs=payments)("payments_report") == [
        *[
            (
                "id-1",
                email,
                "March 05 2023",
                "10.00",
                "1.50",
                "0.55",
                None,
                "1.00",
                *visa_fields,
                "c1",
                "Yes",
                None,
            )
        ]
        * 2,
        ("id-2", email, *[None] * 9, "No", "declined"),
        (
            "id-3",
            email,
            None,
            "10.00",
            None,
            "0.00",
            "-4.00",
            None,
            *visa_fields,
            None,
            "No",
            None,
        ),
    ]


def test_order_payment_reconcile(example):
    def make_order_payment(
        payment_id: str, order_number: str | None, total: str | None = "10", **fields
    ):
        return payment(
            payment_id,
            make_charge("1"),
            sales_order_id=order_number and f"id-{order_number}",
            total=money(total),
            **fields,
        )

    orders = [
        *map(order, "abcd"),
        order("e", grand_total=money("0")),
        order("f", grand_total=None),
    ]
    payments = [
        *(
            make_order_payment("a1", "a", "4"),
            make_order_payment("a2", "a", "6"),
            make_order_payment("a2", "a", "6"),
        ),
        *(
            make_order_payment("b1", "b"),
            make_order_payment("b1", "b", voided=True, at=minutes_after_noon(1)),
            payment("b"),
        ),
        *(
            make_order_payment("c1", "c", None),
            make_order_payment("d1", "d", "10.01"),
            make_order_payment("x1", "x"),
            make_order_payment("n1", None),
            make_order_payment("n2", None),
        ),
    ]
    assert example(order_docs=orders, payment_docs=payments)(
        "order_payment_reconcile"
    ) == [
        ("id-a", "a", "10.00", 2, "10.00", "matched"),
        ("id-b", "b", "10.00", 0, "0.00", "unpaid"),
        ("id-c", "c", "10.00", 1, "0.00", "underpaid"),
        ("id-d", "d", "10.00", 1, "10.01", "overpaid"),
        ("id-e", "e", "0.00", 0, "0.00", "matched"),
        ("id-f", "f", None, 0, "0.00", "unknown_total"),
        ("id-x", None, None, 1, "10.00", "no_order"),
        (None, None, None, 2, "20.00", "no_order"),
    ]


def test_payment_balance_reconcile(example):
    def make_card_charge(charge_id: str | None, *amounts: str | None, **fields):
        return make_charge(*amounts, external_transaction_id=charge_id, **fields)

    charges = [
        make_card_charge("a", "4", "0.10"),
        make_card_charge("a", "6", "0.20"),
        make_card_charge("b", "10"),
        make_card_charge("c", "10"),
        make_card_charge("d", None),
    ]
    payments = [
        payment(
            "1",
            *charges,
            make_card_charge("e", "10", provider="PAYLOOM"),
            make_card_charge(None, "10"),
            voided=True,
        )
    ]
    balance_txns = [
        *[make_txn("1", 1000, 30, source="a")] * 2,
        make_txn("2", -1000, source="a", category="dispute"),
        make_txn("3", 1001, 1, source="b"),
        make_txn("4", 1000, 1, source="c"),
        make_txn("5", 1000, source="e"),
        make_txn("6", 1000),
    ]
    assert example(payment_docs=payments, balance_txns=balance_txns)(
        "payment_balance_reconcile"
    ) == [
        ("a", "10.00", "0.30", "10.00", "0.30", "matched"),
        ("b", "10.00", "0.00", "10.01", "0.01", "amount_differs"),
        ("c", "10.00", "0.00", "10.00", "0.01", "fee_differs"),
        ("d", "0.00", "0.00", None, None, "shop_only"),
        ("e", None, None, "10.00", "0.00", "bank_only"),
    ]


def test_payout_reconcile(example):
    balance_txns = [
        *[make_txn("before", 1000, 30)] * 2,
        make_txn("on time", 500, at=SECONDS_PER_DAY),
        make_txn("p1", -1000, 5, at=SECONDS_PER_DAY, category="payout"),
        make_txn("p2", -400, at=SECONDS_PER_DAY, category="payout"),
        make_txn("p3", -100, at=2 * SECONDS_PER_DAY, category="payout"),
        make_txn("after", -200, at=2 * SECONDS_PER_DAY + 1, category="refund"),
    ]
    assert example(balance_txns=balance_txns)("payout_reconcile") == [
        (datetime(1970, 1, 2), 2, "14.05", 2, "14.70", "0.65"),
        (datetime(1970, 1, 3), 1, "1.00", 0, "0.00", "-1.00"),
        (None, 0, "0.00", 1, "-2.00", "-2.00"),
    ]


def test_daily_running_balance(example):
    balance_txns = [
        *[make_txn("1", 1000, 30)] * 2,
        make_txn("2", -250, -5, at=SECONDS_PER_DAY - 1),
        make_txn("3", -800, at=2 * SECONDS_PER_DAY),
    ]
    assert example(balance_txns=balance_txns)("daily_running_balance") == [
        (date(1970, 1, 1), 2, "10.00", "2.50", "0.25", "7.25"),
        (date(1970, 1, 2), 0, "0.00", "0.00", "0.00", "7.25"),
        (date(1970, 1, 3), 1, "0.00", "8.00", "0.00", "-0.75"),
    ]


def test_processing_fee_rates(example):
    charges = [
        make_charge("10", "0.25", "0.75"),
        make_charge("30", "bad"),
        make_charge("0", "9"),
        make_charge(None, "9"),
    ]
    payments = [
        payment("1", make_charge("99", "9")),
        payment(
            "1",
            *charges,
            make_charge("8", "2", credit_card_type=None),
            modified_on=datetime(2024, 1, 1),
        ),
        payment("2", make_charge("99", "9"), voided=True),
    ]
    assert example(payment_docs=payments)("processing_fee_rates") == [
        (2023, "CARDWAY", "VISA", 2, "40.00", "1.00", 0.025, 1),
        (2023, "CARDWAY", None, 1, "8.00", "2.00", 0.25, 0),
    ]


def test_fee_schedule_fit(example):
    # Fees are 3% plus 0.30, with residuals of +0.10, -0.20 and +0.10.
    noisy_charges = [
        make_charge("10", "0.70"),
        make_charge("20", "0.30", "0.40"),
        make_charge("30", "1.30"),
        make_charge("40"),
    ]
    same_amount_charges = [make_charge("10", fee, provider=None) for fee in ("1", "2")]
    assert example(
        payment_docs=[payment("1", *noisy_charges, *same_amount_charges, voided=True)]
    )("fee_schedule_fit") == [
        ("CARDWAY", "VISA", 3, 0.03, 0.3, 0.141421),
        (None, "VISA", 2, None, None, None),
    ]


def test_revenue_rollup(example):
    sale_fields = {
        "quantity": 2,
        "unit_price_paid": Decimal("1.50"),
        "customer_email": "ada@example.org",
    }
    lines = [
        flat_line("1", "MOORING SERVICES with membership", **sale_fields),
        flat_line(
            "2", "Mooring Services", **sale_fields, created_on=datetime(2023, 7, 1)
        ),
        flat_line("3", None, order_number="2", customer_email=""),
    ]
    assert example(order_lines=lines)("revenue_rollup") == [
        (2023, 6, "other", 1, 1, 0, 0, "0.00"),
        (2023, 6, "service", 1, 1, 1, 2, "3.00"),
        (2023, 6, None, 2, 2, 1, 2, "3.00"),
        (2023, 7, "service", 1, 1, 1, 2, "3.00"),
        (2023, 7, None, 1, 1, 1, 2, "3.00"),
        (2023, None, "other", 1, 1, 0, 0, "0.00"),
        (2023, None, "service", 2, 1, 1, 4, "6.00"),
        (2023, None, None, 3, 2, 1, 4, "6.00"),
        (None, None, None, 3, 2, 1, 4, "6.00"),
    ]


def test_refund_reconcile(example):
    def make_refunded_order(order_number: str, amount: str | None, **fields):
        return order(order_number, refunded_total=money(amount), **fields)

    def make_refund_txn(
        txn_id: str, cents: int, description: str | None, category: str = "refund"
    ):
        return {
            **make_txn(txn_id, -cents, category=category),
            "description": description,
        }

    canceled_fields = {"fulfillment_status": "CANCELED"}
    orders = [
        make_refunded_order("1", "99", at=minutes_after_noon(-5)),
        *[make_refunded_order("1", "4")] * 2,
        make_refunded_order("1", "6", order_id="twin"),
        make_refunded_order("2", "5"),
        make_refunded_order("3", "12,50", **canceled_fields),
        make_refunded_order("4", "0", **canceled_fields),
        make_refunded_order("5", None, **canceled_fields),
        make_refunded_order("6", "0.00"),
        make_refunded_order("7", "0.00"),
    ]
    payments = [
        payment("1", make_charge("50"), at=minutes_after_noon(-5)),
        payment("1", make_charge("7"), make_charge("x"), make_charge("1")),
        payment("twin", make_charge("2"), sales_order_id="twin"),
        payment("4", make_charge("8"), voided=True),
        payment("5", make_charge("8", provider="PAYLOOM")),
        payment("6", make_charge("3")),
        payment("7", make_charge("3")),
    ]
    balance_txns = [
        *[make_refund_txn("a", 1000, "Refund of order 1")] * 2,
        make_refund_txn("b", 250, "Refund of order 2"),
        make_refund_txn("c", 100, "Refund of order 3"),
        make_refund_txn("d", 800, "Refund of order 4 "),
        make_refund_txn("e", 800, "Refund of order 4", category="dispute"),
        make_refund_txn("f", 300, "Refund of order 6"),
        make_refund_txn("g", 10, "refund of order 5"),
        make_refund_txn("h", 20, None),
    ]
    assert example(order_docs=orders, payment_docs=payments, balance_txns=balance_txns)(
        "refund_reconcile"
    ) == [
        ("1", "10.00", "10.00", "10.00", "matched"),
        ("2", "5.00", "2.50", "0.00", "amount_differs"),
        ("3", None, "1.00", "0.00", "unknown_total"),
        ("4", "0.00", None, "8.00", "not_refunded"),
        ("4 ", None, "8.00", "0.00", "bank_only"),
        ("5", None, None, "0.00", "no_card_payment"),
        ("6", None, "3.00", "3.00", "bank_only"),
        (None, None, "0.30", "0.00", "bank_only"),
    ]
