"""Reconcile canceled and refunded orders against the card provider's refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    lit,
    substr,
    transform,
    when,
)

from slipway.functions.logic import first_matching_case, is_true
from slipway.functions.money import (
    TOTAL_TYPE,
    parse_amount,
    array_total,
    from_cents,
    total,
)
from slipway.plans.current import (
    get_current_orders,
    get_current_payments,
    deduplicate_transactions,
)
from slipway.plans.finance.reconciliation import STATEMENT_PROVIDER

_REFUND_PREFIX = "Refund of order "


def reconcile_refunds(
    order_docs: DataFrame,
    payment_docs: DataFrame,
    balance_txns: DataFrame,
    provider: str = STATEMENT_PROVIDER,
) -> DataFrame:
    """Return one row per order number canceled or refunded in the shop, or refunded on the statement.

    `card_paid` is the amount charged through the provider, including voided payments. `status` is one of:

    - `bank_only`: the shop has no record of a refund. Refunds with no order number are summed under null.
    - `no_card_payment`: no refund was issued, and nothing was charged through this provider.
    - `not_refunded`: the order was charged, but no refund was issued.
    - `unknown_total`: a refund was issued, but the shop's amount cannot be parsed.
    - `matched` or `amount_differs`.

    Inputs are aggregated before joining, so no order number or paid order becomes a hot key.
    """
    shop_totals = _aggregate_by_order_number(
        order_docs, _aggregate_card_payments(payment_docs, provider)
    )
    shop_refund = col("shop_refund")
    bank_refund = col("bank_refund")
    is_refund_due = is_true(col("is_due"))
    card_paid = coalesce("card_paid", lit(0).cast(TOTAL_TYPE))
    status = first_matching_case(
        {
            "bank_only": ~is_refund_due,
            "no_card_payment": bank_refund.isNull() & (card_paid == 0),
            "not_refunded": bank_refund.isNull(),
            "unknown_total": shop_refund.isNull(),
            "matched": shop_refund == bank_refund,
        },
        otherwise="amount_differs",
    )
    return (
        shop_totals.join(_aggregate_bank_refunds(balance_txns), "order_number", "full")
        .filter(is_refund_due | bank_refund.isNotNull())
        .select(
            "order_number",
            shop_refund,
            bank_refund,
            card_paid.alias("card_paid"),
            status.alias("status"),
        )
    )


def _aggregate_card_payments(payment_docs: DataFrame, provider: str) -> DataFrame:
    """Sum the amount `charged` through the provider per `order_id`, using current payment documents."""
    amounts = transform(
        "payments", lambda x: when(x["provider"] == provider, parse_amount(x["amount"]))
    )
    current_payments = get_current_payments(
        payment_docs,
        col("sales_order_id").alias("order_id"),
        array_total(array_compact(amounts)).alias("charged"),
    )
    return current_payments.groupBy("order_id").agg(
        total(col("charged")).alias("charged")
    )


def _aggregate_by_order_number(
    order_docs: DataFrame, card_payments: DataFrame
) -> DataFrame:
    """Aggregate current orders by number into `is_due` (any refund is due), `shop_refund` and `card_paid`."""
    refund = parse_amount(col("refunded_total"), TOTAL_TYPE)
    is_refund_due = is_true((col("fulfillment_status") == "CANCELED") | (refund != 0))
    orders = get_current_orders(
        order_docs,
        "order_number",
        is_refund_due.alias("is_due"),
        when(is_refund_due, refund).alias("due"),
    )
    return (
        orders.join(card_payments, "order_id", "left")
        .groupBy("order_number")
        .agg(
            bool_or("is_due").alias("is_due"),
            F.sum("due").try_cast(TOTAL_TYPE).alias("shop_refund"),
            total(col("charged")).alias("card_paid"),
        )
    )


def _aggregate_bank_refunds(balance_txns: DataFrame) -> DataFrame:
    """Sum statement refunds into `bank_refund` per `order_number`, parsed from the description."""
    description = col("description")
    order_number = when(
        description.startswith(_REFUND_PREFIX),
        substr(description, lit(len(_REFUND_PREFIX) + 1)),
    )
    refunds = balance_txns.filter(col("reporting_category") == "refund")
    return (
        deduplicate_transactions(refunds, order_number.alias("order_number"), "amount")
        .groupBy("order_number")
        .agg(total(-from_cents(col("amount"))).alias("bank_refund"))
    )
