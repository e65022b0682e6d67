"""Reconcile orders, payments, the provider's statement and bank payouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lead,
    sequence,
    when,
)

from slipway.functions.arrays import length
from slipway.functions.logic import first_matching_case, is_true
from slipway.functions.money import (
    PRICE_TYPE,
    TOTAL_TYPE,
    parse_amount,
    from_cents,
    total,
)
from slipway.functions.times import from_epoch
from slipway.operators.ordered import running_last, with_running_aggregates
from slipway.plans.current import (
    get_current_orders,
    get_current_payments,
    deduplicate_transactions,
)
from slipway.plans.finance.fees import explode_payments
from slipway.sinks.scratch import materialize

STATEMENT_PROVIDER = "CARDWAY"


def has_valid_payment() -> Column:
    """Return whether a payment document is not voided and contains at least one payment."""
    return ~is_true(col("voided")) & (length(col("payments.provider")) > 0)


def reconcile_orders(order_docs: DataFrame, payment_docs: DataFrame) -> DataFrame:
    """Reconcile each order against its payments, including payments with no matching order."""
    orders = get_current_orders(
        order_docs,
        "order_number",
        parse_amount(col("grand_total"), PRICE_TYPE).alias("order_total"),
    )
    payments = (
        get_current_payments(
            payment_docs,
            col("sales_order_id").alias("order_id"),
            parse_amount(col("total")).alias("paid"),
            has_valid_payment().alias("counts"),
        )
        .filter("counts")
        .groupBy("order_id")
        .agg(count("*").alias("payment_count"), total(col("paid")).alias("paid_total"))
    )
    order_total = col("order_total")
    paid_total = col("paid_total")
    status = first_matching_case(
        {
            "no_order": col("modified_on").isNull(),
            "unknown_total": order_total.isNull(),
            "matched": paid_total == order_total,
            "unpaid": col("payment_count") == 0,
            "underpaid": paid_total < order_total,
        },
        otherwise="overpaid",
    )
    return (
        orders.join(payments, "order_id", "full")
        .fillna({"payment_count": 0, "paid_total": 0})
        .select(
            "order_id",
            "order_number",
            order_total,
            "payment_count",
            paid_total,
            status.alias("status"),
        )
    )


def reconcile_charges(
    payment_docs: DataFrame, balance_txns: DataFrame, provider: str = STATEMENT_PROVIDER
) -> DataFrame:
    """Reconcile the shop's payments through the provider against the charges on its statement."""
    shop_totals = (
        explode_payments(payment_docs)
        .filter((col("provider") == provider) & col("charge_id").isNotNull())
        .groupBy("charge_id")
        .agg(
            total(col("amount")).alias("shop_amount"),
            total(col("fee")).alias("shop_fee"),
        )
    )
    charges = balance_txns.filter(
        (col("reporting_category") == "charge") & col("source_id").isNotNull()
    )
    bank_totals = (
        deduplicate_transactions(
            charges, col("source_id").alias("charge_id"), "amount", "fee"
        )
        .groupBy("charge_id")
        .agg(
            *(
                total(from_cents(col(name))).alias(f"bank_{name}")
                for name in ("amount", "fee")
            )
        )
    )
    status = first_matching_case(
        {
            "shop_only": col("bank_amount").isNull(),
            "bank_only": col("shop_amount").isNull(),
            "amount_differs": col("shop_amount") != col("bank_amount"),
            "fee_differs": col("shop_fee") != col("bank_fee"),
        },
        otherwise="matched",
    )
    return shop_totals.join(bank_totals, "charge_id", "full").withColumn(
        "status", status
    )


def reconcile_payouts(balance_txns: DataFrame) -> DataFrame:
    """Reconcile the net amount due in each payout run against the amount paid out.

    Each transaction is assigned to the first run at or after the time it became available.
    Transactions after the last run are grouped under a null `run_at`.
    """
    is_payout = col("reporting_category") == "payout"
    net_amount = from_cents(col("amount")) - from_cents(col("fee"))
    event_time = when(is_payout, col("created")).otherwise(col("available_on"))
    transactions = deduplicate_transactions(
        balance_txns,
        event_time.alias("moment"),
        "reporting_category",
        net_amount.alias("net"),
    )
    totals_by_time = transactions.groupBy("moment").agg(
        count_if(is_payout).alias("payouts"),
        total(when(is_payout, -col("net"))).alias("paid_out"),
        count_if(~is_payout).alias("txns"),
        total(when(~is_payout, col("net"))).alias("net_due"),
    )
    with_descending_key = materialize(totals_by_time).withColumn(
        "countdown", bitwise_not("moment")
    )
    next_run = running_last(when(col("payouts") > 0, col("moment")))
    return (
        with_running_aggregates(
            with_descending_key, [], ["countdown"], {"run": next_run}
        )
        .groupBy(from_epoch(col("run")).alias("run_at"))
        .agg(
            F.sum("payouts").alias("payouts"),
            total(col("paid_out")).alias("paid_out"),
            F.sum("txns").alias("txns"),
            total(col("net_due")).alias("net_due"),
        )
        .withColumn(
            "difference", (col("net_due") - col("paid_out")).try_cast(TOTAL_TYPE)
        )
    )


def compute_daily_balance(balance_txns: DataFrame) -> DataFrame:
    """Compute the provider account's daily totals and closing balance, including days with no activity."""
    day = col("day")
    amount = from_cents(col("amount"))
    available_date = from_epoch(col("available_on")).cast("date").alias("day")
    aggregates = {
        "txns": count("*"),
        "money_in": total(when(amount > 0, amount)),
        "money_out": total(when(amount < 0, -amount)),
        "fees": total(from_cents(col("fee"))),
    }
    daily_totals = (
        deduplicate_transactions(balance_txns, available_date, "amount", "fee")
        .filter(day.isNotNull())
        .groupBy(day)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
    )
    # An unpartitioned window is safe: there is at most one row per day, regardless of transaction volume.
    day_window = Window.orderBy(day)
    net_change = col("money_in") - col("money_out") - col("fees")
    fill_end_date = coalesce(date_sub(lead(day).over(day_window), 1), day)
    has_transactions = col("balance_date") == day
    return (
        daily_totals.withColumns(
            {"balance": F.sum(net_change).over(day_window), "until": fill_end_date}
        )
        .withColumn("balance_date", explode(sequence(day, "until")))
        .select(
            "balance_date",
            *(
                when(has_transactions, col(name)).otherwise(0).alias(name)
                for name in aggregates
            ),
            col("balance").try_cast(TOTAL_TYPE).alias("balance"),
        )
    )
