"""Queries for payments, the payment provider's statement and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs.report_store import ReportStore
from slipway.plans.finance import fees, reconciliation, refunds, reports, sales
from slipway.queries.defaults import REPORT_YEAR
from slipway.sinks.scratch import scratch_folder
from slipway.sources.tables import read_table


def payments_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's payment documents with amounts, fees and card details."""
    report = reports.payments_report(read_table(spark, data_dir, "payment_docs"), year)
    return ReportStore(spark, scratch_folder(spark)).replace_year(
        "payments", year, report
    )


def balance_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's transactions from the card provider's statement."""
    report = reports.balance_report(read_table(spark, data_dir, "balance_txns"), year)
    return ReportStore(spark, scratch_folder(spark)).replace_year(
        "balance", year, report
    )


def order_payment_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against payments, including payments with no matching order."""
    return reconciliation.reconcile_orders(
        read_table(spark, data_dir, "order_docs"),
        read_table(spark, data_dir, "payment_docs"),
    )


def payment_balance_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the shop's card payments against the provider's statement by charge ID."""
    return reconciliation.reconcile_charges(
        read_table(spark, data_dir, "payment_docs"),
        read_table(spark, data_dir, "balance_txns"),
    )


def refund_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile canceled and refunded orders against refunds on the provider's statement."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("order_docs", "payment_docs", "balance_txns")
    )
    return refunds.reconcile_refunds(*tables)


def payout_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the expected and actual amounts of each payout run."""
    return reconciliation.reconcile_payouts(read_table(spark, data_dir, "balance_txns"))


def daily_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the provider account's activity and available balance for every calendar day."""
    return reconciliation.compute_daily_balance(
        read_table(spark, data_dir, "balance_txns")
    )


def processing_fee_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute processing fee rates by provider, card type and year."""
    return fees.compute_fee_rates(read_table(spark, data_dir, "payment_docs"))


def fee_schedule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each provider's percentage and fixed fee per card type from payment data."""
    return fees.fit_fee_schedule(read_table(spark, data_dir, "payment_docs"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, month and product category, with subtotals."""
    return sales.revenue_rollup(read_table(spark, data_dir, "order_lines"))


def order_value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quantiles by year and sales channel."""
    return sales.compute_order_value_quantiles(
        read_table(spark, data_dir, "order_docs")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find products bought together and measure whether they co-occur more often than by chance."""
    return sales.find_products_bought_together(
        read_table(spark, data_dir, "order_lines"), min_baskets
    )
