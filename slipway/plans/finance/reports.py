"""The treasurer's yearly reports. Like the shop reports, they do not deduplicate stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, substr, trim, when

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.functions.arrays import first_element
from slipway.functions.logic import yes_no
from slipway.functions.money import PRICE_TYPE, parse_amount, fee_total, from_cents
from slipway.functions.times import (
    epoch_in_year,
    from_epoch,
    format_long_date,
    written_time,
)
from slipway.plans.shop.fold import in_report_years

PAYMENT_COLUMNS = (
    "order_id",
    "email",
    "paid_on",
    "total",
    "tax",
    "processing_fees",
    "net_payment",
    "discount",
    "card_type",
    "provider",
    "charge_id",
    "voided",
    "payment_error",
)
BALANCE_COLUMNS = (
    "source_id",
    "email",
    "description",
    "paid_on",
    "total",
    "processing_fees",
    "net_payment",
    "category",
    "txn_type",
    "txn_id",
)

_CHARGE_PREFIX = "Charge for"


def payments_report(
    payment_docs: DataFrame, year: int | None = None, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Return one row per payment document, using its first payment and first discount."""
    first_payment = first_element(col("payments"))
    fees = when(first_payment.isNotNull(), fee_total(first_payment))
    return (
        payment_docs.withColumn("report_year", catalog.report_year(col("modified_on")))
        .filter(in_report_years(year))
        .select(
            "report_year",
            col("sales_order_id").alias("order_id"),
            col("customer_email").alias("email"),
            format_long_date(written_time(first_payment["paid_on"])).alias("paid_on"),
            parse_amount(col("total"), PRICE_TYPE).alias("total"),
            parse_amount(col("total_taxes"), PRICE_TYPE).alias("tax"),
            fees.try_cast(PRICE_TYPE).alias("processing_fees"),
            parse_amount(col("total_net_payment"), PRICE_TYPE).alias("net_payment"),
            parse_amount(first_element(col("discounts"))["amount"], PRICE_TYPE).alias(
                "discount"
            ),
            first_payment["credit_card_type"].alias("card_type"),
            first_payment["provider"].alias("provider"),
            first_payment["external_transaction_id"].alias("charge_id"),
            yes_no(col("voided")).alias("voided"),
            nullif(col("payment_gateway_error"), lit("")).alias("payment_error"),
        )
    )


def balance_report(
    balance_txns: DataFrame, year: int | None = None, trim_email: bool = False
) -> DataFrame:
    """Return one row per line of the card provider's statement, by UTC calendar year of creation.

    `email` is the text after 'Charge for' in the description, with its leading space unless `trim_email` is set.
    """
    created = from_epoch(col("created"))
    description = col("description")
    year_filter = (
        created.isNotNull() if year is None else epoch_in_year(col("created"), year)
    )
    after_prefix = substr(description, lit(len(_CHARGE_PREFIX) + 1))
    email = when(description.startswith(_CHARGE_PREFIX), after_prefix)
    gross = from_cents(col("amount"))
    fee = from_cents(col("fee"))
    return balance_txns.filter(year_filter).select(
        F.year(created).alias("report_year"),
        "source_id",
        (trim(email) if trim_email else email).alias("email"),
        description,
        format_long_date(created).alias("paid_on"),
        gross.try_cast(PRICE_TYPE).alias("total"),
        fee.try_cast(PRICE_TYPE).alias("processing_fees"),
        (gross - fee).try_cast(PRICE_TYPE).alias("net_payment"),
        col("reporting_category").alias("category"),
        "txn_type",
        col("id").alias("txn_id"),
    )
