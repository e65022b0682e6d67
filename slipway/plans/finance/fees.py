"""Analysis of payment provider processing fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    sqrt,
    struct,
    transform,
    when,
    year,
)

from slipway.functions.arrays import length
from slipway.functions.logic import is_true
from slipway.functions.money import (
    parse_amount,
    fee_total,
    parse_processing_fees,
    total,
)
from slipway.plans.current import get_current_payments


def explode_payments(payment_docs: DataFrame) -> DataFrame:
    """Explode the current documents to one row per payment. `fee` is null if no fee can be parsed."""

    def parse_payment(payment: Column) -> Column:
        return struct(
            payment["provider"].alias("provider"),
            payment["credit_card_type"].alias("card_type"),
            payment["external_transaction_id"].alias("charge_id"),
            parse_amount(payment["amount"]).alias("amount"),
            when(length(parse_processing_fees(payment)) > 0, fee_total(payment)).alias(
                "fee"
            ),
        )

    current_docs = get_current_payments(
        payment_docs,
        "created_on",
        "voided",
        transform("payments", parse_payment).alias("payments"),
    )
    return current_docs.select("created_on", "voided", inline("payments"))


def compute_fee_rates(payment_docs: DataFrame) -> DataFrame:
    """Compute fees as a share of payment volume by year, provider and card type, excluding voided payments."""
    return (
        explode_payments(payment_docs)
        .filter(~is_true(col("voided")) & (col("amount") > 0))
        .groupBy(year("created_on").alias("payment_year"), "provider", "card_type")
        .agg(
            count("*").alias("payment_count"),
            total(col("amount")).alias("volume"),
            total(col("fee")).alias("fees"),
            (total(col("fee")).cast("double") / total(col("amount"))).alias("fee_rate"),
            count_if(~is_true(col("fee") != 0)).alias("without_fee"),
        )
    )


def fit_fee_schedule(payment_docs: DataFrame) -> DataFrame:
    """Fit `fee = rate * amount + fixed_fee` by least squares for each provider and card type.

    A large `rmse` means that the fees do not follow a single schedule. The fit is null when all
    payments in a group have the same amount.
    """
    fee = col("fee").cast("double")
    amount = col("amount").cast("double")
    rate = regr_slope(fee, amount)
    residual_sum_of_squares = greatest(
        regr_syy(fee, amount) - rate * regr_sxy(fee, amount), lit(0.0)
    )
    regression_stats = {
        "rate": rate,
        "fixed_fee": regr_intercept(fee, amount),
        "rmse": sqrt(residual_sum_of_squares / count("*")),
    }
    amounts_vary = F.min("amount") < F.max("amount")
    return (
        explode_payments(payment_docs)
        .filter((col("amount") > 0) & col("fee").isNotNull())
        .groupBy("provider", "card_type")
        .agg(
            count("*").alias("payment_count"),
            *(
                when(amounts_vary, F.round(value, 6)).alias(name)
                for name, value in regression_stats.items()
            ),
        )
    )
