"""Monetary amounts as exact decimals. Malformed or overflowing amounts become null instead of raising."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    regexp_replace,
    transform,
    when,
)
from pyspark.sql.types import DecimalType

PRICE_TYPE = DecimalType(12, 2)
TOTAL_TYPE = DecimalType(20, 2)
_ADDEND_TYPE = DecimalType(18, 2)
_ACCUMULATOR_TYPE = DecimalType(36, 2)
_NUMBER_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d\d?)?\s*+\z"


def to_number(text: Column, decimal_type: DecimalType = _ADDEND_TYPE) -> Column:
    """Parse a string such as '12.50' as a decimal, rounding half up."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type))


def parse_amount(money: Column, decimal_type: DecimalType = _ADDEND_TYPE) -> Column:
    """Parse the shop's `{value: text}` money struct as a decimal."""
    return to_number(money["value"], decimal_type)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to currency units."""
    return cents.cast(DecimalType(19, 0)) * lit(Decimal("0.01"))


def total(value: Column) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0)).try_cast(TOTAL_TYPE)


def array_total(values: Column) -> Column:
    """Sum an array of amounts. Return 0 for a null or empty array, and null if any element is null."""
    zero = lit(0).cast(_ACCUMULATOR_TYPE)
    return aggregate(
        coalesce(values, array()),
        zero,
        lambda acc, x: (acc + x).cast(_ACCUMULATOR_TYPE),
    )


def parse_processing_fees(payment: Column) -> Column:
    """Parse a payment's processing fees, dropping invalid amounts."""
    fees = transform(
        payment["processing_fees"], lambda fee: parse_amount(fee["amount"])
    )
    return array_compact(fees)


def fee_total(payment: Column) -> Column:
    """Sum a payment's valid processing fees, returning 0 if there are none."""
    return array_total(parse_processing_fees(payment))


def dollar_text(text: Column) -> Column:
    """Format a price for the ledgers, trimming extra trailing zeros: '$180.0', '$195.5', '$99.99'."""
    digits = to_number(text, DecimalType(38, 18)).try_cast("string")
    return concat(lit("$"), regexp_replace(digits, r"(\.\d+?)0*\z", "$1"))
