"""Customer address history, profiles and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from slipway.functions.logic import is_true
from slipway.functions.money import parse_amount, total
from slipway.functions.text import full_name, is_filled, normalised
from slipway.operators.ordered import (
    running_count,
    running_last,
    with_running_aggregates,
)
from slipway.plans.current import (
    get_current_appointments,
    get_current_orders,
    get_current_payments,
)
from slipway.sinks.scratch import materialize

_ADDRESS_FIELDS = ("address1", "address2", "city", "state", "postal_code")
# 2^14 registers: each sketch takes 16 KB, with a typical error below 1%.
_SKETCH_BITS = 14


def build_address_history(order_docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's billing address from their orders."""
    address = struct(*(f"billing_address.{field}" for field in _ADDRESS_FIELDS))
    orders = get_current_orders(
        order_docs,
        col("customer_email").alias("email"),
        "created_on",
        address.alias("address"),
    ).filter(is_filled(col("email")) & is_filled(col("address.address1")))
    address_changed = ~col("address").eqNullSafe(col("address_before"))
    orders_with_period = with_running_aggregates(
        materialize(orders),
        ["email"],
        ["created_on", "order_id"],
        {"address_before": running_last(col("address"), includes_row=False)},
        {"own_period": running_count(address_changed)},
    )
    # Replicate each period's first order into the previous period to set that period's `valid_to`.
    period = col("own_period").cast("int")
    target_periods = when(
        address_changed & (period > 1), array(period, period - 1)
    ).otherwise(array(period))
    is_in_period = col("period_no") == period
    return (
        orders_with_period.withColumn("period_no", explode(target_periods))
        .groupBy("email", "period_no")
        .agg(
            F.min(when(is_in_period, col("address"))).alias("address"),
            F.min("created_on").alias("valid_from"),
            F.min(when(~is_in_period, col("created_on"))).alias("valid_to"),
            count_if(is_in_period).alias("order_count"),
        )
        .select(
            "email", "period_no", "address.*", "valid_from", "valid_to", "order_count"
        )
    )


def build_customer_profiles(
    order_docs: DataFrame, payment_docs: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Aggregate orders, payments and bookings into one row per lowercased email address."""
    email = normalised(col("customer_email")).alias("email")
    name = full_name(
        col("billing_address.first_name"), col("billing_address.last_name")
    )
    order_total = parse_amount(col("grand_total")).alias("total")
    orders = (
        get_current_orders(
            order_docs, email, "created_on", name.alias("name"), order_total
        )
        .groupBy("email")
        .agg(
            max_by("name", struct("created_on", "order_id")).alias("name"),
            count("*").alias("order_count"),
            total(col("total")).alias("ordered_total"),
            F.min("created_on").alias("first_order_on"),
            F.max("created_on").alias("last_order_on"),
        )
    )
    paid_amount = when(~is_true(col("voided")), parse_amount(col("total")))
    payments = (
        get_current_payments(payment_docs, email, paid_amount.alias("paid"))
        .groupBy("email")
        .agg(count("*").alias("payment_count"), total(col("paid")).alias("paid_total"))
    )
    type_sort_key = struct(isnull("type_name"), -col("count"), "type_name")
    bookings = (
        get_current_appointments(
            appointments, normalised(col("email")).alias("email"), "type_name"
        )
        .groupBy("email", "type_name")
        .count()
        .groupBy("email")
        .agg(
            F.sum("count").alias("booking_count"),
            min_by("type_name", type_sort_key).alias("favourite_type"),
        )
    )
    zero_fill_columns = (
        "order_count",
        "ordered_total",
        "payment_count",
        "paid_total",
        "booking_count",
    )
    return (
        orders.join(payments, "email", "full")
        .join(bookings, "email", "full")
        .filter(is_filled(col("email")))
        .fillna(dict.fromkeys(zero_fill_columns, 0))
    )


def estimate_distinct_customers(
    order_docs: DataFrame, appointments: DataFrame
) -> DataFrame:
    """Estimate distinct buyers, bookers and their union per month, per year and overall.

    Each table is scanned once to build a HyperLogLog sketch per month and source. All other estimates
    come from unions of those sketches, so email addresses are never shuffled.
    """

    def select_activity(
        df: DataFrame, email_column: str, time_column: str, is_purchase: bool
    ) -> DataFrame:
        return df.select(
            F.year(time_column).alias("activity_year"),
            F.month(time_column).alias("activity_month"),
            lit(is_purchase).alias("buys"),
            normalised(col(email_column)).alias("email"),
        )

    def estimate_distinct(condition: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(when(condition, col("sketch")), True))

    sketches = materialize(
        select_activity(order_docs, "customer_email", "created_on", is_purchase=True)
        .union(select_activity(appointments, "email", "saved_at", is_purchase=False))
        .filter(is_filled(col("email")))
        .groupBy("activity_year", "activity_month", "buys")
        .agg(hll_sketch_agg("email", _SKETCH_BITS).alias("sketch"))
    )
    estimates = [
        estimate_distinct(col("buys")).alias("buyers"),
        estimate_distinct(~col("buys")).alias("bookers"),
        estimate_distinct(lit(True)).alias("people"),
    ]
    year, month = "activity_year", "activity_month"
    by_period = sketches.groupingSets([[year, month], [year]], year, month).agg(
        *estimates
    )
    return by_period.unionByName(sketches.agg(*estimates), allowMissingColumns=True)
