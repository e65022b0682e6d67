"""Yearly membership history.

Customers are identified by exact email address. A customer is a member in each year they placed an
order whose current version includes a plan. Orders are first aggregated to one row per customer and
year, so the size of every window below is bounded by the number of years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.functions.text import is_filled
from slipway.operators.skew import salted_join
from slipway.plans.current import get_current_orders
from slipway.plans.shop.fold import enrich_orders
from slipway.sinks.scratch import materialize_with_metric


def get_plan_orders(
    order_docs: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Return current membership orders with their `plan` and the renewal type given on the form (`claim`)."""
    orders = get_current_orders(
        enrich_orders(order_docs, catalog),
        "order_number",
        "email",
        "created_on",
        F.year("created_on").alias("member_year"),
        catalog.plan_of(col("membership_type")).alias("plan"),
        col("renewal_type").alias("claim"),
    )
    return orders.filter(col("plan").isNotNull() & is_filled(col("email")))


def build_member_years(orders: DataFrame) -> DataFrame:
    """Aggregate `get_plan_orders` output by customer and year, with the latest plan and `previous_year`."""
    member_years = orders.groupBy("email", "member_year").agg(
        count("*").alias("order_count"),
        max_by("plan", struct("created_on", "order_id")).alias("plan"),
    )
    return member_years.withColumn(
        "previous_year", lag("member_year").over(_customer_year_window())
    )


def count_membership_changes(member_years: DataFrame) -> DataFrame:
    """Count new, renewed, returned and lapsed members for every year from the first to the last."""
    gap_years = col("member_year") - col("previous_year") - 1
    counts = member_years.groupBy("member_year").agg(
        count("*").alias("members"),
        count_if(gap_years.isNull()).alias("new_members"),
        count_if(gap_years == 0).alias("renewed"),
        count_if(gap_years > 0).alias("returned"),
    )
    previous_member_count = lag("members", default=0).over(
        Window.orderBy("member_year")
    )
    return _fill_missing_years(counts, []).withColumn(
        "lapsed", previous_member_count - col("renewed")
    )


def compute_cohort_retention(member_years: DataFrame) -> DataFrame:
    """Compute yearly retention for each cohort, grouping members by their first membership year."""
    counts = (
        member_years.withColumn(
            "cohort_year", F.min("member_year").over(_customer_year_window())
        )
        .groupBy("cohort_year", "member_year")
        .agg(count("*").alias("members"))
    )
    cohort_size = F.max("members").over(Window.partitionBy("cohort_year"))
    return _fill_missing_years(counts, ["cohort_year"]).select(
        "cohort_year",
        "member_year",
        cohort_size.alias("cohort_size"),
        "members",
        (col("members") / cohort_size).alias("retention"),
    )


def plan_transitions(member_years: DataFrame) -> DataFrame:
    """Count year-over-year member transitions from each plan to each plan, or to 'Lapsed'."""
    is_retained = (
        lead("member_year").over(_customer_year_window()) == col("member_year") + 1
    )
    to_plan = when(is_retained, lead("plan").over(_customer_year_window())).otherwise(
        "Lapsed"
    )
    counts = (
        member_years.withColumn("to_plan", to_plan)
        .groupBy("member_year", "plan", "to_plan")
        .agg(count("*").alias("members"))
    )
    plan_member_count = F.sum("members").over(Window.partitionBy("member_year", "plan"))
    return (
        counts.withColumn("last_year", _last_year())
        .filter(col("member_year") < col("last_year"))
        .select(
            col("member_year").alias("from_year"),
            col("plan").alias("from_plan"),
            "to_plan",
            "members",
            (col("members") / plan_member_count).alias("share"),
        )
    )


def find_membership_streaks(member_years: DataFrame) -> DataFrame:
    """Find each customer's streaks of consecutive membership years (gaps and islands)."""
    year = col("member_year")
    streaks, last_year = materialize_with_metric(
        member_years.withColumn(
            "run", year - row_number().over(_customer_year_window())
        )
        .groupBy("email", "run")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            count("*").cast("int").alias("years"),
            F.sum("order_count").alias("order_count"),
            min_by(year - col("previous_year") - 1, year).alias("gap_before"),
        )
        .drop("run"),
        F.max("last_year"),
    )
    return streaks.withColumn("ongoing", col("last_year") == lit(last_year))


def find_renewal_type_mismatches(orders: DataFrame) -> DataFrame:
    """Find `get_plan_orders` rows marked 'New' for a former member or 'Renewal' for a first-time member.

    Orders from the first year with members are excluded because there is no earlier history.
    """
    orders, (order_count, first_year) = materialize_with_metric(
        orders, struct(count("*"), F.min("member_year"))
    )
    join_keys = ["email", "member_year"]
    history = build_member_years(orders).select(
        *join_keys, col("previous_year").alias("last_member_year")
    )
    mismatched_type = when(isnull("last_member_year"), "Renewal").otherwise("New")
    return (
        salted_join(orders, history, join_keys, row_count=order_count)
        .filter(
            (col("member_year") > lit(first_year)) & (col("claim") == mismatched_type)
        )
        .select("order_id", "order_number", *join_keys, "claim", "last_member_year")
    )


def _customer_year_window() -> WindowSpec:
    return Window.partitionBy("email").orderBy("member_year")


def _last_year() -> Column:
    """Return the last year with members. The window is unpartitioned, so use only on yearly aggregates."""
    return F.max("member_year").over(Window.partitionBy())


def _fill_missing_years(counts: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Zero-fill missing yearly counts, from each key's first year to the last year overall."""
    year = col("member_year")
    next_year = lead(year).over(Window.partitionBy(*partition_keys).orderBy(year))
    measures = [
        name for name in counts.columns if name not in (*partition_keys, "member_year")
    ]
    return (
        counts.withColumn("until", coalesce(next_year - 1, _last_year()))
        .withColumn("shown", explode(sequence(year, "until")))
        .select(
            *partition_keys,
            col("shown").alias("member_year"),
            *(
                when(col("shown") == year, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
