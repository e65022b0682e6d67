"""Queries for membership history, households and customer identities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs import member_lists
from slipway.plans.members import (
    cohorts,
    customers,
    history,
    households,
    mentions,
    people,
)
from slipway.plans.shop.fold import enrich_orders
from slipway.queries.defaults import CAMPAIGN_PRIOR_YEARS, CAMPAIGN_YEAR
from slipway.sinks.scratch import scratch_folder
from slipway.sources.tables import read_table


def cohort_reports(
    spark: SparkSession,
    data_dir: str,
    prior_years: Sequence[int] = CAMPAIGN_PRIOR_YEARS,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Return a member list for each prior year and a combined list across those years."""
    order_docs = read_table(spark, data_dir, "order_docs")
    return member_lists.write_cohort_lists(
        order_docs, prior_years, year, scratch_folder(spark)
    )


def lapsed_members_report(
    spark: SparkSession,
    data_dir: str,
    prior_years: Sequence[int] = CAMPAIGN_PRIOR_YEARS,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Return prior membership orders of customers with no orders in the given year."""
    order_docs = read_table(spark, data_dir, "order_docs")
    return member_lists.write_lapsed_members(
        order_docs, prior_years, year, scratch_folder(spark)
    )


def lapsed_probable_renewals(
    spark: SparkSession,
    data_dir: str,
    prior_years: Sequence[int] = CAMPAIGN_PRIOR_YEARS,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Find lapsed members who likely renewed under another address, matching on name and postal code."""
    orders = enrich_orders(read_table(spark, data_dir, "order_docs"))
    return cohorts.find_probable_renewals(orders, prior_years, year)


def lapsed_households(
    spark: SparkSession,
    data_dir: str,
    prior_years: Sequence[int] = CAMPAIGN_PRIOR_YEARS,
    year: int = CAMPAIGN_YEAR,
) -> DataFrame:
    """Find member households with no orders in the given year, with one contact per household."""
    order_docs = read_table(spark, data_dir, "order_docs")
    household_assignments = households.assign_households(order_docs)
    return households.find_lapsed_households(
        enrich_orders(order_docs), household_assignments, prior_years, year
    )


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers and the secondary members on their orders into households."""
    return households.assign_households(read_table(spark, data_dir, "order_docs"))


def person_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve person mentions across orders, forms and bookings to one identity per person."""
    person_mentions = mentions.extract_person_mentions(
        read_table(spark, data_dir, "order_docs"),
        read_table(spark, data_dir, "order_lines"),
        read_table(spark, data_dir, "appointments"),
    )
    return people.resolve_people(person_mentions)


def membership_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, renewed, returned and lapsed members per year."""
    return history.count_membership_changes(_load_member_years(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for each cohort of first-time members."""
    return history.compute_cohort_retention(_load_member_years(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between membership plans, including churn."""
    return history.plan_transitions(_load_member_years(spark, data_dir))


def membership_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's streaks of consecutive membership years, used to determine seniority."""
    return history.find_membership_streaks(_load_member_years(spark, data_dir))


def renewal_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find membership orders whose 'New' or 'Renewal' answer contradicts the customer's history."""
    return history.find_renewal_type_mismatches(
        history.get_plan_orders(read_table(spark, data_dir, "order_docs"))
    )


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each customer's billing address history with validity periods."""
    return customers.build_address_history(read_table(spark, data_dir, "order_docs"))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, payments and bookings into one row per customer."""
    return customers.build_customer_profiles(
        read_table(spark, data_dir, "order_docs"),
        read_table(spark, data_dir, "payment_docs"),
        read_table(spark, data_dir, "appointments"),
    )


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with orders, bookings or either, per month, per year and overall."""
    return customers.estimate_distinct_customers(
        read_table(spark, data_dir, "order_docs"),
        read_table(spark, data_dir, "appointments"),
    )


def _load_member_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.build_member_years(
        history.get_plan_orders(read_table(spark, data_dir, "order_docs"))
    )
