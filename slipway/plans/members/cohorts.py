"""Prior-year member cohorts and lapsed members. All `orders` inputs come from `enrich_orders`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slipway.functions.text import is_filled, normalised
from slipway.operators.similarity import find_similar_pairs
from slipway.operators.skew import salted_join, tiled_join
from slipway.plans.shop.fold import in_report_years
from slipway.plans.shop.reports import MEMBERSHIP_COLUMNS, on_memberships_report
from slipway.sinks.scratch import materialize

COHORT_COLUMNS = tuple(name for name in MEMBERSHIP_COLUMNS if name != "photo_ok")
LAPSED_SHEET = "Not Renewed"


def get_cohort_members(orders: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return memberships for the given years, omitting `photo_ok` and using the plan's home phone."""
    members = orders.filter(on_memberships_report(*years))
    return members.withColumn("home_phone", col("plan_home_phone")).select(
        "report_year", *COHORT_COLUMNS
    )


def filter_lapsed_members(
    members: DataFrame, orders: DataFrame, current_year: int
) -> DataFrame:
    """Return members whose exact `email` matches no current-year order for any product."""
    current_emails = (
        orders.filter(in_report_years(current_year)).select("email").distinct()
    )
    return salted_join(
        members, current_emails, ["email"], "left_anti", nulls_match=True
    )


def build_cohort_lists(
    members: DataFrame, prior_years: Sequence[int], current_year: int
) -> dict[str, DataFrame]:
    """Split `get_cohort_members` output into one list per prior year plus a combined list, keyed by title."""
    yearly_lists = {
        str(year): members.filter(col("report_year") == year) for year in prior_years
    }
    return {**yearly_lists, f"Prior {current_year} All": members}


def build_campaign_lists(
    members: DataFrame, orders: DataFrame, prior_years: Sequence[int], current_year: int
) -> dict[str, DataFrame]:
    """Return the lists from `build_cohort_lists` plus a list of lapsed members."""
    lapsed = filter_lapsed_members(members, orders, current_year)
    return {
        **build_cohort_lists(members, prior_years, current_year),
        LAPSED_SHEET: lapsed,
    }


def find_probable_renewals(
    orders: DataFrame,
    prior_years: Sequence[int],
    current_year: int,
    max_edit_distance: int = 2,
) -> DataFrame:
    """Pair lapsed email addresses with current ones by fuzzy name matching within each postal code."""
    prior_members = _select_match_fields(
        orders.filter(on_memberships_report(*prior_years))
    )
    lapsed = materialize(
        filter_lapsed_members(prior_members, orders, current_year).distinct()
    )
    current = materialize(
        _select_match_fields(orders.filter(in_report_years(current_year))).distinct()
    )
    lapsed = lapsed.toDF("lapsed_email", "postal_code", "lapsed_name")
    current = current.toDF("current_email", "postal_code", "current_name")
    # Deduplicate names so each pair is compared once, however many email addresses share them.
    similar_names = find_similar_pairs(
        lapsed.drop("lapsed_email").distinct(),
        current.drop("current_email").distinct(),
        ["postal_code"],
        "lapsed_name",
        "current_name",
        max_edit_distance,
    )
    lapsed_matches = tiled_join(
        materialize(similar_names), lapsed, ["postal_code", "lapsed_name"]
    )
    return (
        tiled_join(lapsed_matches, current, ["postal_code", "current_name"])
        .groupBy("lapsed_email", "current_email")
        .agg(F.min("distance").alias("distance"))
    )


def _select_match_fields(orders: DataFrame) -> DataFrame:
    billing_address = col("billing_address")
    has_required_fields = is_filled(col("email"))
    for field in ("first_name", "last_name", "postal_code"):
        has_required_fields &= is_filled(billing_address[field])
    return orders.filter(has_required_fields).select(
        "email", "billing_address.postal_code", normalised(col("name")).alias("name")
    )
