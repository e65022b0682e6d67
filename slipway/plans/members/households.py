"""Group buyers and the secondary members they list into households, linked transitively across orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    flatten,
    struct,
    transform,
    when,
    year,
)

from slipway.catalog import FormLabel
from slipway.functions.arrays import coalesce_to_empty
from slipway.functions.forms import answers
from slipway.functions.text import normalised
from slipway.operators.components import connected_components
from slipway.operators.skew import salted_join
from slipway.plans.shop.fold import in_report_years
from slipway.plans.shop.reports import on_memberships_report
from slipway.sinks.scratch import materialize, materialize_with_metric


def assign_households(order_docs: DataFrame) -> DataFrame:
    """Return one row per email address with its household, keyed by the household's minimum address."""
    buyer_email = _normalise_email(col("customer_email"))
    forms = flatten(array_compact("line_items.customizations"))
    partner_emails = transform(
        coalesce_to_empty(answers(forms, FormLabel.SECONDARY_EMAIL)), _normalise_email
    )
    mentions = materialize(
        order_docs.select(
            buyer_email.alias("buyer"), partner_emails.alias("partners"), "created_on"
        )
        .withColumn("email", explode(array_append("partners", col("buyer"))))
        .filter(col("email").isNotNull())
        .groupBy("email", "buyer")
        .agg(F.max(year("created_on")).alias("year"))
    )
    edges = (
        mentions.filter(col("buyer").isNotNull())
        .select("buyer", "email")
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "email")
    emails, email_count = materialize_with_metric(
        mentions.groupBy("email")
        .agg(F.max(when(col("buyer") == col("email"), col("year"))).alias("year"))
        .join(components, "email", "left")
        .withColumn("component", coalesce("component", "email"))
    )
    households = emails.groupBy("component").agg(
        F.min("email").alias("household"),
        count("*").alias("household_size"),
        F.max("year").alias("last_order_year"),
    )
    members = salted_join(emails, households, ["component"], row_count=email_count)
    return members.drop("component", "year")


def find_lapsed_households(
    orders: DataFrame,
    households: DataFrame,
    prior_years: Sequence[int],
    current_year: int,
) -> DataFrame:
    """Return households with a membership plan in `prior_years` but no orders in `current_year`.

    Unlike the lapsed members list, this recognises renewals under a partner's email address or with
    different email formatting. `orders` comes from `enrich_orders` and `households` from `assign_households`.
    """
    was_member = on_memberships_report(*prior_years)
    relevant_orders = orders.filter(was_member | in_report_years(current_year)).select(
        _normalise_email(col("email")).alias("email"),
        "modified_on",
        "order_id",
        "report_year",
        "name",
        "membership_type",
    )
    latest_order = F.max(
        struct(
            "modified_on", "order_id", "report_year", "email", "name", "membership_type"
        )
    )
    return (
        salted_join(relevant_orders, households, ["email"], "inner")
        .groupBy("household", "household_size")
        .agg(
            latest_order.alias("latest"),
            bool_or(col("report_year") == current_year).alias("is_back"),
        )
        .filter(~col("is_back"))
        .select(
            "household",
            "household_size",
            col("latest.report_year").alias("last_member_year"),
            "latest.email",
            "latest.name",
            "latest.membership_type",
        )
    )


def _normalise_email(text: Column) -> Column:
    return when(text.contains("@"), normalised(text))
