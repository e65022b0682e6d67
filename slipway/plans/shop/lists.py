"""Operational lists for staff, derived from the yearly reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    day,
    explode,
    inline,
    isnull,
    lit,
    month,
    struct,
    when,
)

from slipway.functions.logic import first_matching_case, yes_no
from slipway.functions.text import is_filled, normalised
from slipway.functions.times import free_text_date
from slipway.operators.skew import salted_join
from slipway.plans.shop.fold import in_report_years
from slipway.plans.shop.reports import (
    CHILD_NUMBERS,
    MOORING_COLUMNS,
    memberships_report,
    moorings_report,
)

_EMAIL_PATTERN = r"(?U)\A[^\s@]++@[^\s@.]*+\.[^\s@]*+\z"


def build_children_roster(memberships: DataFrame, age_on: date) -> DataFrame:
    """Return each child on a memberships report, with their age in completed years as of `age_on`."""
    child_structs = [
        struct(
            lit(child_no).alias("child_no"),
            col(f"child{child_no}_name").alias("child_name"),
            col(f"child{child_no}_dob").alias("dob"),
        )
        for child_no in CHILD_NUMBERS
    ]
    birth_date = col("birth_date")
    is_before_birthday = (
        month(birth_date) * 100 + day(birth_date) > age_on.month * 100 + age_on.day
    )
    age = when(
        birth_date <= lit(age_on),
        age_on.year - F.year(birth_date) - is_before_birthday.cast("int"),
    )
    household_columns = ("photo_ok", "emergency_contact", "emergency_phone")
    return (
        memberships.select(
            "order_number", *household_columns, inline(array(*child_structs))
        )
        .filter(is_filled(col("child_name")))
        .withColumn("birth_date", free_text_date(col("dob")))
        .select(
            "order_number",
            "child_no",
            "child_name",
            birth_date,
            age.alias("age"),
            *household_columns,
        )
        .distinct()
    )


def mailing_list(memberships: DataFrame) -> DataFrame:
    """Return the valid email addresses of primary and secondary members, lowercased and deduplicated.

    The name for each address is chosen by preferring primary members, then the highest order number.
    """
    contacts = array(
        struct(lit(False).alias("is_secondary"), "email", "name"),
        struct(
            lit(True).alias("is_secondary"),
            col("secondary_email").alias("email"),
            col("secondary_name").alias("name"),
        ),
    )
    order_contacts = (
        memberships.select("order_number", inline(contacts))
        .withColumn("email", normalised(col("email")))
        .filter(col("email").rlike(_EMAIL_PATTERN))
        .groupBy("email", "order_number")
        .agg(F.min(struct("is_secondary", isnull("name"), "name")).alias("contact"))
    )
    is_primary = (~col("contact.is_secondary")).alias("is_primary")
    return (
        order_contacts.groupBy("email")
        .agg(
            F.max(struct(is_primary, "order_number", "contact.name")).alias("best"),
            count("*").alias("order_count"),
        )
        .select(
            "email",
            when(col("best.is_primary"), "primary")
            .otherwise("secondary")
            .alias("member_role"),
            "best.name",
            "best.order_number",
            "order_count",
        )
    )


def build_moorings_with_separate_services(orders: DataFrame, year: int) -> DataFrame:
    """Build the moorings report, including services that the customer bought in a separate order."""
    email = col("email")
    has_service = col("mooring_services") == "Yes"
    is_service_only = (
        in_report_years(year) & has_service & col("mooring_location").isNull()
    )
    service_buyers = orders.filter(is_service_only & is_filled(email)).select(
        email, lit(True).alias("bought")
    )
    service_source = first_matching_case(
        {"same_order": has_service, "other_order": col("bought")}
    )
    return (
        salted_join(moorings_report(orders, year), service_buyers.distinct(), ["email"])
        .select(*MOORING_COLUMNS, service_source.alias("service_source"))
        .withColumn("mooring_services", yes_no(col("service_source").isNotNull()))
    )


def moorings_without_membership(orders: DataFrame, year: int) -> DataFrame:
    """Return moorings held by non-members in `year`, with each holder's last prior membership year."""
    last_member_years = (
        memberships_report(orders)
        .filter(col("report_year") <= year)
        .select(
            "report_year", explode(array("email", "secondary_email")).alias("email")
        )
        .filter(is_filled(col("email")))
        .groupBy("email")
        .agg(F.max("report_year").alias("last_member_year"))
    )
    return (
        salted_join(moorings_report(orders, year), last_member_years, ["email"])
        .filter(~col("last_member_year").eqNullSafe(year))
        .select(*MOORING_COLUMNS, "last_member_year")
    )
