"""Rosters with one row per person or boat, for searchable dashboards.

Unlike the yearly reports, rosters keep every answer to a repeated question, so an order line fans
out to one row per combination of answers. Use `audit_roster_fanout` to find the affected lines.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    greatest,
    inline,
    lit,
    posexplode,
    struct,
    try_add,
    try_multiply,
    when,
)

from slipway.catalog import DEFAULT_CATALOG, Catalog, FormLabel
from slipway.functions.arrays import length, select_struct_fields
from slipway.functions.forms import get_answer_after, answers, first_answer
from slipway.functions.logic import first_matching_case, yes_no
from slipway.functions.text import is_filled, matches_search, contains_any
from slipway.functions.times import in_year
from slipway.operators.skew import salted_join
from slipway.operators.unnest import explode_combinations, with_column_evaluated_once
from slipway.plans.shop.flat_orders import with_parsed_form
from slipway.sources.schemas import OPTIONS
from slipway.sources.wire import parse_json_list

# Person fields on a membership form, as (column, label, relationship).
_PERSON_FIELDS = (
    ("primary_name", FormLabel.PRIMARY_NAME, "Primary Member"),
    ("secondary_name", FormLabel.SECONDARY_NAME, "Secondary Member"),
    *(
        (f"child{number}_name", label, "Child Member")
        for number, label in enumerate(FormLabel.CHILDREN, 1)
    ),
)
_NESTED_ROSTER_CHILDREN = FormLabel.CHILDREN[:4]
_MOORING_LABELS = {
    "primary_name": FormLabel.NAME,
    "primary_email": FormLabel.EMAIL,
    "type_of_boat": FormLabel.BOAT_TYPE,
    "color": FormLabel.BOAT_COLOR,
    "town_boat_permit": FormLabel.BOAT_PERMIT,
    "identify_boat": FormLabel.BOAT_FEATURES,
    "address": FormLabel.ADDRESS,
    "phone": FormLabel.PHONE,
    "wished_location": FormLabel.LOCATION,
}
_MOORING_OPTIONS = {"letter": "Letter", "mooring_row": "Row"}
_SHORELINE = "Shoreline"


def on_member_roster(product: Column) -> Column:
    """Return a predicate matching products included in `member_roster`."""
    return contains_any(product, "membership")


def on_nested_roster(product: Column) -> Column:
    """Return a case-sensitive predicate matching products included in `nested_member_roster`."""
    return product.contains("Member")


def on_mooring_roster(product: Column) -> Column:
    """Return a predicate matching products included in `build_mooring_roster`."""
    return contains_any(product, "moorings")


def is_roster_service(product: Column, catalog: Catalog = DEFAULT_CATALOG) -> Column:
    """Return a predicate matching products that `build_mooring_roster` treats as the mooring service."""
    return contains_any(product, catalog.mooring_service)


def member_roster(
    order_lines: DataFrame,
    year: int,
    search: str = "",
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Return everyone on the year's memberships whose name matches `search`, with household details."""
    lines = order_lines.filter(
        in_year(col("created_on"), year) & on_member_roster(col("product_name"))
    )
    person_structs = [
        struct(
            col(column).alias("member_name"), lit(relationship).alias("relationship")
        )
        for column, _, relationship in _PERSON_FIELDS
    ]
    return (
        explode_combinations(
            with_parsed_form(lines), _member_lookups(col("form"), catalog)
        )
        .select("*", inline(array(*person_structs)))
        .filter(
            is_filled(col("member_name")) & matches_search(col("member_name"), search)
        )
        .select(
            "id",
            "order_number",
            "created_on",
            "product_name",
            "renewal_type",
            "home_address",
            "home_phone",
            "cell_phone",
            "member_name",
            "primary_email",
            "emergency_contact",
            "emergency_phone",
            "child_photo",
            "customizations",
            "relationship",
            "primary_name",
        )
    )


def audit_roster_fanout(
    order_lines: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Find membership lines that `member_roster` fans out or drops.

    Row counts are derived from the answer counts, without building the roster.
    """
    lookups = _member_lookups(col("form"), catalog)
    answers_struct = struct(*(values.alias(name) for name, values in lookups.items()))
    fanout_factors = {
        name: greatest(length(col("found")[name]), lit(1)) for name in lookups
    }
    name_counts = {
        name: length(F.filter(col("found")[name], is_filled))
        for name, _, _ in _PERSON_FIELDS
    }
    combination_count = reduce(
        try_multiply, fanout_factors.values(), lit(1).cast("long")
    )
    rows_per_field = [
        call_function("div", col("combinations"), fanout_factors[name])
        * name_counts[name]
        for name in name_counts
    ]
    issue = first_matching_case(
        {
            "missing": col("people") == 0,
            "multiplied": ~col("combinations").eqNullSafe(1),
        }
    )
    lines = with_parsed_form(order_lines.filter(on_member_roster(col("product_name"))))
    return (
        with_column_evaluated_once(lines, "found", answers_struct)
        .withColumns(
            {
                "combinations": combination_count,
                "people": reduce(operator.add, name_counts.values()),
            }
        )
        .filter(issue.isNotNull())
        .select(
            "id",
            "order_number",
            F.year("created_on").alias("order_year"),
            issue.alias("issue"),
            "combinations",
            "people",
            reduce(try_add, rows_per_field).alias("roster_rows"),
        )
    )


def build_mooring_roster(
    order_lines: DataFrame, year: int, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Return the year's moored boats with owner, location and whether the order includes the service."""
    product = col("product_name")
    serviced_orders = order_lines.filter(is_roster_service(product, catalog)).select(
        "order_number", lit(True).alias("serviced")
    )
    moorings = order_lines.filter(
        in_year(col("created_on"), year) & on_mooring_roster(product)
    )
    lines = with_parsed_form(
        salted_join(moorings, serviced_orders.distinct(), ["order_number"])
    )
    lines = with_column_evaluated_once(
        lines,
        "options",
        parse_json_list(lines.sparkSession, col("variant_options"), OPTIONS),
    )
    lookups = {
        name: answers(col("form"), label) for name, label in _MOORING_LABELS.items()
    } | {
        name: answers(col("options"), option, label_field="option_name")
        for name, option in _MOORING_OPTIONS.items()
    }
    is_shoreline = contains_any(product, _SHORELINE) | col("mooring_row").isNull()
    return (
        explode_combinations(lines, lookups)
        .filter(is_filled(col("primary_name")))
        .select(
            product.alias("location"),
            "primary_name",
            "primary_email",
            "type_of_boat",
            "color",
            "letter",
            when(is_shoreline, _SHORELINE)
            .otherwise(col("mooring_row"))
            .alias("mooring_row"),
            "town_boat_permit",
            "identify_boat",
            "address",
            "phone",
            yes_no(col("serviced")).alias("mooring_services"),
        )
    )


def nested_member_roster(
    order_docs: DataFrame,
    year: int,
    search: str = "",
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Build the year's deduplicated member roster from nested documents, with children's birth dates."""
    form = col("customizations")
    relation = col("person.label")
    member_name = col("person.value")
    items = select_struct_fields(col("line_items"), "product_name", "customizations")
    lines = (
        order_docs.filter(in_year(col("created_on"), year))
        .select("created_on", "customer_email", inline(items))
        .filter(on_nested_roster(col("product_name")))
        .withColumn("primary_name", first_answer(form, *FormLabel.PRIMARY_NAMES))
    )
    is_primary = relation.isin(*FormLabel.PRIMARY_NAMES)
    is_child = relation.isin(*_NESTED_ROSTER_CHILDREN)
    lookups = {
        name: array_distinct(values)
        for name, values in _household_lookups(form, catalog).items()
    }
    people = (
        lines.withColumns(lookups)
        .select("*", posexplode(form).alias("at", "person"))
        .filter(is_primary | is_child | (relation == FormLabel.SECONDARY_NAME))
        .filter(is_filled(member_name) & matches_search(member_name, search))
        .withColumn("date_of_birth", when(is_child, get_answer_after(form, col("at"))))
    )
    return (
        explode_combinations(people, {name: col(name) for name in lookups})
        .select(
            "created_on",
            col("customer_email").alias("primary_email"),
            "product_name",
            relation.alias("relation"),
            member_name.alias("member_name"),
            col("home_address").alias("address"),
            col("child_photo").alias("photography"),
            "home_phone",
            "cell_phone",
            "emergency_contact",
            "emergency_phone",
            "date_of_birth",
            "renewal_type",
            when(~is_primary, col("primary_name")).alias("primary_member_name"),
        )
        .distinct()
    )


def _household_lookups(form: Column, catalog: Catalog) -> dict[str, Column]:
    return {
        "renewal_type": answers(form, FormLabel.RENEWAL),
        "home_address": answers(form, FormLabel.PRIMARY_ADDRESS, FormLabel.ADDRESS),
        "home_phone": answers(form, FormLabel.HOME_PHONE),
        "cell_phone": answers(form, FormLabel.CELL_PHONE),
        "emergency_contact": answers(form, FormLabel.EMERGENCY_NAME),
        "emergency_phone": answers(form, FormLabel.EMERGENCY_PHONE),
        "child_photo": answers(form, catalog.photo_label),
    }


def _member_lookups(form: Column, catalog: Catalog) -> dict[str, Column]:
    return {
        **_household_lookups(form, catalog),
        "primary_email": answers(form, FormLabel.PRIMARY_EMAIL),
        **{column: answers(form, label) for column, label, _ in _PERSON_FIELDS},
    }
