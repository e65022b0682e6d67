"""Enrich orders from their line items and form answers, producing the wide rows used by all shop reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, exists, when

from slipway.catalog import DEFAULT_CATALOG, Catalog, FormLabel
from slipway.functions.arrays import (
    first_element,
    last_element,
    length,
    select_struct_fields,
)
from slipway.functions.forms import (
    answer_after_last,
    has_label,
    concat_forms,
    last_answer,
)
from slipway.functions.logic import any_of, yes_no
from slipway.functions.money import PRICE_TYPE, parse_amount
from slipway.functions.text import full_name, format_postal_address, strip_space
from slipway.functions.times import in_year

CONTACT_COLUMNS = (
    "name",
    "email",
    "home_address",
    "home_phone",
    "cell_phone",
    "emergency_phone",
)


def enrich_orders(
    order_docs: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Add the report columns and `report_year` to each order document.

    If a question has multiple answers, the last is used, ordered by line and then by position in the
    form. All expressions are row-level, so no shuffle is needed, and Spark computes only the
    columns that a report selects.
    """
    line_fields = _extract_line_fields(catalog)
    report_columns = {
        **_sale_columns(catalog),
        **_contact_columns(catalog),
        **_household_columns(catalog),
        **_boat_columns(),
    }
    return (
        order_docs.withColumns(line_fields)
        .withColumns(report_columns)
        .drop(*line_fields)
    )


def in_report_years(*years: int | None) -> Column:
    """Match rows with a non-null `report_year` and `modified_on` in one of `years`; None matches any year."""
    has_report_year = col("report_year").isNotNull()
    if None in years:
        return has_report_year
    return has_report_year & any_of(in_year(col("modified_on"), year) for year in years)


def _extract_line_fields(catalog: Catalog) -> dict[str, Column]:
    """Extract the line item fields that the report columns depend on, once per row."""

    def filter_lines(field: str, predicate: Callable[[Column], Column]) -> Column:
        return F.filter(
            select_struct_fields(col("line_items"), "product_name", field), predicate
        )

    def is_plan(line: Column) -> Column:
        return catalog.is_plan(line["product_name"])

    def is_mooring(line: Column) -> Column:
        return catalog.is_mooring(line["product_name"])

    def has_phone_field(line: Column) -> Column:
        form = line["customizations"]
        has_plan_phone = is_plan(line) & has_label(form, FormLabel.HOME_PHONE)
        return has_plan_phone | (is_mooring(line) & has_label(form, FormLabel.PHONE))

    def has_mooring_color(line: Column) -> Column:
        return is_mooring(line) & (length(line["variant_options"]) > 0)

    return {
        "products": col("line_items.product_name"),
        "plan_form": concat_forms(filter_lines("customizations", is_plan)),
        "mooring_form": concat_forms(filter_lines("customizations", is_mooring)),
        "phone_product": last_element(filter_lines("customizations", has_phone_field))[
            "product_name"
        ],
        "mooring_options": last_element(
            filter_lines("variant_options", has_mooring_color)
        )["variant_options"],
    }


def _sale_columns(catalog: Catalog) -> dict[str, Column]:
    products = col("products")
    return {
        "report_year": catalog.report_year(col("modified_on")),
        "is_reported": exists(products, catalog.is_reported),
        "membership_type": last_element(F.filter(products, catalog.is_plan)),
        "mooring_location": last_element(F.filter(products, catalog.is_mooring)),
        "mooring_services": yes_no(array_contains(products, catalog.mooring_service)),
        "fulfillment": col("fulfillment_status"),
        "price": parse_amount(col("grand_total"), PRICE_TYPE),
        "discount": parse_amount(col("discount_total"), PRICE_TYPE),
    }


def _contact_columns(catalog: Catalog) -> dict[str, Column]:
    billing = col("billing_address")
    plan_form = col("plan_form")
    plan_phone = strip_space(last_answer(plan_form, FormLabel.HOME_PHONE))
    return {
        "name": full_name(billing["first_name"], billing["last_name"]),
        "email": col("customer_email"),
        "home_address": when(
            has_label(plan_form, FormLabel.PRIMARY_ADDRESS),
            last_answer(plan_form, FormLabel.PRIMARY_ADDRESS),
        ).otherwise(format_postal_address(billing)),
        "plan_home_phone": plan_phone,
        "home_phone": when(
            catalog.is_mooring(col("phone_product")),
            last_answer(col("mooring_form"), FormLabel.PHONE),
        ).otherwise(plan_phone),
        "cell_phone": strip_space(last_answer(plan_form, FormLabel.CELL_PHONE)),
        "emergency_contact": last_answer(plan_form, FormLabel.EMERGENCY_NAME),
        "emergency_phone": strip_space(
            last_answer(plan_form, FormLabel.EMERGENCY_PHONE)
        ),
    }


def _household_columns(catalog: Catalog) -> dict[str, Column]:
    plan_form = col("plan_form")
    consent = yes_no(
        last_answer(plan_form, catalog.photo_label) == catalog.photo_consent
    )
    has_photo_question = has_label(plan_form, catalog.photo_label)
    columns = {
        "renewal_type": last_answer(plan_form, FormLabel.RENEWAL),
        "secondary_name": last_answer(plan_form, FormLabel.SECONDARY_NAME),
        "secondary_email": last_answer(plan_form, FormLabel.SECONDARY_EMAIL),
        "photo_ok": when(has_photo_question, consent).otherwise("Not Applicable"),
    }
    for child_no, label in enumerate(FormLabel.CHILDREN, start=1):
        columns[f"child{child_no}_name"] = last_answer(plan_form, label)
        columns[f"child{child_no}_dob"] = answer_after_last(plan_form, label)
    return columns


def _boat_columns() -> dict[str, Column]:
    mooring_form = col("mooring_form")
    return {
        "mooring_color": first_element(col("mooring_options"))["value"],
        "boat_type": last_answer(mooring_form, FormLabel.BOAT_TYPE),
        "boat_color": last_answer(mooring_form, FormLabel.BOAT_COLOR),
        "town_permit_no": last_answer(mooring_form, FormLabel.BOAT_PERMIT),
    }
