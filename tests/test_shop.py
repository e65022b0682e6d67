"""Tests for the business rules of the shop reports and rosters, using handwritten orders."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from slipway.catalog import DEFAULT_CATALOG
from slipway.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from slipway.plans.finance.reports import balance_report
from slipway.plans.shop import lists, reports, rosters
from slipway.plans.shop.flat_orders import (
    flatten_orders,
    nest_lines,
    summarise_orders,
    with_parsed_form,
)
from slipway.plans.shop.fold import enrich_orders
from slipway.sources.order_hooks import check_deliveries
from slipway.sources.schemas import ORDER_LINES
from tests.support import (
    flat_line,
    line,
    order,
    collect_records,
    table,
    collect_sorted_tuples,
)

PLAN = "2023 Family Membership"


def fold_test_orders(spark, *orders, catalog=DEFAULT_CATALOG):
    return enrich_orders(table(spark, "order_docs", orders), catalog)


def test_home_phone_uses_last_value_and_is_trimmed_only_for_memberships(spark):
    membership = line(PLAN, ("Home Phone", "\u00a0111\t"))
    mooring = line("Shoreline", ("Phone", " 222 "))
    orders_df = fold_test_orders(
        spark,
        order("1", membership, mooring),
        order("2", mooring, membership, line("Water-Row A")),
    )
    assert collect_sorted_tuples(
        orders_df, "order_number", "home_phone", "plan_home_phone"
    ) == [
        ("1", " 222 ", "111"),
        ("2", "111", "111"),
    ]


def test_birth_date_is_not_read_from_next_line_item(spark):
    child_answers = [
        ("Child Family Member #1", "Bo"),
        ("Any", "3/7/2015"),
        ("Child Family Member #2", "Cy"),
    ]
    orders_df = fold_test_orders(
        spark,
        order(
            "1",
            line(PLAN, *child_answers),
            line("Junior Membership", ("Comments", "hello")),
        ),
    )
    assert collect_sorted_tuples(
        orders_df, "membership_type", "child1_dob", "child2_name", "child2_dob"
    ) == [("Junior Membership", "3/7/2015", "Cy", None)]


def test_photo_consent_and_home_address(spark):
    orders_df = fold_test_orders(
        spark,
        order("1", line(PLAN)),
        order(
            "2",
            line(
                PLAN,
                (DEFAULT_CATALOG.photo_label, DEFAULT_CATALOG.photo_consent),
                ("Primary Address", "Afloat"),
            ),
        ),
        order(
            "3",
            line(PLAN, (DEFAULT_CATALOG.photo_label, None), ("Primary Address", None)),
        ),
    )
    assert collect_sorted_tuples(
        orders_df, "order_number", "photo_ok", "home_address"
    ) == [
        ("1", "Not Applicable", "1 Quay Road, Reedham, ZZ 00001"),
        ("2", "Yes", "Afloat"),
        ("3", "No", None),
    ]


def test_prefixed_mooring_is_reported_without_location(spark):
    products = [
        "2023 Water-Row B",
        "Water-Row B",
        "Water-Row G",
        "Family Membership 2023",
    ]
    orders_df = fold_test_orders(
        spark, *(order(product, line(product)) for product in products)
    )
    assert collect_sorted_tuples(
        reports.orders_report(orders_df), "order_number", "mooring_location"
    ) == [
        ("2023 Water-Row B", None),
        ("Water-Row B", "Water-Row B"),
    ]
    assert collect_sorted_tuples(
        reports.moorings_report(orders_df), "order_number"
    ) == [("Water-Row B",)]


def test_catalog_configures_products_and_year_end_cutoff(spark):
    before_cutoff = datetime(2023, 12, 29, 23, 59, 59)
    cutoff = datetime(2023, 12, 30)
    orders = [
        order("1", line("Shoreline"), at=before_cutoff),
        order("2", line("Shoreline"), at=cutoff),
        order("3", line("Water-Row G")),
    ]
    extended_catalog = replace(
        DEFAULT_CATALOG,
        closing_days=0,
        moorings=(*DEFAULT_CATALOG.moorings, "Water-Row G"),
    )
    assert collect_sorted_tuples(
        reports.moorings_report(fold_test_orders(spark, *orders), 2023), "order_number"
    ) == [("1",)]
    assert (
        reports.moorings_report(
            fold_test_orders(spark, *orders, catalog=extended_catalog), 2023
        ).count()
        == 3
    )


def test_child_age_increments_on_birthday(spark):
    birth_dates = ["7/1/2013", "7/2/2013", "7/2/2023", "soon"]
    orders = [
        order(dob, line(PLAN, ("Child Family Member #1", "Bo"), ("Born", dob)))
        for dob in birth_dates
    ]
    roster_df = lists.build_children_roster(
        reports.memberships_report(fold_test_orders(spark, *orders)), date(2023, 7, 1)
    )
    assert collect_sorted_tuples(roster_df, "order_number", "age") == list(
        zip(birth_dates, [10, 9, None, None], strict=True)
    )


def test_roster_fanout_from_repeated_answers_matches_audit(spark):
    member_answers = [
        ("Primary Member Name", "Ada"),
        ("Secondary Member Name", "Bo"),
        ("Secondary Member Name", ""),
    ]
    lines_df = table(
        spark,
        "order_lines",
        [
            flat_line(
                "twice",
                PLAN,
                *member_answers,
                ("Address", "x"),
                ("Primary Address", "x"),
            ),
            flat_line("nobody", PLAN, ("Primary Membership Name", "Cy")),
            flat_line("fine", "MEMBERSHIP", ("Child Family Member #5", "Di")),
        ],
    )
    counts_df = rosters.member_roster(lines_df, 2023).groupBy("member_name").count()
    assert collect_sorted_tuples(counts_df) == [("Ada", 4), ("Bo", 2), ("Di", 1)]
    assert collect_sorted_tuples(
        rosters.audit_roster_fanout(lines_df),
        "id",
        "issue",
        "combinations",
        "roster_rows",
    ) == [
        ("nobody", "missing", 1, 0),
        ("twice", "multiplied", 4, 6),
    ]


def test_service_lines_from_any_year_flag_mooring_without_duplicates(spark):
    services = [
        flat_line(line_id, "mooring services", created_on=datetime(2020, 1, 1))
        for line_id in "ab"
    ]
    lines_df = table(
        spark,
        "order_lines",
        [flat_line("c", "2023 Moorings", ("Name", "Ada")), *services],
    )
    roster_df = rosters.build_mooring_roster(lines_df, 2023)
    assert collect_sorted_tuples(roster_df, "mooring_row", "mooring_services") == [
        ("Shoreline", "Yes")
    ]


def test_flatten_and_nest_round_trip(spark):
    options = [{"option_name": "Row", "value": None}]
    lines = [
        line(PLAN, ("Q", 'a "b"\n'), (None, None), id="a"),
        line(None, id="b", variant_options=options),
    ]
    orders_df = table(spark, "order_docs", [order("1", *lines, order_id=None)])
    nested_df = nest_lines(flatten_orders(orders_df).select(*ORDER_LINES.names))
    assert collect_records(nested_df) == collect_records(orders_df)


def test_large_order_nests_into_one_document_with_total_counted_once(spark):
    products = ["Shoreline", "Junior Membership", "Cap", PLAN] + ["Cap"] * 9_997
    price_fields = {
        "quantity": 2,
        "unit_price_paid": Decimal("1.50"),
        "grand_total": Decimal(7),
    }
    lines = [
        flat_line(f"{n:05}", product, **price_fields)
        for n, product in enumerate(products)
    ]
    orders_df = nest_lines(table(spark, "order_lines", reversed(lines)))
    line_ids = [item["id"] for item in lines]
    assert collect_sorted_tuples(orders_df, "grand_total.value", "line_items.id") == [
        ("7.00", line_ids)
    ]
    summary_df = summarise_orders(orders_df)
    assert collect_sorted_tuples(
        summary_df, "lines_total", "line_ids", "membership_type", "mooring_location"
    ) == [(Decimal(30_003), line_ids, PLAN, "Shoreline")]


def test_balance_report_keeps_leading_space_in_email_unless_trimmed(spark):
    charge = {
        "id": "t",
        "created": 0,
        "description": "Charge for a@example.org",
        "amount": 1,
        "fee": 0,
    }
    transactions_df = table(spark, "balance_txns", [charge])
    assert collect_sorted_tuples(
        balance_report(transactions_df), "email", "paid_on"
    ) == [(" a@example.org", "January 01 1970")]
    assert collect_sorted_tuples(
        balance_report(transactions_df, trim_email=True), "email"
    ) == [("a@example.org",)]


@pytest.mark.parametrize(
    "after_a_load", [False, True], ids=["fresh session", "after a webhook load"]
)
def test_json_array_with_duplicate_key_and_invalid_element_parses_consistently_across_sessions(
    spark, after_a_load
):
    def make_lines_in_new_session():
        session = spark.newSession()
        assert session.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
        if after_a_load:
            check_deliveries(table(session, "order_hooks", []))
        # Synthetic JSON arrays, each with a duplicate key and a non-object element.
        json_fields = {
            "variant_options": '[{"optionName":"Row","value":"A","value":"B"},5]',
            "customizations": '[5,{"label":"Name","value":"Ada","value":"Ben"}]',
        }
        return table(
            session, "order_lines", [flat_line("1", "2023 Moorings", **json_fields)]
        )

    (mooring,) = collect_records(
        rosters.build_mooring_roster(make_lines_in_new_session(), 2023)
    )
    assert {"Ben", "B"} <= set(mooring.values())
    assert collect_sorted_tuples(
        with_parsed_form(make_lines_in_new_session()), "form.value"
    ) == [([None, "Ben"],)]
    (document,) = collect_records(nest_lines(make_lines_in_new_session()))
    assert document["line_items"][0]["variant_options"] == [
        {"option_name": "Row", "value": "B"},
        None,
    ]
