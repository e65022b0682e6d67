"""Data quality checks for orders that are inconsistent, stale or not covered by the report rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    exists,
    inline,
    least,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
    year,
)

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.functions.logic import first_matching_case, is_true
from slipway.functions.money import (
    PRICE_TYPE,
    TOTAL_TYPE,
    parse_amount,
    array_total,
    total,
)
from slipway.plans.current import get_current_orders
from slipway.plans.shop import rosters
from slipway.plans.shop.flat_orders import item_revenue, line_revenue, priced_items


def order_totals_audit(order_docs: DataFrame) -> DataFrame:
    """Return one row per current order and violated amount rule. A missing amount counts as a violation."""

    def get_amount(name: str) -> Column:
        return parse_amount(col(name))

    def build_rule(name: str, actual: Column, expected: Column) -> Column:
        return struct(
            lit(name).alias("rule_name"),
            actual.try_cast(TOTAL_TYPE).alias("stated"),
            expected.try_cast(TOTAL_TYPE).alias("expected"),
        )

    def is_violated(rule: Column) -> Column:
        actual = rule["stated"]
        expected = rule["expected"]
        is_valid = when(rule["rule_name"] == "refund", actual <= expected).otherwise(
            actual == expected
        )
        return ~is_true(is_valid)

    charges = (
        get_amount("subtotal") + get_amount("shipping_total") + get_amount("tax_total")
    )
    rules = array(
        build_rule(
            "subtotal",
            get_amount("subtotal"),
            array_total(transform(priced_items(), item_revenue)),
        ),
        build_rule(
            "grand_total",
            get_amount("grand_total"),
            charges - get_amount("discount_total"),
        ),
        build_rule("refund", get_amount("refunded_total"), get_amount("grand_total")),
    )
    return (
        get_current_orders(
            order_docs, "order_number", F.filter(rules, is_violated).alias("broken")
        )
        .select("order_id", "order_number", inline("broken"))
        .select("order_id", "rule_name", "order_number", "stated", "expected")
    )


def year_end_gap_orders(
    order_docs: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Find plan and mooring orders whose report year is missing or differs from their creation year."""
    orders = get_current_orders(
        order_docs,
        "order_number",
        "customer_email",
        year("created_on").alias("created_year"),
        parse_amount(col("grand_total"), PRICE_TYPE).alias("grand_total"),
        exists("line_items.product_name", catalog.is_reported).alias("is_reported"),
    )
    report_year = catalog.report_year(col("modified_on"))
    issue = first_matching_case(
        {"lost": report_year.isNull(), "moved": report_year != col("created_year")}
    )
    return orders.filter(col("is_reported") & issue.isNotNull()).select(
        "order_id",
        "order_number",
        "customer_email",
        "modified_on",
        "created_year",
        report_year.alias("report_year"),
        issue.alias("issue"),
        "grand_total",
    )


def product_rule_coverage(
    order_lines: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Aggregate sales by product name and flag which reports and rosters include each product."""
    product = col("product_name")
    rules = {
        "report_plan": catalog.is_plan(product),
        "report_mooring": catalog.is_mooring(product),
        "report_service": product == catalog.mooring_service,
        "nested_roster": rosters.on_nested_roster(product),
        "roster_member": rosters.on_member_roster(product),
        "roster_mooring": rosters.on_mooring_roster(product),
        "roster_service": rosters.is_roster_service(product, catalog),
    }
    return (
        order_lines.groupBy(product)
        .agg(count("*").alias("line_count"), total(line_revenue()).alias("revenue"))
        .withColumns({name: is_true(rule) for name, rule in rules.items()})
    )


def reconcile_order_stores(order_docs: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Reconcile the nested and flat tables by order number to detect missed and stale loads.

    Line IDs are matched individually to avoid collecting an order's lines into a set.
    """
    items = transform(
        priced_items(),
        lambda item: struct(item["id"].alias("id"), item_revenue(item).alias("amount")),
    )
    nested = (
        get_current_orders(order_docs, "order_number", items.alias("items"))
        .select(
            "order_number", "modified_on", posexplode_outer("items").alias("at", "item")
        )
        .select(
            "order_number",
            "item.id",
            col("at").isNotNull().cast("int").alias("nested_lines"),
            col("item.amount").alias("nested_amount"),
            col("modified_on").alias("nested_modified"),
        )
    )
    flat = order_lines.select(
        "order_number",
        "id",
        lit(1).alias("flat_lines"),
        line_revenue().alias("flat_amount"),
        col("modified_on").alias("flat_modified"),
    )
    sources = ("nested", "flat")
    measures = [
        *(
            coalesce(F.sum(f"{source}_lines"), lit(0)).alias(f"{source}_lines")
            for source in sources
        ),
        *(
            total(col(f"{source}_amount")).alias(f"{source}_amount")
            for source in sources
        ),
        *(
            F.max(f"{source}_modified").alias(f"{source}_modified")
            for source in sources
        ),
    ]
    is_unmatched = col("id").isNotNull() & (least("nested_lines", "flat_lines") == 0)
    status = first_matching_case(
        {
            "nested_only": col("flat_modified").isNull(),
            "flat_only": col("nested_modified").isNull(),
            "lines_differ": col("lines_differ"),
            "amount_differs": col("nested_amount") != col("flat_amount"),
            "flat_stale": col("flat_modified") < col("nested_modified"),
        },
        otherwise="matched",
    )
    return (
        nested.unionByName(flat, allowMissingColumns=True)
        .groupBy("order_number", "id")
        .agg(*measures)
        .groupBy("order_number")
        .agg(*measures, bool_or(is_unmatched).alias("lines_differ"))
        .withColumn("status", status)
        .drop("lines_differ")
    )
