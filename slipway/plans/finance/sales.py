"""Sales analytics: revenue rollups, order value quantiles and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    nullif,
    percentile_approx,
    regexp_replace,
)

from slipway.functions.logic import first_matching_case
from slipway.functions.money import PRICE_TYPE, parse_amount, total
from slipway.functions.text import is_filled, contains_any, normalised
from slipway.operators.baskets import find_frequent_pairs
from slipway.plans.current import get_current_orders
from slipway.plans.shop.flat_orders import line_revenue

# Keywords that identify each product kind, in order of precedence.
_PRODUCT_KIND_KEYWORDS = {
    "service": ("mooring services",),
    "membership": ("membership",),
    "mooring": ("moorings", "shoreline", "water-row"),
}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_RANK_ACCURACY = 2_000


def revenue_rollup(order_lines: DataFrame) -> DataFrame:
    """Aggregate sales by year, month and product kind, with subtotals and a grand total.

    Rolled-up columns are null in subtotal rows. Distinct counts are exact at every level.
    """
    kind_cases = {
        kind: contains_any(col("product_name"), *keywords)
        for kind, keywords in _PRODUCT_KIND_KEYWORDS.items()
    }
    sales = order_lines.select(
        F.year("created_on").alias("order_year"),
        F.month("created_on").alias("order_month"),
        first_matching_case(kind_cases, otherwise="other").alias("kind"),
        "order_number",
        nullif(col("customer_email"), lit("")).alias("customer"),
        "quantity",
        line_revenue().alias("revenue"),
    )
    # An all-null row affects no aggregate, but guarantees a grand total row when the input is empty.
    null_row = order_lines.sparkSession.range(1, numPartitions=1).drop("id")
    year = "order_year"
    month = "order_month"
    kind = "kind"
    grouping_sets = [[year, month, kind], [year, month], [year, kind], [year], []]
    return (
        sales.unionByName(null_row, allowMissingColumns=True)
        .groupingSets(grouping_sets, year, month, kind)
        .agg(
            count("order_number").alias("line_count"),
            count_distinct("order_number").alias("order_count"),
            count_distinct("customer").alias("customers"),
            coalesce(F.sum("quantity"), lit(0)).alias("units"),
            total(col("revenue")).alias("revenue"),
            (grouping(year) == 1).alias("is_grand_total"),
        )
        .filter((col("line_count") > 0) | col("is_grand_total"))
        .drop("is_grand_total")
    )


def compute_order_value_quantiles(order_docs: DataFrame) -> DataFrame:
    """Compute the median, 90th and 99th percentile of order totals per year and sales channel.

    The quantiles are approximated with a mergeable sketch and lie within 0.05% of the true rank.
    """
    orders = get_current_orders(
        order_docs,
        F.year("created_on").alias("order_year"),
        "channel",
        parse_amount(col("grand_total"), PRICE_TYPE).alias("value"),
    )
    quantiles = percentile_approx("value", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        orders.filter(col("value").isNotNull())
        .groupBy("order_year", "channel")
        .agg(
            count("*").alias("order_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_products_bought_together(
    order_lines: DataFrame, min_baskets: int = 2
) -> DataFrame:
    """Find product pairs that co-occur in orders, with their lift (above 1 means more often than by chance).

    Products are identified by name, ignoring case and any leading year.
    """
    product = regexp_replace(normalised(col("product_name")), r"\A[0-9]{4} ", "")
    basket_items = order_lines.select(
        col("order_number").alias("basket"), product.alias("item")
    )
    pairs = find_frequent_pairs(
        basket_items.filter(is_filled(col("item"))), min_baskets
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
