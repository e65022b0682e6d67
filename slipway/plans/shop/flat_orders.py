"""Convert between nested order documents and the flat table with one row per line item."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import DataType

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.functions.arrays import last_element, select_struct_fields
from slipway.functions.money import TOTAL_TYPE, parse_amount, array_total, to_number
from slipway.functions.times import start_of_year
from slipway.operators.prefilter import prefilter
from slipway.operators.skew import salted_join
from slipway.operators.unnest import with_column_evaluated_once
from slipway.operators.versions import get_earliest_records
from slipway.plans.current import get_current_orders
from slipway.sinks.scratch import materialize_with_metric
from slipway.sources.flat_layout import (
    FLAT_COLUMNS,
    JSON_LISTS,
    ORDER_COLUMNS,
    FlatColumn,
)
from slipway.sources.schemas import (
    BILLING_ADDRESS,
    FLAT_MONEY,
    FORM,
    LINE_ITEM,
    MONEY,
    ORDER_DOCS,
    ORDER_LINES,
)
from slipway.sources.wire import parse_json_list, serialize_json_list


def with_parsed_form(order_lines: DataFrame) -> DataFrame:
    """Parse `customizations` into a `form` array column, which is null if the value is not a JSON array."""
    return with_column_evaluated_once(
        order_lines,
        "form",
        parse_json_list(order_lines.sparkSession, col("customizations"), FORM),
    )


def flat_billing_address() -> Column:
    """Combine a flat line's billing columns into the struct used by nested documents."""
    return struct(
        *(col(f"billing_{name}").alias(name) for name in BILLING_ADDRESS.names)
    )


def line_revenue() -> Column:
    """Return quantity times unit price for a flat line."""
    return col("quantity") * col("unit_price_paid")


def priced_items() -> Column:
    """Prune a document's line items to ID, quantity and unit price."""
    return select_struct_fields(col("line_items"), "id", "quantity", "unit_price_paid")


def item_revenue(line_item: Column) -> Column:
    """Return quantity times unit price for a nested line item, or null if either is missing or unparseable."""
    return line_item["quantity"] * parse_amount(line_item["unit_price_paid"])


def flatten_orders(order_docs: DataFrame) -> DataFrame:
    """Explode documents into one flat row per line item, appending `order_id` and `line_no` columns."""
    lines = order_docs.select("*", posexplode("line_items").alias("at", "line"))
    return lines.select(*_flat_columns(), "order_id", (col("at") + 1).alias("line_no"))


def find_missing_lines(order_docs: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Return line items of current documents that are missing from the flat table, as flat rows.

    If a line ID appears in multiple orders, the most recently modified order is used. The anti join
    runs on IDs alone, and only the missing lines are then fetched from their documents.
    """
    version_keys = ["order_id", "modified_on"]
    line_positions = (
        get_current_orders(order_docs, col("line_items.id").alias("ids"))
        .select(*version_keys, posexplode("ids").alias("at", "id"))
        .filter(col("id").isNotNull())
    )
    latest_first = struct(start_of_year(1970) - col("modified_on"), "order_id", "at")
    missing_lines, missing_count = materialize_with_metric(
        get_earliest_records(line_positions, ["id"], latest_first).join(
            order_lines.select("id"), "id", "left_anti"
        )
    )
    missing_keys = missing_lines.select(*version_keys, (col("at") + 1).alias("line_no"))
    candidate_lines = flatten_orders(
        prefilter(order_docs, missing_lines, version_keys, missing_count)
    )
    return (
        salted_join(candidate_lines, missing_keys, missing_keys.columns, "left_semi")
        .select(*ORDER_LINES.names)
        .distinct()
    )


def nest_lines(order_lines: DataFrame) -> DataFrame:
    """Aggregate flat lines into one document per order in the `order_docs` schema, with lines sorted by ID.

    Order-level values come from the most recently modified line, except `created_on`, which is the
    minimum. `order_id` is null because the flat table does not store it.
    """
    order_level_columns = [
        c.name for c in ORDER_COLUMNS if c.name not in ("order_number", "created_on")
    ]
    line_item = struct(
        *(
            _cast_to_nested_type(order_lines.sparkSession, field.name, field.dataType)
            for field in LINE_ITEM
        )
    )
    return (
        order_lines.groupBy("order_number")
        .agg(
            F.min("created_on").alias("created_on"),
            max_by(struct(*order_level_columns), struct("modified_on", "id")).alias(
                "latest"
            ),
            sort_array(collect_list(line_item)).alias("line_items"),
        )
        .select("*", "latest.*")
        .withColumns(
            {
                "order_id": lit(None).cast("string"),
                "billing_address": flat_billing_address(),
            }
        )
        .select(
            *(
                _cast_to_nested_type(
                    order_lines.sparkSession, field.name, field.dataType
                )
                for field in ORDER_DOCS
            )
        )
    )


def summarise_orders(
    orders: DataFrame, catalog: Catalog = DEFAULT_CATALOG
) -> DataFrame:
    """Return the totals, line IDs, and last plan and mooring of each order from `nest_lines`."""

    def get_last_product(predicate: Callable[[Column], Column]) -> Column:
        return last_element(F.filter("line_items.product_name", predicate))

    lines_total = array_total(array_compact(transform(priced_items(), item_revenue)))
    return orders.select(
        "order_number",
        "created_on",
        "modified_on",
        "customer_email",
        "fulfillment_status",
        parse_amount(col("grand_total"), FLAT_MONEY).alias("grand_total"),
        lines_total.try_cast(TOTAL_TYPE).alias("lines_total"),
        col("line_items.id").alias("line_ids"),
        get_last_product(catalog.is_plan).alias("membership_type"),
        get_last_product(catalog.is_mooring).alias("mooring_location"),
    )


def _flat_columns() -> list[Column]:
    """Build the flat column expressions for a row containing a document's columns and one item as `line`."""
    return [_flat_value(column).alias(column.name) for column in FLAT_COLUMNS]


def _flat_value(column: FlatColumn) -> Column:
    root, *fields = ("line", *column.path) if column.on_line else column.path
    value = reduce(operator.getitem, fields, col(root))
    if column.name in JSON_LISTS:
        return serialize_json_list(value, JSON_LISTS[column.name])
    return to_number(value, FLAT_MONEY) if column.data_type == FLAT_MONEY else value


def _cast_to_nested_type(
    spark: SparkSession, name: str, target_type: DataType
) -> Column:
    """Convert a flat column to its type in the nested document schema."""
    if name in JSON_LISTS:
        return parse_json_list(spark, col(name), target_type).alias(name)
    if target_type == MONEY:
        return struct(col(name).cast("string").alias("value")).alias(name)
    return col(name)
