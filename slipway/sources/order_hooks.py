"""Validation of order webhook deliveries against the flat table's fields, types and length limits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    exists,
    inline,
    length,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from slipway.functions.json_text import parse_strict_json
from slipway.functions.logic import any_of, first_matching_case
from slipway.functions.money import to_number
from slipway.functions.times import written_time
from slipway.operators.unnest import with_column_evaluated_once
from slipway.sources.flat_layout import (
    JSON_LISTS,
    LINE_COLUMNS,
    ORDER_COLUMNS,
    FlatColumn,
)
from slipway.sources.schemas import (
    FLAG,
    FLAT_MONEY,
    INT,
    LINE_ITEM,
    ORDER_DOCS,
    ORDER_LINES,
    TEXT,
    TEXT_LIMITS,
    TIME,
    record,
)
from slipway.sources.wire import camel_case, to_flag, to_int, wire_type

VALID = "valid"
EMPTY = "empty"

_NON_NULLABLE_COLUMNS = {"id", "order_number", "created_on", "modified_on"}
_OPTIONAL_COLUMNS = {"variant_options"}
_PARSERS_BY_TYPE = {
    TEXT: lambda text: text,
    TIME: written_time,
    FLAG: to_flag,
    INT: to_int,
    FLAT_MONEY: lambda text: to_number(text, FLAT_MONEY),
}


def check_deliveries(order_hooks: DataFrame) -> DataFrame:
    """Validate each delivery, adding its `verdict` and, if valid, its typed `order` and `lines`.

    The verdict is the first that applies:

    - `invalid_json`: the body isn't exactly one strict JSON value;
    - `empty`: the order has no line items;
    - `missing_field`: a key required by the flat table is absent (an explicit null counts as present);
    - `bad_value`: a value is too long, unparseable, or null in a non-nullable column;
    - `repeated_line`: a line item id is duplicated;
    - `valid`.
    """
    payload = col("sent.value")
    order = col("texts.order")
    lines = col("texts.lines")
    items = payload["lineItems"]
    raw_values = F.struct(
        _extract_raw_values(payload, ORDER_COLUMNS).alias("order"),
        transform(items, lambda item: _extract_raw_values(item, LINE_COLUMNS)).alias(
            "lines"
        ),
    )
    verdict = first_matching_case(
        {
            "invalid_json": col("sent").isNull(),
            EMPTY: array_size(items) == 0,
            "missing_field": items.isNull()
            | _has_missing_key(payload, ORDER_COLUMNS)
            | exists(items, lambda item: _has_missing_key(item, LINE_COLUMNS)),
            "bad_value": _has_invalid_value(order, ORDER_COLUMNS)
            | exists(lines, lambda line: _has_invalid_value(line, LINE_COLUMNS)),
            "repeated_line": array_size(array_distinct(lines["id"]))
            < array_size(lines),
        },
        otherwise=VALID,
    )
    body = parse_strict_json(
        order_hooks.sparkSession, col("body"), _build_body_schema()
    )
    parsed_df = with_column_evaluated_once(order_hooks, "sent", body)
    validated_df = with_column_evaluated_once(
        with_column_evaluated_once(parsed_df, "texts", raw_values), "verdict", verdict
    )
    is_valid = col("verdict") == VALID
    return validated_df.select(
        *order_hooks.columns,
        "verdict",
        when(is_valid, array_size(lines)).alias("line_count"),
        when(is_valid, _parse_raw_values(order, ORDER_COLUMNS)).alias("order"),
        when(
            is_valid,
            transform(lines, lambda line: _parse_raw_values(line, LINE_COLUMNS)),
        ).alias("lines"),
    )


def extract_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Flatten valid deliveries into `order_lines` rows, with `delivery_id` and `received_at` appended."""
    return validated_df.select(
        "delivery_id", "received_at", "order.*", inline("lines")
    ).select(*ORDER_LINES.names, "delivery_id", "received_at")


def _build_body_schema() -> DataType:
    """Build the order schema with variant leaves, which distinguish a missing key from an explicit null."""
    line_item = _replace_field_types(LINE_ITEM, **dict.fromkeys(JSON_LISTS, TEXT))
    return wire_type(
        _replace_field_types(ORDER_DOCS, line_items=ArrayType(line_item)),
        leaf=VariantType(),
    )


def _replace_field_types(struct: StructType, **overrides: DataType) -> StructType:
    return record(
        **{field.name: overrides.get(field.name, field.dataType) for field in struct}
    )


def _get_leaf_field(struct: Column, column: FlatColumn) -> Column:
    return reduce(lambda parent, name: parent[camel_case(name)], column.path, struct)


def _has_missing_key(struct: Column, columns: list[FlatColumn]) -> Column:
    return any_of(
        _get_leaf_field(struct, c).isNull()
        for c in columns
        if c.name not in _OPTIONAL_COLUMNS
    )


def _extract_raw_values(struct: Column, columns: list[FlatColumn]) -> Column:
    """Extract each flat column's raw value: lists as JSON, booleans and integers as variants, the rest as strings."""

    def extract_value(column: FlatColumn) -> Column:
        leaf = _get_leaf_field(struct, column)
        if column.data_type in (FLAG, INT):
            return leaf
        return to_json(leaf) if column.name in JSON_LISTS else leaf.try_cast("string")

    return F.struct(*(extract_value(column).alias(column.name) for column in columns))


def _parse_raw_values(raw_values: Column, columns: list[FlatColumn]) -> Column:
    return F.struct(
        *(
            _PARSERS_BY_TYPE[c.data_type](raw_values[c.name]).alias(c.name)
            for c in columns
        )
    )


def _has_invalid_value(raw_values: Column, columns: list[FlatColumn]) -> Column:
    violations = []
    for column in columns:
        value = raw_values[column.name]
        if column.name in _NON_NULLABLE_COLUMNS:
            violations.append(value.isNull())
        if column.name in TEXT_LIMITS:
            violations.append(length(value) > TEXT_LIMITS[column.name])
        if column.data_type != TEXT:
            violations.append(
                value.try_cast(TEXT).isNotNull()
                & _PARSERS_BY_TYPE[column.data_type](value).isNull()
            )
    return any_of(violations)
