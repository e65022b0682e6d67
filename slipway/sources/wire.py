"""The shop's JSON wire format: camelCase keys, with timestamps and amounts as strings."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import schema_of_variant, struct, to_json, transform, when
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from slipway.functions.json_text import parse_strict_json
from slipway.functions.times import utc_time
from slipway.sources.schemas import FLAG, INT, TEXT, TIME, record


def camel_case(name: str) -> str:
    """Convert a snake_case column name to its camelCase JSON key."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def wire_type(data_type: DataType, leaf: DataType = TEXT) -> DataType:
    """Build the JSON parsing schema for `data_type`. Leaves stay untyped, so a bad value can't affect other fields.

    Booleans and integers are parsed as variants to distinguish `true` and `2` from the strings "true" and "2".
    """
    if isinstance(data_type, StructType):
        return record(
            **{camel_case(f.name): wire_type(f.dataType, leaf) for f in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(wire_type(data_type.elementType, leaf))
    return VariantType() if data_type in (FLAG, INT) else leaf


def to_flag(sent: Column) -> Column:
    """Cast a variant to boolean if it holds JSON true or false; otherwise return null."""
    return when(schema_of_variant(sent) == "BOOLEAN", sent.try_cast(FLAG))


def to_int(sent: Column) -> Column:
    """Cast a variant to int if it holds a JSON number that is a 32-bit integer; otherwise return null."""
    return to_json(sent).try_cast(INT)


def from_wire(parsed: Column, data_type: DataType) -> Column:
    """Convert a `wire_type(data_type)` value to `data_type`, normalizing timestamps to UTC."""
    if _is_all_text(data_type):
        return parsed.cast(data_type)
    if isinstance(data_type, ArrayType):
        return transform(
            parsed, lambda element: from_wire(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            from_wire(parsed[camel_case(f.name)], f.dataType).alias(f.name)
            for f in data_type
        ]
        return when(parsed.isNotNull(), struct(*fields))
    return {TIME: utc_time, FLAG: to_flag, INT: to_int}[data_type](parsed)


def parse_json_list(spark: SparkSession, text: Column, data_type: ArrayType) -> Column:
    """Parse a form or option list from a JSON string; return null unless it is a JSON array."""
    return from_wire(
        parse_strict_json(spark, text, wire_type(data_type))["value"], data_type
    )


def serialize_json_list(elements: Column, data_type: ArrayType) -> Column:
    """Serialize a form or option list to a JSON string, including null fields."""
    return to_json(elements.cast(wire_type(data_type)), {"ignoreNullFields": "false"})


def _is_all_text(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_all_text(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_all_text(data_type.elementType)
    return data_type == TEXT
