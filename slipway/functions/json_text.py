"""JSON parsing that enforces strict syntax but tolerates schema mismatches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    map_keys,
    map_values,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType, StructType

from slipway.functions.arrays import first_element

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_SENTINEL_KEY = uuid.uuid4().hex
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_strict_json(spark: SparkSession, text: Column, schema: DataType) -> Column:
    """Return a struct whose `value` field is `text` parsed with `schema`, or null for invalid JSON.

    Valid input is exactly one strict JSON value. Spark's parsers ignore anything after the first value, so
    the text is wrapped in an object, followed by a random sentinel key. The wrapper has exactly its two
    expected keys only if the text is a single complete value. Input matching the schema is parsed only once.

    An element that does not match the schema, such as a number in an array of objects, becomes null without
    affecting its siblings. `from_json` would drop those too, so such input falls back to variant parsing.

    Both paths keep the last value of a duplicate key. Variants support this only through a session config,
    so this function enables it on `spark`, which must be the session that evaluates the column.
    """
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")
    wrapper_schema = (
        StructType().add("pair", MapType(StringType(), schema)).add("misfit", "string")
    )
    wrapped_json = concat(
        lit('{"pair":{"value":'), text, lit(f',"{_SENTINEL_KEY}":null}}}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        is_valid = parsed["misfit"].isNull() & (
            map_keys(parsed["pair"]) == lit(["value", _SENTINEL_KEY])
        )
        return when(
            is_valid, struct(first_element(map_values(parsed["pair"])).alias("value"))
        )

    validated = first_element(
        transform(
            array(from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)),
            unwrap_if_valid,
        )
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    variant = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    fallback = try_variant_get(
        variant, "$", StructType().add("value", schema).simpleString()
    )
    return coalesce(validated, when(is_single_value, fallback))
