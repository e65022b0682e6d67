"""Helpers for array columns that may be null or empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    coalesce,
    concat,
    get,
    lit,
    try_element_at,
)


def length(array: Column) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def coalesce_to_empty(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def first_element(array: Column) -> Column:
    """Return the first element, or null if the array is null or empty."""
    return get(array, 0)


def last_element(array: Column) -> Column:
    """Return the last element, or null if the array is null or empty."""
    return try_element_at(array, lit(-1))


def select_struct_fields(structs: Column, *field_names: str) -> Column:
    """Select fields from an array of structs in a way that allows Parquet nested schema pruning.

    Spark cannot tell which fields a lambda accesses, so using one would read them all.
    """
    return arrays_zip(*(structs[name].alias(name) for name in field_names))


def overwrite_start(old: Column, new: Column) -> Column:
    """Overwrite the leading elements of `old` with `new`, keeping any remaining elements."""
    return concat(new, F.slice(coalesce_to_empty(old), length(new) + 1, length(old)))
