"""Deduplication of versioned records by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by


def get_latest_records(
    df: DataFrame, key: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the highest version for each key. Tied rows must be exact duplicates.

    This uses an aggregate, so each task reduces a key to one row before the shuffle, and columns
    that are unused downstream are pruned from the source scan.
    """
    return _deduplicate_by_key(df, key, version, max_by)


def get_earliest_records(
    df: DataFrame, key: Sequence[str], version: Column | str
) -> DataFrame:
    """Return the row with the lowest version for each key; see `get_latest_records`."""
    return _deduplicate_by_key(df, key, version, min_by)


def _deduplicate_by_key(
    df: DataFrame,
    key: Sequence[str],
    version: Column | str,
    agg_func: Callable[..., Column],
) -> DataFrame:
    aggregates = [
        agg_func(name, version).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*aggregates).select(*df.columns)
