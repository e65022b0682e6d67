"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from slipway.operators.ordered import with_running_aggregates, running_sum
from slipway.operators.skew import salted_join


def exact_median(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Return the `median` of the non-null values per key, averaging the middle two for an even count.

    Spark's `median` holds all distinct values of a group in one task's memory. This function instead
    counts each value, ranks the values by cumulative count, and keeps only the middle ones.
    """
    value_counts = df.filter(col(value).isNotNull()).groupBy(*key, value).count()
    group_sizes = value_counts.groupBy(*key).agg(F.sum("count").alias("size"))
    ranked = with_running_aggregates(
        value_counts, key, [value], {"rank": running_sum(col("count"))}
    )
    lower = F.min(when(2 * col("rank") >= col("size"), col(value)))
    upper = F.min(when(2 * col("rank") > col("size"), col(value)))
    return (
        salted_join(ranked, group_sizes, key, "inner", nulls_match=True)
        .groupBy(*key)
        .agg(((lower + upper).cast("double") / 2).alias("median"))
    )
