"""Row-local reshaping, without a join or a shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, explode_outer


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed JSON, so that it is evaluated once per row.

    Spark inlines a regular column's expression into every filter that references it, but does not
    inline the output of a generator.
    """
    return df.withColumn(name, explode(array(value)))


def explode_combinations(
    df: DataFrame, array_columns: Mapping[str, Column]
) -> DataFrame:
    """Explode each row into the Cartesian product of its arrays.

    An empty or null array contributes a single null. This is equivalent to a chain of left lateral
    joins, but Spark would plan each of those as a shuffle join.
    """
    df = df.withColumns(dict(array_columns))
    for name in array_columns:
        df = df.withColumn(name, explode_outer(name))
    return df
