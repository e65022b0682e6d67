"""Partition-level overwrites for plain Parquet tables."""

from __future__ import annotations

import time
from collections.abc import Iterable
from typing import Any
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit
from pyspark.sql.types import StructType

from slipway.sinks import folders

SWAP_PATIENCE_SECONDS = 60
_PENDING = "_pending"
# Spark's folder name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_writer(df: DataFrame, column: str) -> DataFrameWriter:
    """Return a writer that uses dynamic partition overwrite to replace only the partitions present in `df`.

    Spark stages the new files and commits them after the last task finishes, so a failed
    write leaves the existing rows intact and retries are idempotent.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(column)


def replace_partition(
    df: DataFrame, path: str, column: str, value: int | str, **options: Any
) -> None:
    """Overwrite the partition `column=value`, even if `df` is empty, which dynamic overwrite alone would skip."""
    spark = df.sparkSession
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows")).withColumn(
        column, lit(value)
    )
    partition_writer(observed_df, column).save(path, **options)
    if not observation.get["rows"]:
        staged = folders.generate_unique_path(path, "_staged")
        partition = f"{path}/{column}={value}"
        create_empty_df(spark, df.schema).write.save(staged, **options)
        folders.retire(spark, partition, path)
        folders.publish(spark, staged, partition)


def partition_path(*columns: str) -> Column:
    """Build each row's relative partition path. Partition values must be numbers or plain ASCII names."""
    values = {
        name: coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        for name in columns
    }
    return concat_ws(
        "/", *(concat(lit(f"{name}="), value) for name, value in values.items())
    )


def swap_partitions(
    spark: SparkSession, table: str, staged: str, partitions: Iterable[str]
) -> None:
    """Replace the given partitions with their versions in `staged`, dropping any that have no staged data.

    Spark's built-in overwrite leaves emptied partitions behind and deletes a folder before its replacement is
    committed, which can lose rows that cannot be recomputed. Here all replacements are first moved to one pending
    folder, so a crash either changes nothing or leaves renames that `finish_swap` can complete.
    """
    staged_pending_path = f"{staged}/{_PENDING}"
    for partition in partitions:
        replacement_path = f"{staged_pending_path}/{quote(partition, safe='')}"
        if folders.exists(spark, f"{staged}/{partition}"):
            folders.publish(spark, f"{staged}/{partition}", replacement_path)
        else:
            folders.create_folder(spark, replacement_path)
    folders.publish(spark, staged_pending_path, f"{table}/{_PENDING}")
    folders.remove_own(spark, staged)
    finish_swap(spark, table)


def finish_swap(spark: SparkSession, table: str) -> None:
    """Complete any pending renames from `swap_partitions`. Only the table's writer may call this."""
    pending_path = f"{table}/{_PENDING}"
    for name in folders.list_children(spark, pending_path):
        partition = unquote(name)
        folders.retire(spark, f"{table}/{partition}", table)
        if folders.list_children(spark, f"{pending_path}/{name}"):
            folders.publish(spark, f"{pending_path}/{name}", f"{table}/{partition}")
        else:
            _remove_empty_parents(spark, table, partition)
    folders.retire(spark, pending_path, table)


def await_swap(spark: SparkSession, table: str) -> None:
    """Wait for any pending swap to finish, so readers don't mistake a partition being replaced for an empty one."""
    deadline = time.monotonic() + SWAP_PATIENCE_SECONDS
    while folders.exists(spark, f"{table}/{_PENDING}"):
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"A change to {table} is unfinished. If its job has stopped, run that again."
            )
        time.sleep(0.1)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table in the schema's column order, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).filter(lit(False)).select(*columns)


def _remove_empty_parents(spark: SparkSession, table: str, partition: str) -> None:
    while partition := partition.rpartition("/")[0]:
        if folders.list_visible_children(spark, f"{table}/{partition}"):
            return
        folders.retire(spark, f"{table}/{partition}", table)
