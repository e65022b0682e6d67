"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from slipway.sinks import folders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder accessible to all executors.

    It is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    path = folders.create_temp_folder(spark, _get_shared_folder(spark))
    if (scope := _current_scope.get()) is not None:
        scope.callback(folders.remove_own, spark, path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Intended for long-running applications."""
    with ExitStack() as stack:
        stack.callback(_current_scope.reset, _current_scope.set(stack))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to scratch storage and read them back, optionally in a different `spark` session.

    This truncates the lineage and frees upstream shuffle files. Storing the rows as Parquet also
    enables column pruning and gives Spark accurate size statistics for planning later joins.
    """
    spark = spark or rows.sparkSession
    folder = scratch_folder(spark)
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.parquet(f"{folder}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _materialized_paths[materialized_df] = folder
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, metric: Column | None = None
) -> tuple[DataFrame, Any]:
    """Materialize the rows and return them with a metric observed during the write (row count by default)."""
    observation = Observation()
    metric = count("*") if metric is None else metric
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_and_clean_up(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate scratch folders it created."""
    caller_context = copy_context()
    with scratch_scope():
        return caller_context.run(materialize, compute())


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames that are no longer needed, such as a previous iteration's output."""
    for rows in materialized_dfs:
        if folder := _materialized_paths.pop(rows, None):
            folders.remove_own(rows.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows within the block so that multiple writes can reuse them. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a query's shuffle files on completion instead of waiting for garbage collection."""
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING) != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_SETTING, "false")
        yield


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slipway-"))
    return sc.getCheckpointDir()
