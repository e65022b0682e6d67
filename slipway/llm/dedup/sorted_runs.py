"""An LSM-style key table, stored as a few sorted runs that new batches can be merge-joined with.

A run is a directory of Parquet files, bucketed and sorted by key, and named after the batch range it
covers. Joining against a run therefore shuffles only the batch. Once a level has `fanout` runs, they are
compacted into one run at the next level, so the run count grows logarithmically with the number of batches.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest

from slipway.operators.skew import get_shuffle_partitions
from slipway.sinks import folders

_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-buckets-(\d+)")


class Run(NamedTuple):
    """A sorted run containing the keys from batches `first` to `last`, inclusive."""

    first: int
    last: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return f"batches-{self.first}-{self.last}-buckets-{self.buckets}"


class SortedRuns:
    """A table of long columns under `path`. A key's `values` never decrease, so compaction keeps their maxima.

    Each run is published by an atomic rename and supersedes the runs it covers, so a crash at any point leaves a
    valid table. Only a single writer is supported. The bucket count is fixed by the first batch and
    defaults to the session's number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        values: Sequence[str],
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        if fanout < 2:
            raise ValueError(
                "A level must hold at least two runs before they are merged."
            )
        self.spark = spark
        self.path = folders.qualify_path(spark, path)
        self.key = list(key)
        self.values = list(values)
        self.fanout = fanout
        self.buckets = next(
            (run.buckets for run in self.runs()),
            buckets or get_shuffle_partitions(spark),
        )

    def runs(self) -> list[Run]:
        """Return the active runs (those not superseded by another run), oldest first."""
        matches = filter(
            None,
            map(
                _RUN_NAME_PATTERN.fullmatch,
                folders.list_children(self.spark, self.path),
            ),
        )
        stored_runs = [Run(*map(int, match.groups())) for match in matches]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def next_batch(self) -> int:
        """Return the next batch ID, which equals the number of batches appended so far."""
        return max((run.last + 1 for run in self.runs()), default=0)

    def read(self, run: Run) -> DataFrame:
        """Read a run as a bucketed table."""
        schema = ", ".join(f"{name} long" for name in self.key + self.values)
        key_columns = ", ".join(self.key)
        location = re.sub(r"['\\]", r"\\\g<0>", f"{self.path}/{run.name}")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet "
                f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the bucketing of the runs."""
        return df.repartition(self.buckets, *self.key)

    def append(self, df: DataFrame) -> None:
        """Write the next batch as a new run, then compact any full levels."""
        batch_id = self.next_batch()
        self._write(df, Run(batch_id, batch_id, self.buckets))
        while runs_to_compact := self._full_level():
            merged = reduce(self._merge, map(self.read, runs_to_compact))
            self._write(
                merged,
                Run(runs_to_compact[0].first, runs_to_compact[-1].last, self.buckets),
            )
            for run in runs_to_compact:
                folders.retire(self.spark, f"{self.path}/{run.name}", self.path)

    def _merge(self, older: DataFrame, newer: DataFrame) -> DataFrame:
        joined = older.alias("older").join(
            newer.alias("newer").hint("merge"), self.key, "full"
        )
        max_values = (
            greatest(f"older.{name}", f"newer.{name}").alias(name)
            for name in self.values
        )
        return joined.select(*self.key, *max_values)

    def _full_level(self) -> list[Run]:
        """Return the oldest `fanout` runs that each cover the same number of batches, or [] if no level is full."""
        levels = (
            list(runs)
            for _, runs in groupby(self.runs(), lambda run: run.last - run.first)
        )
        return next(
            (runs[: self.fanout] for runs in levels if len(runs) >= self.fanout), []
        )

    def _write(self, df: DataFrame, run: Run) -> None:
        aggregated = (
            self.aligned(df)
            .groupBy(*self.key)
            .agg(*(F.max(name).alias(name) for name in self.values))
        )
        staging_path = folders.generate_unique_path(self.path, "staged")
        with self._table_name() as table:
            writer = aggregated.write.bucketBy(self.buckets, *self.key).sortBy(
                *self.key
            )
            writer.saveAsTable(table, "parquet", path=staging_path)
        folders.publish(self.spark, staging_path, f"{self.path}/{run.name}")

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, needed because Spark stores bucketing metadata in the catalog.

        The table is dropped on exit, but its data files are kept.
        """
        table = f"slipway_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
