"""Plain Parquet tables with atomic, folder-level commits, so a crash never exposes a partial write.

Every write is staged in a hidden folder and then renamed. Like Spark's streaming checkpoints, this requires
a file system with atomic folder renames and a single writer per table. A process deletes only the folders it
both wrote and replaced. Folders from earlier runs are moved to `<table>/_replaced`, where readers ignore
them and a retention job can clean them up.

Each table's `read` accepts an optional schema, which selects columns and allows reading the table before
any rows have been written.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import takewhile
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from slipway.functions.text import folder_name
from slipway.sinks import folders
from slipway.sinks.partitions import (
    await_swap,
    finish_swap,
    create_empty_df,
    swap_partitions,
)

BY_YEAR = ("report_year",)
# `sheet` is the `worksheet` column sanitized for use as a folder name.
BY_WORKSHEET = ("report_year", "sheet")
SMALL_COMMIT_BYTES = 256 << 20

_COMMIT_PREFIX = "commit="
_UP_TO_PREFIX = "up_to="
_NO_SERIAL = -(2**63)
_PARTITION_COLUMNS = ("commit", "up_to", "buckets", "bucket", "sheet")


class PartitionedTable:
    """A table whose innermost partition columns are `layout`. Their values must be numbers or plain ASCII names."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = tuple(layout)

    def recover(self) -> None:
        """Complete any interrupted partition swap. The table's writer calls this before reading."""
        finish_swap(self.spark, self.path)

    def _top_folders(self) -> list[str]:
        await_swap(self.spark, self.path)
        return folders.list_visible_children(self.spark, self.path)

    def _stage(self) -> str:
        return folders.generate_unique_path(self.path, "_staged")

    def _with_layout(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("sheet", folder_name(col("worksheet")))
            if "sheet" in self.layout
            else df
        )

    def _written_schema(self) -> StructType:
        """Infer the schema from the table's files, excluding internal partition columns."""
        return self.spark.read.parquet(self.path).drop(*_PARTITION_COLUMNS).schema

    def _read_folders(self, partitions: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given partition folders without listing any others."""
        if not partitions:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{partition}" for partition in partitions)
        ).select(*schema.names)


class CommitPartitionedTable(PartitionedTable):
    """A table that stores each write as a `commit=<n>` partition."""

    def commits(self) -> list[int]:
        """Return the ids of completed commits in ascending order."""
        return sorted(
            int(name.removeprefix(_COMMIT_PREFIX))
            for name in self._top_folders()
            if name.startswith(_COMMIT_PREFIX)
        )

    def commit_path(self, commit_id: int) -> str:
        """Return the path of a commit's folder."""
        return f"{self.path}/{_COMMIT_PREFIX}{commit_id}"

    def read_commits(
        self, commit_ids: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        """Read the rows of the given commits."""
        return self._read_folders(
            [f"{_COMMIT_PREFIX}{commit_id}" for commit_id in commit_ids],
            schema or self._written_schema(),
        )

    def replace_files(self, write_fn: Callable[[str], object]) -> int:
        """Call `write_fn` on a staging folder, publish it as the only commit, and return the commit id."""
        previous_ids = self.commits()
        staging_path = self._stage()
        commit_id = max(previous_ids, default=-1) + 1
        write_fn(staging_path)
        folders.publish(self.spark, staging_path, self.commit_path(commit_id))
        for previous_id in previous_ids:
            folders.retire(self.spark, self.commit_path(previous_id), self.path)
        return commit_id

    def _write(self, df: DataFrame, folder: str, *metrics: Column) -> dict[str, Any]:
        """Write `df` partitioned by `layout` and return the metrics observed during the write."""
        if self.layout:
            # Rebalancing keeps the file count per partition low while still splitting large partitions across tasks.
            df = (
                self._with_layout(df)
                .hint("rebalance", *self.layout)
                .sortWithinPartitions(*self.layout)
            )
        observation = Observation()
        (df.observe(observation, *metrics) if metrics else df).write.partitionBy(
            *self.layout
        ).parquet(folder)
        return observation.get if metrics else {}


class AppendTable(CommitPartitionedTable):
    """An append-only table stored as `commit=<n>/up_to=<serial>/<layout>`, readable by any Parquet reader.

    `up_to` is the high-water mark across all bigint columns, such as a delivery id.
    """

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all committed rows."""
        return self.read_commits(self.commits(), schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Append the rows atomically and return them as stored.

        Empty input is not committed, except to a new table, where it establishes the schema.
        """
        self.recover()
        last_commit = self.commits()[-1:]
        staging_path = self._stage()
        max_exprs = [
            F.max(name).alias(name) for name, dtype in df.dtypes if dtype == "bigint"
        ]
        metrics = self._write(
            df, f"{staging_path}/rows", count("*").alias("_rows"), *max_exprs
        )
        if not metrics.pop("_rows") and last_commit:
            folders.remove_own(self.spark, staging_path)
            return create_empty_df(self.spark, df.schema)
        up_to = max(
            value
            for value in (_NO_SERIAL, *metrics.values(), *map(self._up_to, last_commit))
            if value is not None
        )
        commit_id = max(last_commit, default=-1) + 1
        folders.publish(
            self.spark, f"{staging_path}/rows", f"{staging_path}/{_UP_TO_PREFIX}{up_to}"
        )
        folders.publish(self.spark, staging_path, self.commit_path(commit_id))
        return self.read_commits([commit_id], df.schema)

    def append_new(self, df: DataFrame, key_column: str) -> DataFrame:
        """Append only the rows whose key is not already stored, making reruns idempotent."""
        return self.append(self.not_stored(df, key_column))

    def not_stored(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return the rows whose `key_column` value, such as a delivery id, is not yet in the table.

        Only stored keys within the key range of `df` are read. Serial keys tend to increase over time,
        so a new batch scans few commits, if any. `df` is evaluated more than once.
        """
        self.recover()
        if not (commit_ids := self.commits()):
            return df
        min_key, max_key = df.agg(F.min(key_column), F.max(key_column)).first()
        if min_key is None:
            return df
        if (key_column, "bigint") in df.dtypes:
            commit_ids = list(
                takewhile(
                    lambda commit_id: self._up_to(commit_id) >= min_key,
                    reversed(commit_ids),
                )
            )
        stored_keys = self._serials_among(df.select(key_column), commit_ids)
        keys_in_range = stored_keys.filter(
            col(key_column).between(min_key, max_key)
        ).distinct()
        return df.join(keys_in_range, key_column, "left_anti").select(*df.columns)

    def compact(self, small_bytes: int = SMALL_COMMIT_BYTES) -> int:
        """Compact small commits into one, excluding the latest commit, and return the number merged."""
        self.recover()
        small_commits = [
            c
            for c in self.commits()[:-1]
            if folders.size(self.spark, self.commit_path(c)) < small_bytes
        ]
        if len(small_commits) < 2:
            return 0
        # Merge into the newest small commit, whose `up_to` and markers also cover all earlier commits.
        df = self.read_commits(small_commits)
        staging_path = self._stage()
        merged_path = f"{staging_path}/{_COMMIT_PREFIX}{small_commits[-1]}"
        self._write(
            df if self.layout else df.hint("rebalance"),
            f"{merged_path}/{_UP_TO_PREFIX}{self._up_to(small_commits[-1])}",
        )
        for name in folders.list_children(
            self.spark, self.commit_path(small_commits[-1])
        ):
            folders.create_folder(self.spark, f"{merged_path}/{name}")
        swap_partitions(
            self.spark,
            self.path,
            staging_path,
            [f"{_COMMIT_PREFIX}{commit_id}" for commit_id in small_commits],
        )
        return len(small_commits)

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> AppendTable | None:
        """Open the append table at `path`, inferring its layout from the latest commit. Return None if there is none."""
        if not (commit_ids := cls(spark, path).commits()):
            return None
        columns, folder = [], f"{path}/{_COMMIT_PREFIX}{commit_ids[-1]}"
        while partitions := [
            name for name in folders.list_visible_children(spark, folder) if "=" in name
        ]:
            columns.append(partitions[0].partition("=")[0])
            folder = f"{folder}/{partitions[0]}"
        return cls(spark, path, columns[1:]) if columns[:1] == ["up_to"] else None

    def _serials_among(
        self, keys_df: DataFrame, commit_ids: Sequence[int]
    ) -> DataFrame:
        """Return stored keys from the given commits, including at least all matches for `keys_df`."""
        return self.read_commits(commit_ids, keys_df.schema)

    def _up_to(self, commit_id: int) -> int:
        (name,) = folders.list_visible_children(self.spark, self.commit_path(commit_id))
        return int(name.removeprefix(_UP_TO_PREFIX))


class SnapshotTable(CommitPartitionedTable):
    """A table that is fully overwritten on each write, readable by any Parquet reader."""

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_commits(self.commits()[-1:], schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows as stored."""
        return self.read_commits(
            [self.replace_files(lambda staging_path: self._write(df, staging_path))],
            df.schema,
        )
