"""Append-only tables with a secondary index for key lookups without a full scan."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slipway.sinks import folders
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.tables import AppendTable

# Like Spark's `_SUCCESS` marker: indicates that this commit and all earlier ones have been indexed.
_INDEXED_MARKER = "_INDEXED"


class IndexedTable(AppendTable):
    """An append-only table that stores rows in arrival order and keeps a hash index of their keys in `_index/<name>`.

    New commits are indexed lazily on the next lookup. The index therefore stays correct after a crash or an append
    by another writer, and at worst contains duplicate entries. No index is created until the first lookup.

    Args:
        index_schema: The columns stored in the index for each row. The first column is the key.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, index_schema: StructType
    ) -> None:
        super().__init__(spark, path)
        self.index = BucketedTable(
            spark, f"{path}/_index/{name}", index_schema.names[:1]
        )
        self._entry = index_schema

    def holders(self, keys: DataFrame) -> DataFrame:
        """Return the distinct index entries for the given keys, reading only the matching buckets."""
        self._update_index()
        return self.index.read(self._entry, among=keys).distinct()

    def _serials_among(self, keys: DataFrame, commit_ids: Sequence[int]) -> DataFrame:
        """Look up keys in the index where possible: hashed keys span every commit's range, defeating range pruning."""
        if commit_ids and keys.columns == self.index.key:
            return self.holders(keys).select(*keys.columns)
        return super()._serials_among(keys, commit_ids)

    def _entries(self, commit_ids: Sequence[int]) -> DataFrame:
        return self.read_commits(commit_ids, self._entry)

    def _update_index(self) -> None:
        self.recover()
        self.index.recover()
        has_index = self.index.buckets() is not None

        def is_unindexed(commit_id: int) -> bool:
            return not (
                has_index
                and folders.exists(
                    self.spark, f"{self.commit_path(commit_id)}/{_INDEXED_MARKER}"
                )
            )

        if unindexed_commits := list(takewhile(is_unindexed, reversed(self.commits()))):
            self.index.append(self._entries(unindexed_commits))
            folders.create_folder(
                self.spark,
                f"{self.commit_path(unindexed_commits[0])}/{_INDEXED_MARKER}",
            )
