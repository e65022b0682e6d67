"""Small-file compaction for append-only tables, which add a directory with every batch."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import SparkSession

from slipway.sinks import folders
from slipway.sinks.tables import SMALL_COMMIT_BYTES, AppendTable

log = logging.getLogger(__name__)


def compact_tables(
    spark: SparkSession, root_dir: str, small_commit_bytes: int = SMALL_COMMIT_BYTES
) -> dict[str, int]:
    """Compact every append-only table under `root_dir` and return the number of commits merged per table.

    Large commits are skipped, so the cost scales with the data added since the last run. This job modifies the
    tables, so do not run it concurrently with their writers. If it is interrupted, those writers complete its
    pending renames.
    """
    merged_counts = {}
    for table in _find_append_tables(spark, root_dir):
        merged_counts[table.path] = table.compact(small_commit_bytes)
        log.info("%s: %d commits merged", table.path, merged_counts[table.path])
    return merged_counts


def _find_append_tables(spark: SparkSession, path: str) -> Iterator[AppendTable]:
    AppendTable(spark, path).recover()
    if table := AppendTable.found_at(spark, path):
        yield table
    for name in folders.list_subfolders(spark, path):
        if "=" not in name:
            yield from _find_append_tables(spark, f"{path}/{name}")
