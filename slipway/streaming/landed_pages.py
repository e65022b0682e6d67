"""Incrementally ingest API pages from a landing directory, using a file stream to read only new files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from slipway.sinks import folders
from slipway.sinks.scratch import materialize, scratch_scope
from slipway.sinks.tables import AppendTable
from slipway.sources.pages import (
    PAGE_READ_OPTIONS,
    Feed,
    files_to_pages,
    discover_feeds,
)
from slipway.streaming.base import start_foreach_batch

_FILE_VERSION_COLUMNS = ("file_path", "file_modification_time", "file_size")
_MAX_COMMITS = 100


@dataclass(frozen=True)
class LandedPages:
    """A landing directory with one `.json` file per API response, at any depth under each feed's subdirectory.

    Attributes:
        files_per_batch: Maximum number of files processed in one batch.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 100_000

    def catch_up(
        self,
        feed: Feed,
        checkpoint_dir: str,
        process_pages: Callable[[DataFrame], object],
    ) -> None:
        """Pass the feed's pages that are new since the checkpoint to `process_pages`, in the `api_pages` schema.

        A file stream never rereads a path, but a later pull may overwrite a file. Each file's modification time
        and size are therefore tracked too, and a metadata-only listing detects the files that have changed.

        The last batch is replayed after an interruption, so `process_pages` must be idempotent.
        """
        if feed not in discover_feeds(self.spark, self.folder):
            return
        pattern = folders.escape_glob(f"{self.folder}/{feed.name}")
        processed_files = AppendTable(self.spark, f"{checkpoint_dir}/files")
        processed_files.recover()

        def load_batch(files_df: DataFrame, _batch_id: int | None = None) -> None:
            files_df = materialize(files_df, self.spark)
            process_pages(files_to_pages(files_df, feed))
            processed_files.append(_versions(files_df))

        reader = self.spark.readStream.options(
            **PAGE_READ_OPTIONS, maxFilesPerTrigger=self.files_per_batch
        )
        start_foreach_batch(
            _select_text_and_version(reader.text(pattern, wholetext=True)),
            load_batch,
            f"{checkpoint_dir}/stream",
        ).awaitTermination()

        listing_df = _versions(
            self.spark.read.options(**PAGE_READ_OPTIONS)
            .format("binaryFile")
            .load(pattern)
        )
        changed_df = listing_df.join(
            processed_files.read(listing_df.schema),
            list(_FILE_VERSION_COLUMNS),
            "left_anti",
        ).select("file_path")
        paths = (path for (path,) in changed_df.toLocalIterator())
        while batch_paths := list(islice(paths, self.files_per_batch)):
            files_df = _select_text_and_version(
                self.spark.read.options(**PAGE_READ_OPTIONS).text(
                    pattern, wholetext=True
                )
            )
            with scratch_scope():
                load_batch(
                    files_df.filter(col("_metadata.file_path").isin(batch_paths))
                )
        if len(processed_files.commits()) > _MAX_COMMITS:
            processed_files.compact()


def _select_text_and_version(files_df: DataFrame) -> DataFrame:
    """Select each file's text, with its version metadata as a regular column that can be persisted."""
    return files_df.select(
        "value",
        struct(*(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS)).alias(
            "_metadata"
        ),
    )


def _versions(files_df: DataFrame) -> DataFrame:
    return files_df.select(*(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS))
