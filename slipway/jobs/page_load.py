"""Load pulled API pages into typed document tables.

The input is either a DataFrame with the `api_pages` schema or `LandedPages`, whose files each job reads only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, year
from pyspark.sql.types import StructType

from slipway.plans.ingest.pulls import KEPT, merge_documents, merge_rejection_reason
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.indexed import IndexedTable
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.partitions import create_empty_df
from slipway.sinks.scratch import materialize
from slipway.sinks.tables import AppendTable
from slipway.sources.pages import Feed, explode_page_documents, parse_pages
from slipway.sources.schemas import API_PAGES, INT, LONG, record
from slipway.streaming.landed_pages import LandedPages

Pages = DataFrame | LandedPages

_YEAR_COLUMN = "modified_year"


class PageTable(IndexedTable):
    """Table of rows loaded from pages. Landed file ids are hashes, so an index tracks which pages are stored."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "page_ids", record(page_id=LONG))

    def _entries(self, commit_numbers: Sequence[int]) -> DataFrame:
        return super()._entries(commit_numbers).distinct()


def load_pages(api_pages: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    """Append the documents from the feed's new pages to `<output_dir>/documents` and return them.

    Failed and malformed pages go to `<output_dir>/quarantine` with their body and a reason. Pages already in
    either table are skipped using the indexes, without a table scan.
    """
    spark = api_pages.sparkSession
    documents = PageTable(spark, f"{output_dir}/documents")
    quarantine = PageTable(spark, f"{output_dir}/quarantine")
    new_pages = quarantine.not_stored(
        documents.not_stored(api_pages, "page_id"), "page_id"
    )
    incoming_df, bad_pages = _parse_pages(new_pages, feed)
    added_df, _ = run_in_parallel(
        spark,
        lambda: documents.append(incoming_df),
        lambda: quarantine.append(bad_pages),
    )
    return added_df


def load_new_pages(pages: Pages, feed: Feed, output_dir: str) -> None:
    """Run `load_pages` on the pages pulled since the last run."""
    _process_new_pages(
        pages, feed, output_dir, lambda batch: load_pages(batch, feed, output_dir)
    )


class MergedDocuments:
    """The newest version of each of a feed's documents, in `<output_dir>/order_docs.parquet` or the like.

    That is plain Parquet, so `output_dir` can be the input of any other job. It is partitioned by a hash of the
    id, for merging, and by `modified_year`, for the yearly reports. A document that changes moves to its new year.

    Failed and unreadable pages go to `<output_dir>/quarantine/<feed>_pages`, and documents without an id
    or a time of modification to `<output_dir>/quarantine/<feed>_documents`, each with a reason.
    """

    def __init__(self, spark: SparkSession, output_dir: str, feed: Feed) -> None:
        self.spark = spark
        self.feed = feed
        self.table = BucketedTable(
            spark,
            f"{output_dir}/{feed.table}.parquet",
            [feed.id_column],
            [_YEAR_COLUMN],
        )
        self.bad_pages = AppendTable(
            spark, f"{output_dir}/quarantine/{feed.name}_pages"
        )
        self.bad_documents = AppendTable(
            spark, f"{output_dir}/quarantine/{feed.name}_documents"
        )

    def read(self, years: Sequence[int] | None = None) -> DataFrame:
        """Return one full document per id. If `years` is given, read only those `modified_year` partitions."""
        documents = self.table.read(
            StructType([*self.feed.schema]).add(_YEAR_COLUMN, INT)
        )
        return (
            documents
            if years is None
            else documents.filter(col(_YEAR_COLUMN).isin(*years))
        ).drop(_YEAR_COLUMN)

    def catch_up(self, pages: Pages, seed: DataFrame | None = None) -> None:
        """Merge the pages pulled since the last run. See `merge`."""
        _process_new_pages(
            pages, self.feed, self.table.path, lambda batch: self._merge(batch, seed)
        )
        self.table.recover()
        if self.table.buckets() is None:
            self._merge(create_empty_df(self.spark, API_PAGES), seed)

    def merge(self, api_pages: DataFrame, seed: DataFrame | None = None) -> DataFrame:
        """Merge the feed's pages and return all documents, with the merge outcome in `change` and `page_id`.

        An empty table is initialized from `seed`. Later merges rewrite only the partitions that gain or lose
        a document. An interrupted merge leaves the table readable, and a rerun completes it.
        """
        join_key = self.feed.id_column
        changes = self._merge(api_pages, seed).select(join_key, "change", "page_id")
        return self.read().join(changes, join_key, "left").fillna({"change": KEPT})

    def take_over(self, source_df: DataFrame) -> None:
        """Upsert documents from another table, replacing stored versions only with newer ones."""
        position_columns = {"page_id": lit(0).cast("long"), "doc_no": lit(0)}
        self._upsert(
            source_df.select(*self.feed.schema.names).withColumns(position_columns),
            None,
        )

    def _merge(self, api_pages: DataFrame, seed: DataFrame | None) -> DataFrame:
        incoming_df, bad_pages = _parse_pages(api_pages, self.feed)
        rejected_df = incoming_df.withColumn(
            "reason", merge_rejection_reason(self.feed)
        ).dropna(subset="reason")
        return run_in_parallel(
            self.spark,
            lambda: self._upsert(incoming_df, seed),
            lambda: self.bad_pages.append_new(bad_pages, "page_id"),
            lambda: self.bad_documents.append_new(rejected_df, "page_id"),
        )[0]

    def _upsert(self, incoming_df: DataFrame, seed: DataFrame | None) -> DataFrame:
        """Upsert the incoming documents and return those that were inserted or updated."""
        feed = self.feed
        is_changed = col("change") != KEPT
        self.table.recover()
        if self.table.buckets():
            # Unchanged documents stay in place, so only the stored ids and timestamps need to be read.
            version_keys = incoming_df.select(feed.id_column, "modified_on")
            existing_df = self.table.read(
                version_keys.schema, among=version_keys.select(feed.id_column).dropna()
            ).to(feed.schema)
            latest_df = materialize(
                merge_documents(existing_df, incoming_df, feed).filter(is_changed)
            )
        else:
            existing_df = (
                create_empty_df(self.spark, feed.schema) if seed is None else seed
            )
            latest_df = materialize(merge_documents(existing_df, incoming_df, feed))
        self.table.merge(
            latest_df.select(
                *feed.schema.names, year("modified_on").alias(_YEAR_COLUMN)
            )
        )
        return latest_df.filter(is_changed)


def _process_new_pages(
    pages: Pages,
    feed: Feed,
    output_dir: str,
    process_batch: Callable[[DataFrame], object],
) -> None:
    """Run `process_batch` on new pages. The landed-file checkpoint is stored in the output to keep the two in sync."""
    if isinstance(pages, LandedPages):
        pages.catch_up(feed, f"{output_dir}/_progress", process_batch)
    else:
        process_batch(pages)


def _parse_pages(api_pages: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Parse the feed's pages once, and return the documents from valid pages and the bad pages with a `reason`."""
    is_invalid = col("reason").isNotNull()
    parsed_df = parse_pages(api_pages.select(*API_PAGES.names), feed)
    pages = materialize(parsed_df.withColumn("body", when(is_invalid, col("body"))))
    return explode_page_documents(pages), pages.filter(is_invalid).drop("documents")
