"""Readers and parsers for paginated responses from the shop's order and payment APIs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    regexp_extract,
    replace,
    unix_seconds,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from slipway.functions.json_text import parse_strict_json
from slipway.functions.logic import first_matching_case
from slipway.functions.times import from_epoch
from slipway.operators.unnest import with_column_evaluated_once
from slipway.sinks import folders
from slipway.sources.schemas import FLAG, ORDER_DOCS, PAYMENT_DOCS, TEXT, record
from slipway.sources.wire import from_wire, to_flag, wire_type

HTTP_OK = 200
PAGE_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": True}


@dataclass(frozen=True)
class Feed:
    """A paginated endpoint: its name, the key of a page's document list, and the documents' table, schema and id column."""

    name: str
    list_key: str
    table: str
    schema: StructType
    id_column: str


ORDERS = Feed("orders", "result", "order_docs", ORDER_DOCS, "order_id")
PAYMENTS = Feed("payments", "documents", "payment_docs", PAYMENT_DOCS, "payment_id")
FEEDS = {feed.name: feed for feed in (ORDERS, PAYMENTS)}


def read_page_files(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Recursively read `.json` files, one response body each, as `api_pages` rows."""
    return files_to_pages(
        spark.read.options(**PAGE_READ_OPTIONS).text(
            folders.escape_glob(folder), wholetext=True
        ),
        feed,
    )


def files_to_pages(files: DataFrame, feed: Feed) -> DataFrame:
    """Convert whole-file text rows (`value` and `_metadata`) to `api_pages` rows.

    The page id is a hash of the file's full path and body, so file names can be reused across pulls.

    Files don't record their request URL, so pagination is derived from file names. A pull's responses must be
    numbered from 1, as in `monday/page-1.json`, and `next_file` points to the next number. A file that is
    unnumbered or numbered 1 is treated as an initial request.
    """
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    stem, digits = (
        regexp_extract(path, r"(?s)\A(.*?)(\d*)\.json\z", group) for group in (1, 2)
    )
    page_number = digits.try_cast("decimal(30,0)")
    return files.select(
        xxhash64(path, "value").alias("page_id"),
        lit(feed.name).alias("feed"),
        from_epoch(unix_seconds("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        when(page_number > 1, concat(stem, page_number.cast(TEXT))).alias("page_url"),
        lit(HTTP_OK).alias("http_status"),
        col("value").alias("body"),
        concat(stem, (page_number + 1).cast(TEXT)).alias("next_file"),
    )


def discover_feeds(spark: SparkSession, folder: str) -> list[Feed]:
    """Return the feeds that have a subfolder of the same name. Raise FileNotFoundError if there are none."""
    feeds = [
        feed
        for feed in FEEDS.values()
        if folders.exists(spark, f"{folder}/{feed.name}")
    ]
    if not feeds:
        raise FileNotFoundError(
            f"{folder} has none of the sub-folders {', '.join(FEEDS)}."
        )
    return feeds


def read_feed_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read and union the page files of every feed found by `discover_feeds`."""
    pages = (
        read_page_files(spark, f"{folder}/{feed.name}", feed)
        for feed in discover_feeds(spark, folder)
    )
    return reduce(DataFrame.union, pages)


def parse_pages(api_pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's pages, adding either typed `documents` or a failure `reason` to each."""
    documents_type = ArrayType(feed.schema)
    body = parse_strict_json(
        api_pages.sparkSession,
        col("body"),
        record(**{feed.list_key: wire_type(documents_type)}),
    )
    raw_documents = col("reply")["value"][feed.list_key]
    reason = first_matching_case(
        {
            "request_failed": ~col("http_status").eqNullSafe(HTTP_OK),
            "invalid_json": col("reply").isNull(),
            "no_document_list": raw_documents.isNull(),
        }
    )
    return with_column_evaluated_once(
        api_pages.filter(col("feed") == feed.name), "reply", body
    ).select(
        *api_pages.columns,
        reason.alias("reason"),
        when(reason.isNull(), from_wire(raw_documents, documents_type)).alias(
            "documents"
        ),
    )


def explode_page_documents(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per document: `page_id`, a 1-based `doc_no`, and the document's columns."""
    return parsed_pages.select(
        "page_id", posexplode("documents").alias("at", "document")
    ).select("page_id", (col("at") + 1).alias("doc_no"), "document.*")


def extract_page_links(api_pages: DataFrame) -> DataFrame:
    """Return the valid pages of all feeds with their document count (`docs`), `has_next` and `next_url`.

    Documents are counted without being fully parsed.
    """
    minimal_schema = record(
        pagination=record(hasNextPage=wire_type(FLAG), nextPageUrl=TEXT),
        **{
            feed.list_key: ArrayType(record(modifiedOn=TEXT)) for feed in FEEDS.values()
        },
    )
    doc_count = coalesce(
        *(
            when(col("feed") == feed.name, array_size(col("reply")[feed.list_key]))
            for feed in FEEDS.values()
        )
    )
    next_url = (
        "next_file"
        if "next_file" in api_pages.columns
        else "reply.pagination.nextPageUrl"
    )
    successful_pages = api_pages.filter(col("http_status") == HTTP_OK)
    return (
        with_column_evaluated_once(
            successful_pages,
            "reply",
            parse_strict_json(api_pages.sparkSession, col("body"), minimal_schema)[
                "value"
            ],
        )
        .select(
            "page_id",
            "feed",
            "page_url",
            doc_count.alias("docs"),
            to_flag(col("reply.pagination.hasNextPage")).alias("has_next"),
            col(next_url).alias("next_url"),
        )
        .filter(col("docs").isNotNull())
    )
