"""End-to-end hourly job: merge pulled pages, rebuild the year's reports, and export them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.jobs.page_load import MergedDocuments, Pages
from slipway.jobs.report_store import REPORT_COLUMNS, ReportStore
from slipway.jobs.yearly_reports import ReportRebuild
from slipway.sinks import folders
from slipway.sinks.parallel import run_in_parallel
from slipway.sources.pages import ORDERS, PAYMENTS, Feed
from slipway.sources.tables import read_table

log = logging.getLogger(__name__)


def open_report_store(spark: SparkSession, output_dir: str) -> ReportStore:
    """Return the report store that `merge_and_refresh` writes to."""
    return ReportStore(spark, f"{output_dir}/reports")


def merge_and_refresh(
    spark: SparkSession,
    pages: Pages,
    year: int,
    stored_dir: str,
    output_dir: str,
    headings: Mapping[str, str] | None = None,
    for_staff: bool = False,
    catalog: Catalog = DEFAULT_CATALOG,
) -> list[str]:
    """Run the hourly job and return the names of failed reports. A failed report does not stop the others.

    Writes the merged `order_docs.parquet` and `payment_docs.parquet`, their `quarantine`, the `reports` and the CSV
    `exports` to `output_dir`. The first run is seeded with any documents in `stored_dir`; later runs build on the
    merged tables. Balance transactions are always read from `stored_dir`. The merged tables are complete, so a
    report with no remaining rows for the year is cleared. Reports scan only that year's partitions of these tables.
    """
    store = open_report_store(spark, output_dir)

    def merge_feed(feed: Feed) -> DataFrame:
        has_seed = folders.exists(spark, f"{stored_dir}/{feed.table}.parquet")
        documents = MergedDocuments(spark, output_dir, feed)
        documents.catch_up(
            pages, read_table(spark, stored_dir, feed.table) if has_seed else None
        )
        return documents.read([year])

    def export_report(report: str) -> None:
        try:
            store.export(report, year, f"{output_dir}/exports", headings, for_staff)
        except Exception:
            log.exception("The export of the %s report failed", report)
            failed_reports.append(report)

    failed_reports = ReportRebuild(store, year, catalog, may_empty_year=True).run(
        {
            "order_docs": partial(merge_feed, ORDERS),
            "payment_docs": partial(merge_feed, PAYMENTS),
            "balance_txns": partial(read_table, spark, stored_dir, "balance_txns"),
        }
    )
    run_in_parallel(
        spark,
        *(
            partial(export_report, report)
            for report in REPORT_COLUMNS
            if report not in failed_reports
        ),
    )
    return failed_reports
