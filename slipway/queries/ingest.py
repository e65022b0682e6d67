"""Queries for ingesting order webhooks and paginated API pulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs import hourly, order_load, page_load, renewals, yearly_reports
from slipway.jobs.line_table import LineTable
from slipway.jobs.report_store import ReportStore
from slipway.plans.ingest import line_load, pulls
from slipway.plans.shop import flat_orders
from slipway.queries.defaults import OPEN_YEAR
from slipway.sinks.scratch import materialize, scratch_folder
from slipway.sinks.tables import AppendTable
from slipway.sources.order_hooks import check_deliveries
from slipway.sources.pages import ORDERS, PAYMENTS, explode_page_documents, parse_pages
from slipway.sources.schemas import ORDER_LINES
from slipway.sources.tables import read_table


def order_hooks_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate order webhook deliveries against the flat table's key, type and length constraints."""
    quarantine = AppendTable(spark, scratch_folder(spark))
    return order_load.validate_deliveries(
        read_table(spark, data_dir, "order_hooks"), quarantine
    )


def order_hooks_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load outcome of each order webhook delivery, with the cause of any rejection."""
    checked_deliveries = check_deliveries(
        read_table(spark, data_dir, "order_hooks")
    ).drop("body", "order")
    return line_load.classify_deliveries(
        materialize(checked_deliveries), read_table(spark, data_dir, "order_lines")
    )


def order_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order webhook deliveries into a copy of the flat table and return the inserted lines."""
    inserted_lines = order_load.load_deliveries(
        read_table(spark, data_dir, "order_hooks"),
        _create_scratch_line_table(spark, data_dir),
        quarantine=AppendTable(spark, scratch_folder(spark)),
    )
    return inserted_lines.select(*ORDER_LINES.names)


def order_lines_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill lines missed by the webhook into a copy of the flat table and return them."""
    order_docs = read_table(spark, data_dir, "order_docs")
    backfilled_lines = order_load.backfill_lines(
        order_docs, _create_scratch_line_table(spark, data_dir)
    )
    return backfilled_lines.select(*ORDER_LINES.names)


def order_lines_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all stored order versions into a line history with the flat table's columns."""
    return flat_orders.flatten_orders(read_table(spark, data_dir, "order_docs"))


def order_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the orders feed's pages into a typed table and return an index of its documents."""
    api_pages = read_table(spark, data_dir, "api_pages")
    return pulls.build_order_index(
        page_load.load_pages(api_pages, ORDERS, scratch_folder(spark))
    )


def payment_pages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the payments feed's pages into a typed table and return an index of its documents."""
    api_pages = read_table(spark, data_dir, "api_pages")
    return pulls.build_payment_index(
        page_load.load_pages(api_pages, PAYMENTS, scratch_folder(spark))
    )


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's pages in order and whether the pull is complete."""
    return pulls.traverse_pull_pages(read_table(spark, data_dir, "api_pages"))


def pull_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pull with its size and last page, showing where to resume an incomplete pull."""
    return pulls.summarise_pulls(page_chain_walk(spark, data_dir))


def reports_from_pages(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Write the year's four shop reports from complete pulls and return a summary of the stored output."""
    store = ReportStore(spark, scratch_folder(spark))
    api_pages = read_table(spark, data_dir, "api_pages")
    yearly_reports.raise_if_failed(
        yearly_reports.refresh_from_pages(api_pages, year, store.folder)
    )
    return store.describe(yearly_reports.SHOP_REPORTS, year)


def order_docs_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pulled orders into the nested table and return each order's merge outcome."""
    orders = page_load.MergedDocuments(spark, scratch_folder(spark), ORDERS)
    api_pages, order_docs = (
        read_table(spark, data_dir, name) for name in ("api_pages", "order_docs")
    )
    return pulls.build_merge_log(orders.merge(api_pages, seed=order_docs))


def pulls_merge_refresh(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Merge the pulled orders and payments, rebuild and export the year's reports, and return their rows."""
    api_pages = read_table(spark, data_dir, "api_pages")
    output_dir = scratch_folder(spark)
    yearly_reports.raise_if_failed(
        hourly.merge_and_refresh(spark, api_pages, year, data_dir, output_dir)
    )
    return hourly.open_report_store(spark, output_dir).cells(year)


def pulls_member_lists(
    spark: SparkSession,
    data_dir: str,
    prior_years: Sequence[int] = (OPEN_YEAR - 1, OPEN_YEAR - 2),
    year: int = OPEN_YEAR,
) -> DataFrame:
    """Merge the pulled orders, then write, export and return the member and lapsed member lists."""
    api_pages, order_docs = (
        read_table(spark, data_dir, name) for name in ("api_pages", "order_docs")
    )
    return renewals.merge_and_write_campaign_lists(
        prior_years, year, api_pages, order_docs, scratch_folder(spark)
    )


def memberships_report_changes(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Return rows of the year's memberships report that the pulled orders insert, delete or update."""
    pulled_orders = explode_page_documents(
        parse_pages(read_table(spark, data_dir, "api_pages"), ORDERS)
    )
    return pulls.detect_report_changes(
        read_table(spark, data_dir, "order_docs"), pulled_orders, year
    )


def _create_scratch_line_table(spark: SparkSession, data_dir: str) -> LineTable:
    seed = read_table(spark, data_dir, "order_lines")
    return order_load.open_line_table(spark, scratch_folder(spark), seed)
