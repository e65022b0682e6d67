"""Jobs that rebuild the yearly reports: hourly refresh, full backfill, and refresh from pulled pages.

A failed report is logged and does not stop the others. Each job returns the names of the failed
reports so they can be surfaced to the scheduler.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.jobs.report_store import ReportStore
from slipway.plans.finance.reports import balance_report, payments_report
from slipway.plans.ingest.pulls import (
    get_complete_pull_pages,
    summarise_pulls,
    traverse_pull_pages,
)
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import (
    memberships_report,
    moorings_report,
    orders_report,
    select_reported_orders,
)
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.scratch import cached
from slipway.sinks.tables import SnapshotTable
from slipway.sources.pages import ORDERS, PAYMENTS, explode_page_documents, parse_pages
from slipway.sources.tables import read_table

log = logging.getLogger(__name__)

_ORDER_REPORTS = {
    "orders": orders_report,
    "memberships": memberships_report,
    "moorings": moorings_report,
}
_REPORTS_BY_TABLE = {
    "order_docs": tuple(_ORDER_REPORTS),
    "payment_docs": ("payments",),
    "balance_txns": ("balance",),
}
SHOP_REPORTS = (*_ORDER_REPORTS, "payments")


def raise_if_failed(failed_reports: Sequence[str]) -> None:
    """Raise if any report failed, so callers do not mistake a failed report for an empty one."""
    if failed_reports:
        raise RuntimeError(
            f"These reports failed, and the log tells why: {', '.join(failed_reports)}"
        )


def refresh_reports(
    spark: SparkSession,
    year: int,
    input_dir: str,
    output_dir: str,
    catalog: Catalog = DEFAULT_CATALOG,
) -> list[str]:
    """Run the hourly refresh: overwrite one year of all five reports, leaving other years unchanged."""
    rebuild = ReportRebuild(ReportStore(spark, output_dir), year, catalog)
    return rebuild.run(_build_table_readers(spark, input_dir))


def backfill_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    resume: bool = True,
    catalog: Catalog = DEFAULT_CATALOG,
) -> list[str]:
    """Write all five reports for every year in the data, reading each table once.

    Years that are already stored are skipped if `resume` is set and overwritten otherwise.
    """
    rebuild = ReportRebuild(
        ReportStore(spark, output_dir), None, catalog, keep_stored_years=resume
    )
    return rebuild.run(_build_table_readers(spark, input_dir))


def refresh_from_pages(
    api_pages: DataFrame, year: int, output_dir: str, catalog: Catalog = DEFAULT_CATALOG
) -> list[str]:
    """Rebuild one year of the four shop reports from the documents in all complete pulls.

    Incomplete pulls are excluded because they would make a report look complete while orders are missing.
    They are listed in `<output_dir>/broken_pulls` instead.
    """
    spark = api_pages.sparkSession
    traversed_pages = traverse_pull_pages(api_pages)
    broken_pulls = SnapshotTable(spark, f"{output_dir}/broken_pulls")
    broken_count = broken_pulls.replace(
        summarise_pulls(traversed_pages).filter(~col("pull_complete"))
    ).count()
    if broken_count:
        log.warning(
            "%d broken pulls were left out; they are listed in %s",
            broken_count,
            broken_pulls.path,
        )
    pages = get_complete_pull_pages(api_pages, traversed_pages)
    return ReportRebuild(ReportStore(spark, output_dir), year, catalog).run(
        {
            "order_docs": lambda: explode_page_documents(parse_pages(pages, ORDERS)),
            "payment_docs": lambda: explode_page_documents(
                parse_pages(pages, PAYMENTS)
            ),
        }
    )


@dataclass(frozen=True)
class ReportRebuild:
    """A single run that writes reports to the store for one year or all years.

    A year with no rows usually indicates missing input, so its stored data is kept unless `may_empty_year` is set.
    """

    store: ReportStore
    year: int | None
    catalog: Catalog
    keep_stored_years: bool = False
    may_empty_year: bool = False

    def run(self, readers: Mapping[str, Callable[[], DataFrame]]) -> list[str]:
        """Write the reports for each input table and return the names of those that failed."""
        tasks = [
            partial(self._from_table, table, reader)
            for table, reader in readers.items()
        ]
        return [
            name
            for failed_reports in run_in_parallel(self.store.spark, *tasks)
            for name in failed_reports
        ]

    def _from_table(self, table: str, reader: Callable[[], DataFrame]) -> list[str]:
        try:
            df = reader()
        except Exception:
            log.exception(
                "Cannot read %s for the reports %s", table, _REPORTS_BY_TABLE[table]
            )
            return list(_REPORTS_BY_TABLE[table])
        if table == "payment_docs":
            return self._write(
                {"payments": payments_report(df, self.year, self.catalog)}
            )
        if table == "balance_txns":
            return self._write({"balance": balance_report(df, self.year)})
        with cached(
            select_reported_orders(enrich_orders(df, self.catalog), self.year)
        ) as orders:
            return self._write(
                {
                    name: build_report(orders, self.year)
                    for name, build_report in _ORDER_REPORTS.items()
                }
            )

    def _write(self, reports: Mapping[str, DataFrame]) -> list[str]:
        failed_reports = []
        for name, df in reports.items():
            try:
                if self.may_empty_year:
                    self.store.replace_or_empty(name, self.year, df)
                else:
                    years_to_skip = (
                        self.store.years(name) if self.keep_stored_years else []
                    )
                    self.store.replace(
                        name, df.filter(~col("report_year").isin(years_to_skip))
                    )
                if name == "memberships":
                    self.store.index_members(self.year)
                log.info("The %s report is written", name)
            except Exception:
                log.exception("The %s report failed", name)
                failed_reports.append(name)
        return failed_reports


def _build_table_readers(
    spark: SparkSession, input_dir: str
) -> dict[str, Callable[[], DataFrame]]:
    return {
        table: partial(read_table, spark, input_dir, table)
        for table in _REPORTS_BY_TABLE
    }
