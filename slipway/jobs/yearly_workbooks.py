"""Export a year's five reports as CSV worksheets for staff and the treasurer, with staff-facing headings."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.plans.finance.reports import balance_report, payments_report
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import (
    memberships_report,
    moorings_report,
    orders_report,
)
from slipway.plans.worksheets import get_report_headings
from slipway.sinks.csv import export_partition, read_cells
from slipway.sinks.parallel import run_in_parallel
from slipway.sources.tables import read_table

log = logging.getLogger(__name__)


class _Worksheet(NamedTuple):
    report: str
    workbook: str
    title: str


def export_yearly_workbooks(
    spark: SparkSession,
    year: int,
    input_dir: str,
    output_dir: str,
    headings: Mapping[str, str] | None = None,
    catalog: Catalog = DEFAULT_CATALOG,
) -> list[str]:
    """Replace `<output_dir>/<workbook>/report_year=<year>/worksheet=<title>` for each of the five reports.

    Other years and worksheets are left alone, so this can share its folder with `export_workbooks`. A report
    without rows leaves just its header. No rows are shuffled: each task writes its own files. Returns the titles
    of the worksheets that failed; those keep their earlier export and don't stop the others.

    Args:
        headings: Other texts than the familiar ones, for some column names.
    """
    read_input = partial(read_table, spark, input_dir)

    def build_from_orders(
        build_report: Callable[[DataFrame, int], DataFrame],
    ) -> DataFrame:
        return build_report(enrich_orders(read_input("order_docs"), catalog), year)

    builders = {
        "memberships": partial(build_from_orders, memberships_report),
        "moorings": partial(build_from_orders, moorings_report),
        "orders": partial(build_from_orders, orders_report),
        "payments": lambda: payments_report(read_input("payment_docs"), year, catalog),
        "balance": lambda: balance_report(read_input("balance_txns"), year),
    }

    def export_sheet(sheet: _Worksheet) -> str | None:
        try:
            df = builders[sheet.report]().drop("report_year")
            header = {
                **get_report_headings(sheet.report, df.columns),
                **(headings or {}),
            }
            export_partition(
                df,
                _get_partition_path(output_dir, sheet, year),
                "worksheet",
                sheet.title,
                header,
            )
        except Exception:
            log.exception("The export of the worksheet %s failed", sheet.title)
            return sheet.title
        return None

    return list(
        filter(
            None,
            run_in_parallel(
                spark,
                *(partial(export_sheet, sheet) for sheet in _get_worksheets(year)),
            ),
        )
    )


def read_yearly_workbooks(spark: SparkSession, year: int, output_dir: str) -> DataFrame:
    """Read a year's exported rows, each with its workbook, year, worksheet, `headings` and `cells`."""
    sheet_dfs = (
        read_cells(
            spark,
            f"{_get_partition_path(output_dir, sheet, year)}/worksheet={sheet.title}",
        ).select(
            lit(sheet.workbook).alias("workbook"),
            lit(year).alias("report_year"),
            lit(sheet.title).alias("worksheet"),
            "*",
        )
        for sheet in _get_worksheets(year)
    )
    return reduce(DataFrame.union, sheet_dfs)


def _get_worksheets(year: int) -> list[_Worksheet]:
    return [
        _Worksheet("memberships", "waterfront", "Memberships"),
        _Worksheet("moorings", "waterfront", "Moorings"),
        _Worksheet("orders", "orders", f"Year {year}"),
        _Worksheet("payments", "shop_transactions", f"Payments {year}"),
        _Worksheet("balance", "shop_transactions", f"Balance {year}"),
    ]


def _get_partition_path(output_dir: str, sheet: _Worksheet, year: int) -> str:
    return f"{output_dir}/{sheet.workbook}/report_year={year}"
