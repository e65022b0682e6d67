"""The folder of yearly reports: `<folder>/<report>/report_year=<year>/`, in plain Parquet.

Beside them, `<folder>/member_index` tells who is on the memberships report.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from slipway.functions.money import PRICE_TYPE, TOTAL_TYPE
from slipway.jobs.member_index import MemberIndex
from slipway.plans.finance.reports import BALANCE_COLUMNS, PAYMENT_COLUMNS
from slipway.plans.shop.reports import (
    MEMBERSHIP_COLUMNS,
    MOORING_COLUMNS,
    ORDER_COLUMNS,
)
from slipway.plans.worksheets import as_cells, get_report_headings
from slipway.sinks import folders
from slipway.sinks.csv import export_csv
from slipway.sinks.partitions import partition_writer, read_or_empty, replace_partition
from slipway.sources.schemas import INT, TEXT, record

REPORT_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "memberships": MEMBERSHIP_COLUMNS,
    "moorings": MOORING_COLUMNS,
    "payments": PAYMENT_COLUMNS,
    "balance": BALANCE_COLUMNS,
}
_MONEY_COLUMNS = {"price", "discount", "total", "tax", "processing_fees", "net_payment"}
_SUMMED_COLUMN = {"orders": "price", "payments": "total", "balance": "total"}
_YEAR_COLUMN = "report_year"


class ReportStore:
    """Writes, reads and summarizes the five yearly reports."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.members = MemberIndex(spark, f"{folder}/member_index")

    def replace(self, report: str, df: DataFrame) -> None:
        """Overwrite the year partitions present in `df`, leaving other years unchanged."""
        partition_writer(df, _YEAR_COLUMN).parquet(f"{self.folder}/{report}")

    def replace_year(self, report: str, year: int, df: DataFrame) -> DataFrame:
        """Run `replace` for a single year and return that year's stored rows without `report_year`."""
        self.replace(report, df.filter(col(_YEAR_COLUMN) == year))
        return self.read(report, year).drop(_YEAR_COLUMN)

    def replace_or_empty(self, report: str, year: int, df: DataFrame) -> None:
        """Overwrite one year's partition with that year's rows in `df`, clearing it if `df` is empty."""
        replace_partition(
            df.drop(_YEAR_COLUMN),
            f"{self.folder}/{report}",
            _YEAR_COLUMN,
            year,
            format="parquet",
        )

    def index_members(self, year: int | None = None) -> None:
        """Refresh the `members` index, for one year or all years, after overwriting the memberships report."""
        self.members.refresh(self.read("memberships"), year)

    def export(
        self,
        report: str,
        year: int,
        output_dir: str,
        headings: Mapping[str, str] | None = None,
        for_staff: bool = False,
    ) -> None:
        """Replace the CSV files in `<output_dir>/<report>/report_year=<year>` by the stored year.

        Columns without one of the `headings` go by their names, or `for_staff` by their familiar headings.
        """
        default_headings = (
            get_report_headings(report, REPORT_COLUMNS[report]) if for_staff else {}
        )
        export_csv(
            self.read(report, year).drop(_YEAR_COLUMN),
            f"{output_dir}/{report}",
            year,
            default_headings | dict(headings or {}),
        )

    def read(self, report: str, year: int | None = None) -> DataFrame:
        """Read the report for one year or all years, with `report_year` as the first column."""
        column_types = {
            name: PRICE_TYPE if name in _MONEY_COLUMNS else TEXT
            for name in REPORT_COLUMNS[report]
        }
        df = read_or_empty(
            self.spark,
            f"{self.folder}/{report}",
            record(report_year=INT, **column_types),
        )
        return df if year is None else df.filter(col(_YEAR_COLUMN) == year)

    def cells(self, year: int) -> DataFrame:
        """Return the year's rows from all reports, each with its `report` name and its values as string `cells`."""
        report_dfs = (
            self.read(name, year).select(
                lit(name).alias("report"),
                _YEAR_COLUMN,
                as_cells(columns).alias("cells"),
            )
            for name, columns in REPORT_COLUMNS.items()
        )
        return reduce(DataFrame.union, report_dfs)

    def years(self, report: str) -> list[int]:
        """List the report's stored years. A partition directory appears only once it is fully written."""
        names = folders.list_children(self.spark, f"{self.folder}/{report}")
        return sorted(
            int(name.split("=")[1])
            for name in names
            if name.startswith(f"{_YEAR_COLUMN}=")
        )

    def describe(
        self, reports: Iterable[str] = REPORT_COLUMNS, year: int | None = None
    ) -> DataFrame:
        """Return the row count, distinct email count and total amount per report and stored year.

        If `year` is given, every report gets a row for that year, even if nothing is stored.
        """
        return reduce(
            DataFrame.unionByName, (self._describe(name, year) for name in reports)
        )

    def _describe(self, report: str, year: int | None) -> DataFrame:
        amount = (
            F.sum(_SUMMED_COLUMN[report]) if report in _SUMMED_COLUMN else lit(None)
        )
        aggregations = [
            count("*").alias("row_count"),
            count_distinct("email").alias("emails"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        ]
        df = self.read(report, year)
        if year is None:
            summary_df = df.groupBy(_YEAR_COLUMN).agg(*aggregations)
        else:
            summary_df = df.agg(lit(year).alias(_YEAR_COLUMN), *aggregations)
        return summary_df.select(lit(report).alias("report"), "*")
