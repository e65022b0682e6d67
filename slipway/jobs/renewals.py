"""End-to-end renewal job: merge pulled orders, list members who have not renewed, and export the lists."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.jobs.member_lists import union_with_titles, write_campaign_lists
from slipway.jobs.page_load import MergedDocuments, Pages
from slipway.plans.members.cohorts import COHORT_COLUMNS
from slipway.plans.worksheets import get_report_headings
from slipway.sinks.csv import export_partition
from slipway.sinks.parallel import run_in_parallel
from slipway.sources.pages import ORDERS


def merge_and_write_campaign_lists(
    prior_years: Sequence[int],
    current_year: int,
    pages: Pages,
    stored_orders: DataFrame,
    output_dir: str,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Run the renewal job and return the union of the stored lists with a `worksheet` column.

    Writes to `output_dir`: the merged `order_docs.parquet`, its `quarantine`, one table per worksheet under `lists`,
    and their CSV files in `exports/members/worksheet=<title>`. Worksheets for other years are not modified.

    Only the latest version of each order is used, so an order last modified in the current year appears on no list
    and counts as a renewal for its customer. `stored_orders` may be the table maintained by the hourly job; its
    changes since the last run are merged in too.
    """
    spark = stored_orders.sparkSession
    orders = MergedDocuments(spark, output_dir, ORDERS)
    orders.table.recover()
    if orders.table.buckets():
        orders.take_over(stored_orders)
    orders.catch_up(pages, seed=stored_orders)

    campaign_orders = orders.read([*prior_years, current_year])
    sheets = write_campaign_lists(
        campaign_orders, prior_years, current_year, f"{output_dir}/lists", catalog
    )
    export_sheet = partial(
        export_partition,
        path=f"{output_dir}/exports/members",
        column="worksheet",
        headings=get_report_headings("memberships", COHORT_COLUMNS),
    )
    run_in_parallel(
        spark, *(partial(export_sheet, df, value=title) for title, df in sheets.items())
    )
    return union_with_titles(sheets)
