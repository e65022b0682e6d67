"""Export the staff workbooks as CSV worksheets with staff-facing headings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.plans import worksheets
from slipway.plans.bookings import reports
from slipway.plans.bookings.routing import route_events
from slipway.plans.bookings.state import get_live_bookings
from slipway.plans.members.cohorts import build_campaign_lists, get_cohort_members
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import memberships_report
from slipway.sinks.csv import export_worksheets, read_worksheets
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.scratch import materialize, scratch_scope
from slipway.sinks.tables import CommitPartitionedTable
from slipway.sources.schedule_hooks import parse_booking_events
from slipway.sources.tables import read_table

WORKBOOKS = ("members", "waterfront", "lessons", "transactions")


def export_workbooks(
    spark: SparkSession,
    workbooks: Sequence[str],
    input_dir: str,
    output_dir: str,
    prior_years: Sequence[int],
    current_year: int,
    headings: Mapping[str, str] | None = None,
    catalog: Catalog = DEFAULT_CATALOG,
) -> None:
    """Export each of the given workbooks to `<output_dir>/<workbook>`, fully replacing its previous export.

    'members' contains the renewal campaign lists for `current_year`. The others contain reservations,
    class lists and transactions for all years. `headings` overrides individual default headings.
    """
    orders = enrich_orders(read_table(spark, input_dir, "order_docs"), catalog)
    memberships = memberships_report(orders)

    def build_members(_routed_events: DataFrame | None) -> DataFrame:
        cohorts = materialize(get_cohort_members(orders, prior_years))
        return worksheets.format_member_lists(
            build_campaign_lists(cohorts, orders, prior_years, current_year)
        )

    def build_waterfront(routed_events: DataFrame) -> DataFrame:
        return worksheets.reservations(
            reports.reservations(get_live_bookings(routed_events), memberships)
        )

    def build_lessons(routed_events: DataFrame) -> DataFrame:
        return worksheets.format_class_lists(
            reports.build_lessons_wide(
                reports.lessons(get_live_bookings(routed_events))
            )
        )

    def build_transactions(routed_events: DataFrame) -> DataFrame:
        return worksheets.format_transactions(
            reports.build_transactions(routed_events, memberships)
        )

    builders = dict(
        zip(
            WORKBOOKS,
            (build_members, build_waterfront, build_lessons, build_transactions),
            strict=True,
        )
    )

    def export_workbook(workbook: str, routed_events: DataFrame | None) -> None:
        df = worksheets.with_headings(builders[workbook](routed_events), headings or {})
        CommitPartitionedTable(spark, f"{output_dir}/{workbook}").replace_files(
            partial(export_worksheets, df)
        )

    with scratch_scope():
        routed_events = (
            materialize(_read_routed_events(spark, input_dir))
            if set(workbooks) - {"members"}
            else None
        )
        run_in_parallel(
            spark,
            *(
                partial(export_workbook, workbook, routed_events)
                for workbook in set(workbooks)
            ),
        )


def read_workbooks(
    spark: SparkSession, workbooks: Sequence[str], output_dir: str
) -> DataFrame:
    """Read the exported rows, each with its workbook, year, worksheet, `headings` and `cells`."""

    def read_workbook(workbook: str) -> DataFrame:
        table = CommitPartitionedTable(spark, f"{output_dir}/{workbook}")
        df = read_worksheets(spark, table.commit_path(table.commits()[-1]))
        return df.select(lit(workbook).alias("workbook"), "*")

    return reduce(DataFrame.union, map(read_workbook, workbooks))


def _read_routed_events(spark: SparkSession, input_dir: str) -> DataFrame:
    events = parse_booking_events(read_table(spark, input_dir, "schedule_hooks"))
    return route_events(events, read_table(spark, input_dir, "appointments"))
