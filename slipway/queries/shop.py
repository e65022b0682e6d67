"""Yearly reports, rosters and audits of the shop's orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slipway.jobs import order_load, yearly_reports, yearly_workbooks
from slipway.jobs.report_store import ReportStore
from slipway.plans.shop import answers, audits, flat_orders, lists, reports, rosters
from slipway.plans.shop.fold import CONTACT_COLUMNS, enrich_orders
from slipway.queries.defaults import REPORT_YEAR
from slipway.sinks.csv import export_csv, read_csv
from slipway.sinks.scratch import scratch_folder
from slipway.sources.tables import read_table


def yearly_reports_refresh(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Run the hourly refresh of the year's five reports and return a summary of the stored output."""
    store = ReportStore(spark, scratch_folder(spark))
    yearly_reports.raise_if_failed(
        yearly_reports.refresh_reports(spark, year, data_dir, store.folder)
    )
    return store.describe(year=year)


def reports_backfill_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five reports for every year in the data and return a summary of the stored output."""
    store = ReportStore(spark, scratch_folder(spark))
    yearly_reports.raise_if_failed(
        yearly_reports.backfill_reports(spark, data_dir, store.folder)
    )
    return store.describe()


def order_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved name, address and phone numbers that the reports use for each order document."""
    return _load_orders(spark, data_dir).select(
        "order_id", "order_number", "modified_on", *CONTACT_COLUMNS
    )


def memberships_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's membership orders with household, children and photo consent."""
    report_df = reports.memberships_report(_load_orders(spark, data_dir), year)
    return ReportStore(spark, scratch_folder(spark)).replace_year(
        "memberships", year, report_df
    )


def moorings_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's mooring orders with location, boat and service flag."""
    report_df = reports.moorings_report(_load_orders(spark, data_dir), year)
    return ReportStore(spark, scratch_folder(spark)).replace_year(
        "moorings", year, report_df
    )


def orders_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's plan and mooring orders with household, boat and price."""
    report_df = reports.orders_report(_load_orders(spark, data_dir), year)
    return ReportStore(spark, scratch_folder(spark)).replace_year(
        "orders", year, report_df
    )


def report_csv_export(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Export the year's memberships report as CSV and read it back."""
    path = f"{scratch_folder(spark)}/memberships"
    export_csv(
        reports.memberships_report(_load_orders(spark, data_dir), year).drop(
            "report_year"
        ),
        path,
        year,
    )
    return read_csv(spark, f"{path}/report_year={year}", reports.MEMBERSHIP_COLUMNS)


def yearly_workbooks_export(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Export the year's five reports as CSV with their display headers and read them back."""
    output_dir = scratch_folder(spark)
    yearly_reports.raise_if_failed(
        yearly_workbooks.export_yearly_workbooks(spark, year, data_dir, output_dir)
    )
    return yearly_workbooks.read_yearly_workbooks(spark, year, output_dir)


def mooring_services_propagate(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's moorings report, including services purchased in a separate order."""
    return lists.build_moorings_with_separate_services(
        _load_orders(spark, data_dir), year
    )


def moorings_without_membership(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's mooring holders who are missing from that year's memberships report."""
    return lists.moorings_without_membership(_load_orders(spark, data_dir), year)


def children_roster(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return each member child's age on July 1, photo consent and emergency contact."""
    memberships = reports.memberships_report(_load_orders(spark, data_dir), year)
    return lists.build_children_roster(memberships, age_on=date(year, 7, 1))


def mailing_list(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's primary and secondary members, deduplicated by address."""
    return lists.mailing_list(
        reports.memberships_report(_load_orders(spark, data_dir), year)
    )


def member_roster(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return every person on the year's memberships, with their household's contact details."""
    return rosters.member_roster(read_table(spark, data_dir, "order_lines"), year)


def member_roster_search(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, search: str = " AN_A "
) -> DataFrame:
    """Return the year's member roster, filtered to names that contain the search string."""
    return rosters.member_roster(
        read_table(spark, data_dir, "order_lines"), year, search
    )


def mooring_roster(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the year's moored boats with owner, row, letter and service flag."""
    return rosters.build_mooring_roster(
        read_table(spark, data_dir, "order_lines"), year
    )


def nested_member_roster(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, search: str = ""
) -> DataFrame:
    """Build the year's member roster, including children's birth dates, from the nested order documents."""
    return rosters.nested_member_roster(
        read_table(spark, data_dir, "order_docs"), year, search
    )


def roster_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find membership lines that the member roster duplicates or drops."""
    return rosters.audit_roster_fanout(read_table(spark, data_dir, "order_lines"))


def orders_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested orders from the flat table to avoid double-counting order totals."""
    order_lines = read_table(spark, data_dir, "order_lines")
    return flat_orders.summarise_orders(
        order_load.rebuild_orders(order_lines, scratch_folder(spark))
    )


def form_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per form answer or product option of each current order, with its position."""
    return answers.form_answers_long(read_table(spark, data_dir, "order_docs"))


def label_usage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count form label usage per year to detect renamed or unanswered questions."""
    return answers.label_usage_by_year(read_table(spark, data_dir, "order_lines"))


def frequent_answers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers that make up at least 5% of a question's responses, with approximate counts."""
    return answers.find_frequent_answers(read_table(spark, data_dir, "order_lines"))


def mooring_permit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find town boat permits claimed by multiple customers in the same year."""
    return answers.find_permit_conflicts(read_table(spark, data_dir, "order_lines"))


def order_totals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose amounts do not reconcile."""
    return audits.order_totals_audit(read_table(spark, data_dir, "order_docs"))


def year_end_gap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that the yearly reports omit or assign to a year other than the one they were placed in."""
    return audits.year_end_gap_orders(read_table(spark, data_dir, "order_docs"))


def product_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product names matched by each report and roster."""
    return audits.product_rule_coverage(read_table(spark, data_dir, "order_lines"))


def order_stores_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the nested and flat order tables to find missed and stale loads."""
    return audits.reconcile_order_stores(
        read_table(spark, data_dir, "order_docs"),
        read_table(spark, data_dir, "order_lines"),
    )


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_orders(read_table(spark, data_dir, "order_docs"))
