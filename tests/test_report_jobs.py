"""Tests for the yearly report and member list jobs: which outputs they overwrite and which they preserve."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from slipway.jobs import (
    member_lists,
    renewals,
    workbooks,
    yearly_reports,
    yearly_workbooks,
)
from slipway.jobs.page_load import MergedDocuments
from slipway.jobs.report_store import ReportStore
from slipway.queries import ingest, shop
from slipway.queries.definitions import build_query_sql
from slipway.sinks.tables import SnapshotTable
from slipway.sources.pages import ORDERS
from slipway.sources.schemas import LONG, TEXT, record
from slipway.sources.tables import read_table
from tests.support import (
    NOON,
    appointment,
    list_data_files,
    run_duckdb_query,
    make_form,
    make_schedule_hooks,
    sort_rows,
    line,
    order,
    page,
    payment,
    table,
    collect_sorted_tuples,
    write_tables,
)


def make_membership_order(order_number: str, year: int, **fields):
    return order(
        order_number, line("Family Membership"), at=datetime(year, 5, 1), **fields
    )


def read_exported_column(folder: Path, column: str) -> list[str]:
    readers = [
        csv.DictReader(file.read_text().splitlines()) for file in folder.glob("*.csv")
    ]
    assert readers and all(column in reader.fieldnames for reader in readers)
    return sorted(row[column] for reader in readers for row in reader)


def test_refresh_overwrites_target_year_and_skips_empty_reports(spark, tmp_path):
    store = ReportStore(spark, str(tmp_path / "store"))
    initial_orders = [
        make_membership_order("old", 2022),
        make_membership_order("gone", 2023),
        order("boat", line("Shoreline")),
    ]
    yearly_reports.backfill_reports(
        spark, write_tables(tmp_path / "a", order_docs=initial_orders), store.folder
    )
    updated_dir = write_tables(
        tmp_path / "b",
        order_docs=[
            make_membership_order("other", 2022),
            make_membership_order("new", 2023),
        ],
    )
    for _ in range(2):
        assert (
            yearly_reports.refresh_reports(spark, 2023, updated_dir, store.folder) == []
        )

    assert collect_sorted_tuples(
        store.read("memberships"), "report_year", "order_number"
    ) == [(2022, "old"), (2023, "new")]
    assert collect_sorted_tuples(store.read("moorings"), "order_number") == [("boat",)]


def test_failed_report_is_logged_and_keeps_existing_rows_without_blocking_others(
    spark, tmp_path, caplog
):
    store = ReportStore(spark, str(tmp_path / "store"))
    payment_doc = {"payment_id": "p", "created_on": NOON, "modified_on": NOON}
    valid_dir = write_tables(tmp_path / "a", payment_docs=[payment_doc])
    yearly_reports.refresh_reports(spark, 2023, valid_dir, store.folder)

    corrupt_dir = tmp_path / "b"
    table(spark, "order_docs", [make_membership_order("1", 2023)]).write.parquet(
        str(corrupt_dir / "order_docs.parquet")
    )
    # Simulate a corrupt Parquet file. The balance_txns table is missing entirely.
    (corrupt_dir / "payment_docs.parquet").write_text("this is no Parquet file")
    assert yearly_reports.refresh_reports(
        spark, 2023, str(corrupt_dir), store.folder
    ) == ["payments", "balance"]

    assert "payments report failed" in caplog.text and "balance_txns" in caplog.text
    counts = dict(
        collect_sorted_tuples(store.describe(year=2023), "report", "row_count")
    )
    assert counts == {
        "orders": 1,
        "memberships": 1,
        "moorings": 0,
        "payments": 1,
        "balance": 0,
    }


@pytest.mark.parametrize(
    "query",
    [
        shop.yearly_reports_refresh,
        shop.reports_backfill_years,
        ingest.pulls_merge_refresh,
    ],
)
def test_query_raises_on_failed_report_instead_of_returning_empty(
    spark, tmp_path, query
):
    folder = write_tables(tmp_path, order_docs=[make_membership_order("1", 2023)])
    # Simulate a corrupt Parquet file.
    (tmp_path / "payment_docs.parquet" / "1.parquet").write_text(
        "this is no Parquet file"
    )
    with pytest.raises(RuntimeError, match="why: payments$"):
        query(spark, folder)


def test_resumed_backfill_writes_only_incomplete_reports(spark, tmp_path, monkeypatch):
    source_dir = write_tables(
        tmp_path / "in",
        order_docs=[make_membership_order("1", 2021), make_membership_order("2", 2023)],
    )
    store = ReportStore(spark, str(tmp_path / "store"))
    original_replace = ReportStore.replace

    def fail_on_memberships(self, report, df):
        should_succeed = (col("report_year") == 2021) | lit(report != "memberships")
        original_replace(self, report, df.filter(assert_true(should_succeed).isNull()))

    with monkeypatch.context() as patch:
        patch.setattr(ReportStore, "replace", fail_on_memberships)
        assert yearly_reports.backfill_reports(spark, source_dir, store.folder) == [
            "memberships"
        ]
    assert store.years("memberships") == []
    committed_files = list_data_files(tmp_path / "store" / "orders")

    assert yearly_reports.backfill_reports(spark, source_dir, store.folder) == []
    assert list_data_files(tmp_path / "store" / "orders") == committed_files
    assert collect_sorted_tuples(store.read("memberships"), "report_year") == [
        (2021,),
        (2023,),
    ]

    yearly_reports.backfill_reports(spark, source_dir, store.folder, resume=False)
    assert list_data_files(tmp_path / "store" / "orders").isdisjoint(committed_files)
    assert store.read("orders").count() == 2


def test_incomplete_api_pull_is_logged_and_excluded(spark, tmp_path, caplog):
    page_links = [(1, None, "a"), (2, "a", None), (3, None, "lost")]
    responses = [
        page(n, make_membership_order(str(n), 2024), page_url=url, next_url=next_url)
        for n, url, next_url in page_links
    ]
    pages_df = table(spark, "api_pages", responses)
    yearly_reports.refresh_from_pages(pages_df, 2024, str(tmp_path))

    assert collect_sorted_tuples(
        ReportStore(spark, str(tmp_path)).read("memberships"), "order_number"
    ) == [("1",), ("2",)]
    broken_pulls_df = SnapshotTable(spark, str(tmp_path / "broken_pulls")).read(
        record(first_page_id=LONG)
    )
    assert collect_sorted_tuples(broken_pulls_df) == [(3,)]
    assert "broken pulls" in caplog.text


def test_member_lists_overwrite_only_their_own_worksheets(spark, tmp_path):
    def read_order_numbers(title: str) -> list[str]:
        df = SnapshotTable(spark, str(tmp_path / title)).read(record(order_number=TEXT))
        return [number for (number,) in collect_sorted_tuples(df)]

    orders = [
        make_membership_order("0", 2019),
        make_membership_order("1", 2020),
        make_membership_order("2", 2021, customer_email=None),
        make_membership_order("3", 2021, customer_email="Ada@example.org"),
        order("cap", line("Cap"), at=datetime(2022, 5, 1)),
    ]
    orders_df = table(spark, "order_docs", orders)
    member_lists.write_cohort_lists(orders_df, [2019], 2020, str(tmp_path))
    member_lists.write_lapsed_members(orders_df, [2021, 2020], 2022, str(tmp_path))
    assert read_order_numbers("Not Renewed") == ["2", "3"]

    renewal_orders = [
        make_membership_order("4", 2022, customer_email=None),
        make_membership_order("5", 2022, customer_email="Ada@example.org"),
    ]
    orders_df = table(spark, "order_docs", orders + renewal_orders)
    member_lists.write_lapsed_members(orders_df, [2021, 2020], 2022, str(tmp_path))
    assert read_order_numbers("Not Renewed") == []
    assert read_order_numbers("Prior 2022 All") == ["1", "2", "3"]
    assert read_order_numbers("2019") == ["0"]
    assert spark.read.parquet(str(tmp_path / "Prior 2022 All")).count() == 3


def test_workbook_reexport_drops_empty_worksheets_and_applies_custom_headings(
    spark, tmp_path
):
    versions = [
        appointment(name, type_name=name, forms=make_form(("Size", "M")))
        for name in ("Kids", "Racing")
    ]
    events = [("scheduled", "Kids"), ("scheduled", "Racing"), ("canceled", "Kids")]
    output_dir = str(tmp_path / "out")
    for count in (2, 3):
        folder = write_tables(
            tmp_path / str(count),
            appointments=versions,
            schedule_hooks=make_schedule_hooks(*events[:count]),
        )
        workbooks.export_workbooks(
            spark, ["lessons"], folder, output_dir, [], 2023, {"Order Id": "Booking"}
        )
    assert len(list(tmp_path.glob("out/**/part-*.txt"))) == 1
    assert collect_sorted_tuples(
        workbooks.read_workbooks(spark, ["lessons"], output_dir),
        "worksheet",
        "headings",
    ) == [("Racing", ["Booking", "Name", "Email", "Phone", "Date Requested", "Size"])]


def test_exported_workbooks_match_reports_exactly(spark, odd_dir, tmp_path):
    reports = [
        ("members", "cohort_reports", None),
        ("members", "lapsed_members_report", "Not Renewed"),
        ("waterfront", "reservations_report", "Reservations"),
        ("lessons", "lesson_sheets_wide", None),
        ("transactions", "lesson_transactions", None),
        ("transactions", "transactions_ledger", "All Transactions"),
    ]
    expected = []
    for workbook, query, title in reports:
        for row in run_duckdb_query(odd_dir, build_query_sql(query)):
            sheet_key = (
                workbook,
                row.pop("report_year", None),
                row.pop("worksheet", title),
            )
            answers = row.pop("answers", [])
            values = [
                value
                for name, value in row.items()
                if name not in ("delivery_id", "questions")
            ]
            expected.append((*sheet_key, [value or "" for value in values + answers]))

    workbooks.export_workbooks(
        spark, workbooks.WORKBOOKS, odd_dir, str(tmp_path), [2021, 2020], 2022
    )
    exported_df = workbooks.read_workbooks(spark, workbooks.WORKBOOKS, str(tmp_path))
    assert collect_sorted_tuples(exported_df.drop("headings")) == sort_rows(expected)


def test_yearly_export_contains_all_five_reports_with_expected_headings(spark, odd_dir):
    reports = [
        ("waterfront", "Memberships", "memberships_report"),
        ("waterfront", "Moorings", "moorings_report"),
        ("orders", "Year 2023", "orders_report"),
        ("shop_transactions", "Payments 2023", "payments_report"),
        ("shop_transactions", "Balance 2023", "balance_report"),
    ]
    exported_df = shop.yearly_workbooks_export(spark, odd_dir)
    assert collect_sorted_tuples(exported_df.drop("headings")) == sort_rows(
        (
            workbook,
            2023,
            title,
            ["" if value is None else str(value) for value in row.values()],
        )
        for workbook, title, query in reports
        for row in run_duckdb_query(odd_dir, build_query_sql(query))
    )

    headings = {
        title: ", ".join(names)
        for title, names in collect_sorted_tuples(
            exported_df.select("worksheet", "headings").distinct()
        )
    }
    assert headings["Moorings"] == (
        "Order No, Name, Email, Phone, Row, Color / Position, Boat Type, Boat Color, Town Permit No, Services"
    )
    assert headings["Payments 2023"] == (
        "Order Id, Customer Email, Paid On, Total, Tax, Processing Fees, Net Payment, Discounts, Credit Card Type, "
        "Provider, Charge Id, Voided, Payment Error"
    )
    assert headings["Balance 2023"] == (
        "Source Id, Customer Email, Description, Paid On, Total, Processing Fees, Net Payment, Category, Type, Txn Id"
    )
    assert headings["Memberships"].startswith(
        "Order No, Primary Name, Primary Email, Secondary Name, "
    )
    assert headings["Memberships"].endswith(
        ", Child #5 Name, Child #5 DOB, Child Photo Approved"
    )
    assert "Price, Discount, Home Address, Home Phone" in headings["Year 2023"]
    assert (
        "Child Photo Approved, Mooring Location, Mooring Color" in headings["Year 2023"]
    )


def test_yearly_export_overwrites_only_its_own_worksheets_and_isolates_failures(
    spark, tmp_path, caplog
):
    output_dir = tmp_path / "out"
    booking_tables = {
        "appointments": [appointment("1")],
        "schedule_hooks": make_schedule_hooks(("scheduled", "1")),
    }
    orders = [
        make_membership_order("old", 2022),
        make_membership_order("gone", 2023),
        order("boat", line("Shoreline")),
    ]
    initial_dir = write_tables(
        tmp_path / "a", order_docs=orders, payment_docs=[payment("1")], **booking_tables
    )
    for year in (2022, 2023):
        assert (
            yearly_workbooks.export_yearly_workbooks(
                spark, year, initial_dir, str(output_dir)
            )
            == []
        )
    workbooks.export_workbooks(
        spark, ["waterfront"], initial_dir, str(output_dir), [], 2023
    )

    updated_dir = write_tables(
        tmp_path / "b", order_docs=[make_membership_order("new", 2023)]
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "b" / "payment_docs.parquet" / "1.parquet").write_text(
        "this is no Parquet file"
    )
    failed_sheets = yearly_workbooks.export_yearly_workbooks(
        spark, 2023, updated_dir, str(output_dir), {"order_number": "No."}
    )
    assert failed_sheets == ["Payments 2023"] and "Payments 2023 failed" in caplog.text

    assert read_exported_column(
        output_dir / "waterfront/report_year=2022/worksheet=Memberships", "Order No"
    ) == ["old"]
    assert read_exported_column(
        output_dir / "waterfront/report_year=2023/worksheet=Memberships", "No."
    ) == ["new"]
    assert (
        read_exported_column(
            output_dir / "waterfront/report_year=2023/worksheet=Moorings", "No."
        )
        == []
    )
    assert read_exported_column(
        output_dir / "shop_transactions/report_year=2023/worksheet=Payments 2023",
        "Order Id",
    ) == ["id-1"]
    assert collect_sorted_tuples(
        workbooks.read_workbooks(spark, ["waterfront"], str(output_dir)), "worksheet"
    ) == [("Reservations",)]


def test_renewal_job_merges_api_pulls_with_hourly_orders_table(spark, tmp_path):
    def make_customer_order(order_number: str, year: int, name: str):
        return make_membership_order(
            order_number, year, customer_email=f"{name}@example.org"
        )

    def run_and_get_lapsed_orders() -> list[str]:
        stored_df = read_table(spark, str(tmp_path / "hourly"), "order_docs")
        lists_df = renewals.merge_and_write_campaign_lists(
            [2023, 2022], 2024, pages_df, stored_df, str(tmp_path / "out")
        )
        order_numbers = [
            number
            for (number,) in collect_sorted_tuples(
                lists_df.filter("worksheet = 'Not Renewed'"), "order_number"
            )
        ]
        assert (
            read_exported_column(
                tmp_path / "out/exports/members/worksheet=Not Renewed", "Order No"
            )
            == order_numbers
        )
        return order_numbers

    hourly_table = MergedDocuments(spark, str(tmp_path / "hourly"), ORDERS)
    seed_orders = [
        make_customer_order("1", 2022, "ada"),
        make_customer_order("2", 2023, "ben"),
        make_customer_order("3", 2023, "cai"),
        make_customer_order("4", 2023, "dee"),
    ]
    hourly_table.merge(
        table(spark, "api_pages", []), seed=table(spark, "order_docs", seed_orders)
    )
    pages_df = table(
        spark,
        "api_pages",
        [
            page(
                1,
                make_customer_order("5", 2024, "ada"),
                make_customer_order("2", 2024, "ben"),
            ),
            page(2, body="{"),
        ],
    )
    assert run_and_get_lapsed_orders() == ["3", "4"]

    hourly_table.merge(
        table(spark, "api_pages", [page(3, make_customer_order("6", 2024, "cai"))])
    )
    assert run_and_get_lapsed_orders() == ["4"]
    assert read_exported_column(
        tmp_path / "out/exports/members/worksheet=Prior 2024 All", "Order No"
    ) == ["1", "3", "4"]
    assert read_table(spark, str(tmp_path / "out"), "order_docs").count() == 6
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/quarantine/orders_pages")), "page_id"
    ) == [(2,)]
