"""End-to-end tests for every CLI command, from arguments to output tables."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from slipway.cli import main
from tests.support import (
    assert_matches_sql,
    line,
    order,
    page,
    payment,
    collect_sorted_tuples,
    write_tables,
)

# Maps each command to an output directory it is expected to write.
COMMANDS = {
    "refresh-reports {io} --year 2022": "balance/report_year=2022",
    "reports-from-pages {io} --year 2024": "payments/report_year=2024",
    "export-report --reports {reports} --output {out} --year 2023 --report orders": "orders",
    "lapsed-members {io} --year 2023": "Prior 2023 All",
    "load-orders {io}": "order_lines.parquet/commit=1",
    "backfill-lines {io}": "order_lines.parquet/commit=1",
    "load-pages {io} --feed payments": "payments/documents",
    "merge-payments {io}": "payment_docs.parquet",
    "merge-and-list {io} --year 2024": "exports/members/worksheet=Not Renewed",
    "export-year {io} --year 2023": "waterfront/report_year=2023/worksheet=Moorings",
    "export-workbooks {io} --workbooks members --year 2022 --heading Name Who": "members",
    "booking-reports {io} --reports {reports}": "ledger",
    "booking-sheets {io} --reports {reports}": "workbooks",
    "follow-orders {stream}": "refused_deliveries",
    "follow-bookings {stream} --reports {reports}": "reservations",
    "follow-redeliveries {stream} --files-per-batch 1": "buckets=1",
    "follow-sessions {stream}": "buckets=1",
    "follow-activity {stream}": "buckets=1",
    "follow-unpaid {stream}": "unpaid",
    "follow-memberships {stream}": "buckets=1/bucket=0/report_year=2023",
}


@pytest.fixture(scope="module")
def reports(spark, small_dir, tmp_path_factory) -> str:
    reports_dir = str(tmp_path_factory.mktemp("reports"))
    assert (
        main(["backfill-reports", "--input", small_dir, "--output", reports_dir], spark)
        == 0
    )
    return reports_dir


@pytest.fixture(scope="module")
def outputs(
    request, spark, small_dir, reports, tmp_path_factory
) -> Iterator[dict[str, Future]]:
    """Run the selected commands concurrently and yield futures for their output directories, keyed by command."""

    def run_command(command: str, run_dir: Path) -> Path:
        io_args = f"--input {small_dir} --output {run_dir}/out"
        args = command.format(
            io=io_args,
            out=run_dir / "out",
            reports=reports,
            stream=f"{io_args} --progress {run_dir}/progress",
        )
        assert main(args.split(), spark) == 0
        return run_dir / "out"

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outputs" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            case["command"]: pool.submit(
                run_command, case["command"], tmp_path_factory.mktemp("run")
            )
            for case in cases
        }


@pytest.mark.parametrize("command", COMMANDS)
def test_command_writes_output_tables(outputs, command):
    assert list((outputs[command].result() / COMMANDS[command]).rglob("part-*"))


def test_merge_and_refresh_exports_reports_from_order_and_payment_pages(
    spark, tmp_path
):
    def write_feed_response(path: str, *documents, next_url: str | None = None) -> None:
        file = tmp_path / "landed" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(
            page(0, *documents, feed=path.split("/")[0], next_url=next_url)["body"]
        )

    def read_exported_column(report: str, column: str) -> list[str]:
        files = list(tmp_path.glob(f"out/exports/{report}/report_year=2023/*.csv"))
        assert all(column in file.read_text() for file in files) and files
        return sorted(
            row[column]
            for file in files
            for row in csv.DictReader(file.read_text().splitlines())
        )

    membership = line("Family Membership")
    input_dir = write_tables(
        tmp_path / "in",
        order_docs=[order("boat", line("Shoreline")), order("old", membership)],
    )
    options = f"--input {input_dir} --page-files {tmp_path}/landed --year 2023 --output {tmp_path}"
    refresh_args = f"merge-and-refresh {options}/out --staff-headings --heading order_id Paid".split()
    write_feed_response(
        "orders/monday 1+1/1.json", order("first", membership), next_url="same"
    )
    write_feed_response("orders/monday 1+1/2.json", order("second", membership))
    write_feed_response("payments/monday/1.json", payment("first"))
    assert main(refresh_args, spark) == 0
    assert read_exported_column("moorings", "Order No") == [
        "boat"
    ] and read_exported_column("moorings", "Row") == ["Shoreline"]

    write_feed_response(
        "orders/tuesday/1.json", order("boat", at=datetime(2023, 7, 1)), next_url="same"
    )
    write_feed_response("orders/tuesday/3.json", order("third", membership))
    write_feed_response("payments/tuesday/1.json", payment("second"))
    assert main(refresh_args, spark) == 0
    assert read_exported_column("memberships", "Order No") == [
        "first",
        "old",
        "second",
        "third",
    ]
    assert read_exported_column("payments", "Paid") == ["id-first", "id-second"]
    assert read_exported_column("moorings", "Order No") == []

    assert main(f"compact-tables --output {tmp_path}/out".split(), spark) == 0

    # Tuesday's orders pull is missing page 2, so reports built directly from pulls exclude it.
    assert main(f"reports-from-pages {options}/direct".split(), spark) == 0
    memberships_df = spark.read.parquet(f"{tmp_path}/direct/memberships")
    assert collect_sorted_tuples(memberships_df, "order_number") == [
        ("first",),
        ("second",),
    ]


def test_merged_orders_are_valid_input_for_downstream_commands(spark, tmp_path):
    membership = line("Family Membership")
    last_year = datetime(2022, 5, 1)
    orders = [
        order(name, membership, at=last_year, customer_email=f"{name}@example.org")
        for name in ("ada", "ben")
    ]
    input_dir = write_tables(
        tmp_path / "in",
        order_docs=orders,
        api_pages=[page(1, order("renewal", membership))],
    )
    assert (
        main(
            f"merge-orders --input {input_dir} --output {tmp_path}/merged".split(),
            spark,
        )
        == 0
    )
    assert (
        main(
            f"lapsed-members --input {tmp_path}/merged --output {tmp_path}/lists --year 2023".split(),
            spark,
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lists/Not Renewed"), "order_number"
    ) == [("ben",)]


def test_query_accepts_query_specific_parameters(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "saved")
    main(
        [
            "query",
            "member_roster_search",
            "--input",
            small_dir,
            "--search",
            "",
            "--save-to",
            output_dir,
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(output_dir), small_dir, "member_roster")


def test_load_statement_deduplicates_and_is_idempotent(spark, tmp_path):
    (tmp_path / "export.json").write_text('{"id": "a"}\n{"id": "a"}\n{"id": "b"}\n')
    for _ in range(2):
        main(
            [
                "load-statement",
                "--input",
                str(tmp_path / "export.json"),
                "--output",
                str(tmp_path),
            ],
            spark,
        )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "balance_txns.parquet")), "id"
    ) == [("a",), ("b",)]


def test_failed_reports_return_nonzero_exit_code(spark, tmp_path):
    assert (
        main(
            ["refresh-reports", "--input", str(tmp_path), "--output", str(tmp_path)],
            spark,
        )
        == 1
    )


def test_booking_reports_raises_when_memberships_report_is_missing(
    spark, small_dir, tmp_path
):
    empty_dir = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        main(
            [
                "booking-reports",
                "--input",
                small_dir,
                "--output",
                empty_dir,
                "--reports",
                empty_dir,
            ],
            spark,
        )
