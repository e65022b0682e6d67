"""Test state handling, lookups and output of booking feed micro-batches."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pytest

from slipway.jobs.report_store import ReportStore
from slipway.jobs.yearly_reports import refresh_reports
from slipway.sinks.bucketed import MIN_BUCKETS_SETTING
from slipway.sources.tables import stream_table
from slipway.streaming import booking_feed
from slipway.streaming.booking_feed import BookingFeed
from tests.support import (
    appointment,
    list_data_files,
    make_form,
    make_df,
    make_schedule_hooks,
    write_input_file,
    line,
    minutes_after_noon,
    order,
    plan_of,
    collect_sorted_tuples,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path) -> ReportStore:
    return ReportStore(spark, str(tmp_path / "reports"))


@pytest.fixture
def follow(spark, tmp_path, store):
    """Return a function that writes events and appointment versions, then processes them with a new feed."""

    def run_feed(events, versions=(), trigger_interval=None) -> BookingFeed:
        write_input_file(tmp_path, "appointments", versions)
        write_input_file(tmp_path, "schedule_hooks", events)
        feed = BookingFeed(spark, str(tmp_path / "out"), store.members)
        streams = (
            stream_table(spark, str(tmp_path), name)
            for name in ("schedule_hooks", "appointments")
        )
        feed.run(*streams, str(tmp_path / "progress"), trigger_interval)
        return feed

    return run_feed


def refresh(spark, tmp_path, store, year: int, email: str) -> None:
    member_order = order(
        "1", line("Family Membership"), at=datetime(year, 5, 1), customer_email=email
    )
    assert (
        refresh_reports(
            spark,
            year,
            write_tables(tmp_path / email, order_docs=[member_order]),
            store.folder,
        )
        == []
    )


def test_late_events_merge_into_state_store_after_restart(spark, tmp_path, follow):
    versions = [
        appointment("boat"),
        appointment(
            "class", type_name="Kids", forms=make_form(("Size", "M"), ("Age", "9"))
        ),
        appointment(
            "class",
            minutes_after_noon(4.5),
            type_name="Racing",
            forms=make_form(("Crew", "2")),
        ),
    ]
    booked, canceled, enrolled, changed, moved = make_schedule_hooks(
        ("scheduled", "boat"),
        ("canceled", "boat"),
        ("scheduled", "class"),
        ("changed", "class"),
        ("changed", "class"),
    )
    follow([canceled, enrolled], versions)
    follow([moved, booked])
    feed = follow([changed])

    assert spark.read.parquet(feed.reservations.path).count() == 0
    lessons = collect_sorted_tuples(
        spark.read.parquet(feed.lessons.path), "delivery_id", "worksheet", "question"
    )
    assert lessons == [(5, "Racing", "Crew")]
    assert len(list(Path(feed.lessons.path).rglob("sheet=*"))) == 1
    assert (tmp_path / "progress" / "bookings" / "state").is_dir() and not (
        tmp_path / "out" / "summaries"
    ).exists()


def test_batch_uses_member_status_from_latest_refresh(spark, tmp_path, store, follow):
    early, late = make_schedule_hooks(("scheduled", "early"), ("scheduled", "late"))
    refresh(spark, tmp_path, store, 2023, "ben@example.org")
    follow([early], [appointment("early"), appointment("late")])
    refresh(spark, tmp_path, store, 2023, "ada@example.org")
    statuses = collect_sorted_tuples(
        follow([late]).reservations.read(), "appointment_id", "member_status"
    )
    assert statuses == [("early", "Non-Member"), ("late", "Member")]


def test_member_lookup_reads_one_bucket_of_refreshed_index(
    spark, tmp_path, store, setting
):
    setting(MIN_BUCKETS_SETTING, 4)
    refresh(spark, tmp_path, store, 2022, "ada@example.org")
    prior_year_files = list_data_files(Path(store.members.table.path))
    refresh(spark, tmp_path, store, 2023, "ben@example.org")
    assert prior_year_files < list_data_files(Path(store.members.table.path))

    keys_df = make_df(
        spark,
        "email string, report_year int",
        [("ada@example.org", year) for year in (2022, 2023, None)],
    )
    status_df = store.members.with_status(keys_df)
    statuses = dict(collect_sorted_tuples(status_df, "report_year", "member_status"))
    assert statuses == {2022: "Member", 2023: "Non-Member", None: "Non-Member"}
    assert len({Path(file).parents[1] for file in status_df.inputFiles()}) == 1
    assert all(
        "/member_index/" in file for file in status_df.inputFiles()
    ) and "Generate" not in plan_of(status_df)


def test_batch_with_sparse_ids_reads_only_matching_buckets(
    follow, setting, monkeypatch
):
    setting(MIN_BUCKETS_SETTING, 16)
    follow([], [appointment(str(booking_id)) for booking_id in range(100, 1_000)])
    scanned_files = []
    route_events = booking_feed.route_events

    def route_events_spy(events, versions):
        scanned_files.extend(
            file for file in versions.inputFiles() if "/appointments" in file
        )
        return route_events(events, versions)

    monkeypatch.setattr(booking_feed, "route_events", route_events_spy)
    feed = follow(make_schedule_hooks(("scheduled", "100"), ("scheduled", "999")))
    assert collect_sorted_tuples(feed.reservations.read(), "appointment_id") == [
        ("100",),
        ("999",),
    ]
    assert (
        len(scanned_files) == 2
        and len(list_data_files(Path(feed.appointments.path))) == 16
    )


def test_running_feed_ingests_new_files_and_stops_all_streams_on_failure(
    spark, tmp_path, follow, monkeypatch
):
    def wait_for(pattern: str) -> None:
        deadline = time.monotonic() + 120
        while not list(tmp_path.glob(pattern)):
            assert time.monotonic() < deadline and not feed_future.done()
            time.sleep(0.2)

    def fail(_envelopes):
        raise InterruptedError

    first, second, third = make_schedule_hooks(
        ("scheduled", "1"), ("scheduled", "2"), ("canceled", "2")
    )
    versions = [appointment("1"), appointment("2", datetime="2024-07-01T09:00:00-0400")]
    with ThreadPoolExecutor() as pool:
        feed_future = pool.submit(follow, [first], versions, "200 milliseconds")
        try:
            wait_for("out/reservations/buckets=*/*/report_year=2023")
            write_input_file(tmp_path, "schedule_hooks", [second])
            wait_for("out/reservations/buckets=*/*/report_year=2024")
        finally:
            monkeypatch.setattr(booking_feed, "parse_envelopes", fail)
            write_input_file(tmp_path, "schedule_hooks", [third])
    assert (
        "InterruptedError" in str(feed_future.exception()) and not spark.streams.active
    )
