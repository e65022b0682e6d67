"""Tests for streaming jobs across micro-batch boundaries, late data and restarts."""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from slipway.jobs.member_index import MemberIndex
from slipway.jobs.order_load import REJECTED_DELIVERIES_SCHEMA, open_line_table
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import memberships_report
from slipway.queries import bookings
from slipway.queries.definitions import build_query_sql
from slipway.sinks.bucketed import MIN_BUCKETS_SETTING
from slipway.sinks.tables import AppendTable
from slipway.sources.schemas import ORDER_LINES
from slipway.sources.tables import read_table, stream_table
from slipway.streaming.base import repeat
from slipway.streaming.booking_activity import HourlyActivity
from slipway.streaming.booking_feed import BookingFeed
from slipway.streaming.booking_sessions import CleanedEvents, EditSessions
from slipway.streaming.memberships import CurrentMemberships
from slipway.streaming.order_load import OrderLoader
from slipway.streaming.unpaid_orders import UnpaidOrders
from tests.support import (
    assert_matches_sql,
    make_order_deliveries,
    run_duckdb_query,
    make_schedule_hooks,
    sort_rows,
    write_input_file,
    table,
    collect_sorted_tuples,
)
from tests.test_ingest import make_order_payload

NUM_BATCHES = 3


def die_after(apply_batch, batch, batch_id):
    apply_batch(batch, batch_id)
    raise InterruptedError


@pytest.fixture
def run_in_batches(spark, odd_dir, tmp_path, setting) -> Callable:
    """Return a runner that writes the edge-case tables in three batches and starts a new job for each.

    The second job fails after writing its batch but before Spark commits it to the checkpoint,
    so the third job replays that batch.
    """
    setting(MIN_BUCKETS_SETTING, 3)

    def run_to_completion(job, streams) -> None:
        if isinstance(job, BookingFeed):
            job.run(*streams, str(tmp_path / "progress"))
        else:
            job.start(*streams, str(tmp_path / "progress")).awaitTermination()

    def run(make_job: Callable, *tables: str, dying_step: str = "apply_batch"):
        landing_dir = tmp_path / "landing [1]"
        for batch_index in range(NUM_BATCHES):
            for table_name in tables:
                rows = run_duckdb_query(odd_dir, f"SELECT * FROM {table_name}")
                num_splits = 1 if table_name == "appointments" else NUM_BATCHES
                write_input_file(
                    landing_dir,
                    table_name,
                    rows[
                        len(rows)
                        * batch_index
                        // num_splits : len(rows)
                        * (batch_index + 1)
                        // num_splits
                    ],
                )
            job = make_job(spark, str(tmp_path / "output"))
            streams = [
                stream_table(spark, str(landing_dir), table_name)
                for table_name in tables
            ]
            if batch_index == 1:
                setattr(job, dying_step, partial(die_after, getattr(job, dying_step)))
                with pytest.raises(StreamingQueryException, match="InterruptedError"):
                    run_to_completion(job, streams)
            else:
                run_to_completion(job, streams)
        return job

    return run


def query_id_value_pairs(
    data_dir: str, query: str, column: str, condition: str
) -> list[tuple]:
    rows = run_duckdb_query(
        data_dir,
        f"SELECT delivery_id, {column} FROM ({build_query_sql(query)}) WHERE {condition}",
    )
    return [tuple(row.values()) for row in rows]


@pytest.mark.parametrize(
    ("make_job", "tables", "query"),
    [
        (CleanedEvents, ["schedule_hooks"], "schedule_redelivery_stream"),
        (EditSessions, ["schedule_hooks"], "booking_edit_sessions_stream"),
        (HourlyActivity, ["schedule_hooks"], "schedule_activity_stream"),
        (UnpaidOrders, ["order_docs", "payment_docs"], "unpaid_orders_stream"),
        (CurrentMemberships, ["order_docs"], "current_memberships_stream"),
    ],
)
def test_output_is_unaffected_by_batching_late_data_and_restarts(
    spark, run_in_batches, odd_dir, make_job, tables, query
):
    job = run_in_batches(make_job, *tables)
    assert_matches_sql(job.read(), odd_dir, query)
    output_table = job.unpaid if isinstance(job, UnpaidOrders) else job.table
    assert collect_sorted_tuples(
        spark.read.parquet(output_table.path), *output_table.read().columns
    ) == collect_sorted_tuples(output_table.read())


@pytest.mark.parametrize("dying_step", ["route_batch", "report_batch"])
def test_booking_feed_produces_all_four_reports(
    spark, run_in_batches, odd_dir, tmp_path, dying_step
):
    member_index = MemberIndex(spark, str(tmp_path / "members"))
    member_index.refresh(
        memberships_report(enrich_orders(read_table(spark, odd_dir, "order_docs")))
    )
    make_feed = partial(BookingFeed, members=member_index)
    feed = run_in_batches(
        make_feed, "schedule_hooks", "appointments", dying_step=dying_step
    )

    assert_matches_sql(feed.read(), odd_dir, "schedule_feed_stream")
    for output_table, report_fn in [
        (feed.reservations, bookings.reservations_report),
        (feed.lessons, bookings.lessons_report),
        (feed.lesson_transactions, bookings.lesson_transactions),
        (feed.ledger, bookings.transactions_ledger),
    ]:
        parquet_df = spark.read.parquet(output_table.path).select(
            report_fn(spark, odd_dir).columns
        )
        assert_matches_sql(parquet_df, odd_dir, report_fn.__name__)
    unparseable_rows = query_id_value_pairs(
        odd_dir, "schedule_hooks_parse", "status", "status <> 'ok'"
    )
    unmatched_rows = query_id_value_pairs(
        odd_dir, "routed_events", "route", "route = 'no_appointment'"
    )
    quarantined_rows = collect_sorted_tuples(
        feed.quarantine.read(), "delivery_id", "reason"
    )
    assert quarantined_rows == sort_rows(unparseable_rows + unmatched_rows)
    ignored_rows = collect_sorted_tuples(feed.ignored.read(), "delivery_id", "action")
    assert ignored_rows == sort_rows(
        query_id_value_pairs(odd_dir, "routed_events", "action", "route = 'ignored'")
    )


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_out_of_order_deliveries_load_identically_across_batch_sizes(
    spark, odd_dir, tmp_path, files_per_batch
):
    rows = run_duckdb_query(
        odd_dir, "SELECT * FROM order_hooks ORDER BY received_at DESC, delivery_id DESC"
    )
    for file_index in range(NUM_BATCHES):
        write_input_file(
            tmp_path,
            "order_hooks",
            rows[
                len(rows)
                * file_index
                // NUM_BATCHES : len(rows)
                * (file_index + 1)
                // NUM_BATCHES
            ],
        )
    line_table = open_line_table(
        spark, f"{tmp_path}/lines", read_table(spark, odd_dir, "order_lines")
    )
    failing_job, restarted_job = (
        OrderLoader(line_table, AppendTable(spark, f"{tmp_path}/quarantine"))
        for _ in range(2)
    )
    stream_df = stream_table(spark, str(tmp_path), "order_hooks", files_per_batch)

    failing_job.apply_batch = partial(die_after, failing_job.apply_batch)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        failing_job.catch_up(stream_df, f"{tmp_path}/progress")
    restarted_job.run(stream_df, f"{tmp_path}/progress")

    assert_matches_sql(
        restarted_job.read().select(*ORDER_LINES.names), odd_dir, "order_lines_load"
    )
    expected_rejections = query_id_value_pairs(
        odd_dir, "order_hooks_outcomes", "outcome", "status_code <> 200"
    )
    assert collect_sorted_tuples(
        restarted_job.quarantine.read(REJECTED_DELIVERIES_SCHEMA),
        "delivery_id",
        "reason",
    ) == sort_rows(expected_rejections)


def test_late_delivery_conflicting_with_loaded_delivery_is_rejected_as_late(
    spark, tmp_path
):
    job = OrderLoader(
        open_line_table(spark, f"{tmp_path}/lines"),
        AppendTable(spark, f"{tmp_path}/quarantine"),
    )
    late_conflicting, late_valid, loaded_first, duplicate = make_order_deliveries(
        make_order_payload("a", "b"),
        make_order_payload("x"),
        make_order_payload("b", "c"),
        make_order_payload("c"),
    )
    for deliveries in ([loaded_first], [duplicate, late_conflicting, late_valid], []):
        write_input_file(tmp_path, "order_hooks", deliveries)
        job.catch_up(
            stream_table(spark, str(tmp_path), "order_hooks"), f"{tmp_path}/progress"
        )
    assert collect_sorted_tuples(job.read(), "id", "delivery_id") == [
        ("b", 3),
        ("c", 3),
        ("x", 2),
    ]
    rejected_rows = collect_sorted_tuples(
        job.quarantine.read(REJECTED_DELIVERIES_SCHEMA), "delivery_id", "reason"
    )
    assert rejected_rows == [(1, "landed_late"), (4, "duplicate")]


def test_edit_sessions_rejects_checkpoint_from_another_table(spark, tmp_path: Path):
    hooks_df = table(spark, "schedule_hooks", make_schedule_hooks(("scheduled", "1")))
    with pytest.raises(RuntimeError, match="doesn't belong"):
        EditSessions(spark, str(tmp_path)).apply_batch(hooks_df, 5)


def test_repeat_runs_task_at_interval_until_failure(spark):
    start_times = []

    def fail_on_third_call() -> None:
        start_times.append(time.monotonic())
        if len(start_times) == 3:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        repeat(spark, fail_on_third_call, "150 milliseconds")
    assert start_times[2] - start_times[0] >= 0.29 and not spark.streams.active
