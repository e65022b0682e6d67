"""Tests for booking feed business rules, using hand-written events."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import pytest

from slipway.jobs.booking_reports import BookingReports
from slipway.plans.bookings import state, usage
from slipway.plans.bookings.member_status import with_member_status
from slipway.plans.bookings.routing import route_events
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import memberships_report
from slipway.sources.schedule_hooks import parse_booking_events, parse_envelopes
from tests.support import (
    appointment,
    make_form,
    make_df,
    make_schedule_hooks,
    sort_rows,
    line,
    minutes_after_noon,
    order,
    table,
    collect_sorted_tuples,
)


def route_test_events(spark, events, appointments):
    envelopes = table(spark, "schedule_hooks", make_schedule_hooks(*events))
    return route_events(
        parse_booking_events(envelopes), table(spark, "appointments", appointments)
    )


def memberships(spark):
    membership_line = line(
        "Family Membership",
        ("Secondary Member Email", "bo@example.org"),
        ("Cell Phone", ""),
    )
    return memberships_report(
        enrich_orders(table(spark, "order_docs", 2 * [order("1", membership_line)]))
    )


def test_parse_envelopes_extracts_fields_and_flags_malformed_bodies(spark):
    def encode_base64(text: str) -> str:
        return base64.b64encode(text.encode()).decode()

    # The malformed bodies are synthetic.
    cases = [
        (True, encode_base64("id=1&action=a&id=2=3"), ("ok", "a", "2", None)),
        (None, "action=a%2Eb&id=&calendarID=é", ("ok", "a%2Eb", "", "é")),
        (True, None, ("no_body", None, None, None)),
        (True, encode_base64("action=é&id=1"), ("bad_encoding", None, None, None)),
        (
            True,
            encode_base64("action=a&id=1").rstrip("="),
            ("bad_encoding", None, None, None),
        ),
        (False, "action=a&id=1&", ("bad_piece", None, None, None)),
        (False, "action=a&ID=1&xid=1&x=id=1", ("missing_key", None, None, None)),
    ]
    envelopes = make_df(
        spark, "is_base64_encoded boolean, body string", [case[:2] for case in cases]
    )
    parsed_df = parse_envelopes(envelopes).drop("type_id")
    assert collect_sorted_tuples(parsed_df) == sort_rows(
        (is_base64, body, *expected) for is_base64, body, expected in cases
    )


def test_only_add_activates_booking_and_update_can_change_kind(spark):
    actions = [
        "changed",
        "scheduled",
        "canceled",
        "changed",
        "scheduled",
        "scheduled",
        "changed",
        "other",
    ]
    events = [(action, "1") for action in actions]
    events += [
        ("changed", "2"),
        ("scheduled", "3"),
        ("canceled", "3"),
        ("changed", "3"),
    ]
    rescheduled = appointment(
        "1",
        minutes_after_noon(7),
        forms=make_form(),
        datetime="2024-01-01T00:30:00+0200",
    )
    active_df = state.booking_state(
        route_test_events(spark, events, [*map(appointment, "123"), rescheduled])
    )
    assert collect_sorted_tuples(
        active_df, "appointment_id", "delivery_id", "live_since", "kind", "report_year"
    ) == [("1", 7, minutes_after_noon(5), "lesson", 2024)]


def test_unmatched_removal_does_not_offset_later_add(spark):
    actions = [
        "canceled",
        "scheduled",
        "scheduled",
        "canceled",
        "canceled",
        "canceled",
        "scheduled",
    ]
    counts_df = state.count_booking_rows(
        route_test_events(spark, [(a, "1") for a in actions], [appointment("1")])
    )
    assert collect_sorted_tuples(counts_df) == [("1", 3, 4, 2, 1, 2)]


@pytest.mark.parametrize("few_addresses", [1, 100])
def test_member_status_matches_any_column_of_same_year_report(
    spark, monkeypatch, few_addresses
):
    monkeypatch.setattr(
        "slipway.plans.bookings.member_status.MOST_BROADCAST_ROWS", few_addresses
    )
    expected_statuses = {
        (2023, "ada@example.org"): "Member",
        (2023, "bo@example.org"): "Member",
        (2023, "Ada Marsh"): "Member",
        (2023, "Bo@example.org"): "Non-Member",
        (2022, "ada@example.org"): "Non-Member",
        (2023, ""): "Non-Member",
        (2023, None): "Non-Member",
    }
    bookers_df = make_df(spark, "report_year int, email string", expected_statuses)
    result_df = with_member_status(bookers_df, memberships(spark))
    assert collect_sorted_tuples(result_df) == sort_rows(
        (*booker, status) for booker, status in expected_statuses.items()
    )
    buyers_only_df = with_member_status(
        bookers_df, memberships(spark), columns=["email"]
    )
    assert collect_sorted_tuples(
        buyers_only_df.filter("member_status = 'Member'"), "email"
    ) == [("ada@example.org",)]


def test_overlapping_bookings_match_brute_force_comparison(spark, either_way):
    rng = random.Random(4)
    intervals = {"alone": ("z@example.org", 0, 5), "touching": ("z@example.org", 5, 9)}
    for i in range(150):
        start = rng.randint(0, 50)
        intervals[str(i)] = (
            f"{rng.choice('xy')}@example.org",
            start,
            start + rng.choice([1, 1, 2, 9]),
        )
    expected = []
    for booking_id, (email, start, end) in intervals.items():
        overlapping_ids = {
            b
            for b, (m, s, e) in intervals.items()
            if m == email and s < end and start < e
        } - {booking_id}
        expected += (
            [(booking_id, len(overlapping_ids), min(overlapping_ids))]
            if overlapping_ids
            else []
        )
    active_df = make_df(
        spark,
        "appointment_id string, email string, datetime string, start_time string, end_time string",
        [
            (b, m, "2023-07-01", f"9:{s:02}am", f"9:{e:02}am")
            for b, (m, s, e) in intervals.items()
        ],
    )
    overlaps_df = usage.find_overlapping_bookings(active_df)
    assert collect_sorted_tuples(
        overlaps_df, "appointment_id", "clashes", "first_clash_id"
    ) == sort_rows(expected)


def test_rebuild_drops_empty_worksheets_and_appends_no_duplicates(spark, tmp_path):
    lesson_types = {"1": "Sail", "2": "Race"}
    lessons = [
        appointment(b, type_name=name, forms=make_form((f"{name}?", "yes")))
        for b, name in lesson_types.items()
    ]
    events = [
        ("scheduled", "1"),
        ("scheduled", "2"),
        ("order.completed", "1"),
        ("a&b", "1"),
    ]
    writer = BookingReports(spark, str(tmp_path))
    for event_history in (events, [*events, ("canceled", "2")]):
        envelopes = table(spark, "schedule_hooks", make_schedule_hooks(*event_history))
        writer.rebuild(
            envelopes, table(spark, "appointments", lessons), memberships(spark)
        )

    for snapshot_table in (writer.lessons, writer.lesson_sheets):
        sheet_counts = [
            len(list(Path(snapshot_table.commit_path(n)).glob("*/sheet=*")))
            for n in snapshot_table.commits()
        ]
        assert sheet_counts == [1]
    (sheet_file,) = Path(writer.lesson_sheets.commit_path(1)).rglob("part-*.txt")
    assert sheet_file.read_text().splitlines() == [
        '"Order Id","Name","Email","Phone","Date Requested","Sail?"',
        '"1","Ada Marsh","ada@example.org","","","yes"',
    ]
    for append_table in (writer.ledger, writer.lesson_transactions):
        assert collect_sorted_tuples(
            spark.read.parquet(append_table.path), "delivery_id"
        ) == [(3,), (5,)]
    quarantined_df = spark.read.parquet(writer.quarantine.path)
    assert collect_sorted_tuples(quarantined_df, "body", "status") == [
        ("action=a&b&id=1", "bad_piece")
    ]
