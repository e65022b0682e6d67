"""Tests for ingesting order webhooks, API pages and statements. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import re
from datetime import datetime
from decimal import Decimal

import pytest

from slipway.jobs import order_load, page_load
from slipway.plans.ingest.line_load import classify_deliveries
from slipway.sinks.bucketed import MIN_BUCKETS_SETTING
from slipway.sinks.tables import AppendTable
from slipway.sources.order_hooks import check_deliveries, extract_valid_lines
from slipway.sources.pages import ORDERS, PAYMENTS, read_page_files
from slipway.sources.schemas import ORDER_DOCS, ORDER_LINES
from slipway.sources.tables import read_statement, read_table
from tests.support import (
    list_data_files,
    make_order_deliveries,
    line,
    minutes_after_noon,
    money,
    to_wire,
    order,
    page,
    payment,
    plan_of,
    collect_records,
    table,
    collect_sorted_tuples,
)


def make_order_payload(*line_ids: str | None, **fields):
    return to_wire(
        order("1", *(line("Cap", id=line_id) for line_id in line_ids), **fields)
    )


@pytest.fixture
def targets(spark, tmp_path) -> tuple[AppendTable, AppendTable]:
    seed = table(spark, "order_lines", [{"id": "stored"}])
    lines = order_load.open_line_table(spark, str(tmp_path / "lines"), seed)
    return lines, AppendTable(spark, str(tmp_path / "quarantine"))


def test_check_deliveries_assigns_expected_verdicts(spark):
    without_channel = {
        key: value for key, value in make_order_payload("a").items() if key != "channel"
    }
    duplicate_key_json = '[{"label": "a", "label": "b"}]'
    cases = [
        ("valid", make_order_payload("a", "A", channel="é" * 20) | {"unknown": [1]}),
        (
            "valid",
            '{"channel": "'
            + "x" * 21
            + '", '
            + json.dumps(make_order_payload("a"))[1:],
        ),
        (
            "valid",
            json.dumps(make_order_payload("a")).replace(
                '"customizations": []', f'"customizations": {duplicate_key_json}'
            ),
        ),
        (
            "valid",
            make_order_payload("a")
            | {"createdOn": "20240401T101500Z", "modifiedOn": "2024-04-01T10:15:00,5Z"},
        ),
        ("valid", make_order_payload("a", testmode=True)),
        ("invalid_json", None),
        ("invalid_json", json.dumps(make_order_payload("a")) + "}"),
        ("empty", {"lineItems": []}),
        ("missing_field", [make_order_payload("a")]),
        ("missing_field", without_channel | {"testmode": "no"}),
        ("missing_field", make_order_payload("a", subtotal=None)),
        ("missing_field", make_order_payload("a") | {"lineItems": [None]}),
        ("bad_value", make_order_payload(None)),
        ("bad_value", make_order_payload("a", "a", channel="x" * 21)),
        ("bad_value", make_order_payload("a", subtotal=money("99999999.995"))),
        (
            "bad_value",
            make_order_payload("a") | {"fulfilledOn": "2024-02-30T00:00:00Z"},
        ),
        ("bad_value", to_wire(order("1", line("Cap", quantity=1.5)))),
        ("bad_value", to_wire(order("1", line("Cap", quantity="2")))),
        ("bad_value", to_wire(order("1", line("Cap", quantity=2**31)))),
        ("bad_value", make_order_payload("a", testmode="true")),
        ("bad_value", make_order_payload("a", testmode=1)),
        ("repeated_line", make_order_payload("a", "a")),
    ]
    webhooks_df = table(
        spark, "order_hooks", make_order_deliveries(*(body for _, body in cases))
    )
    checked_df = check_deliveries(webhooks_df).orderBy("delivery_id").select("verdict")
    assert [row["verdict"] for row in collect_records(checked_df)] == [
        verdict for verdict, _ in cases
    ]


def test_extracted_lines_preserve_local_time_and_distinguish_missing_from_null(spark):
    body = make_order_payload("a", "b", grand_total=money("1.005")) | {
        "createdOn": "2024-03-10T02:30:00-05:00"
    }
    del body["lineItems"][0]["variantOptions"]
    lines_df = extract_valid_lines(
        check_deliveries(table(spark, "order_hooks", make_order_deliveries(body)))
    )
    assert collect_sorted_tuples(
        lines_df, "id", "variant_options", "created_on", "grand_total"
    ) == [
        ("a", None, datetime(2024, 3, 10, 2, 30), Decimal("1.01")),
        ("b", "null", datetime(2024, 3, 10, 2, 30), Decimal("1.01")),
    ]


def test_rejected_delivery_does_not_reserve_line_ids(spark):
    bodies = [
        make_order_payload("stored", "a", "x"),
        make_order_payload("a", "b"),
        make_order_payload("b", "c", "y"),
        make_order_payload("c"),
        make_order_payload("c", "a"),
    ]
    checked_df = check_deliveries(
        table(spark, "order_hooks", make_order_deliveries(*bodies))
    )
    assert collect_sorted_tuples(
        classify_deliveries(checked_df, table(spark, "order_lines", [{"id": "stored"}]))
    ) == [
        (1, "already_loaded", 500, 0, None, 1),
        (2, "inserted", 200, 2, None, None),
        (3, "duplicate", 500, 0, 2, 1),
        (4, "inserted", 200, 1, None, None),
        (5, "duplicate", 500, 0, 2, 0),
    ]


def test_load_interrupted_between_commits_recovers_without_duplicates(
    spark, targets, monkeypatch
):
    lines, quarantine = targets
    webhooks_df = table(
        spark,
        "order_hooks",
        make_order_deliveries(
            make_order_payload("a", "b"),
            make_order_payload("b", "c"),
            "{",
            make_order_payload("c"),
            make_order_payload(),
        ),
    )

    def raise_interrupted(_df):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(lines, "append", raise_interrupted)
        order_load.load_deliveries(webhooks_df, lines, quarantine)
    assert collect_sorted_tuples(lines.read(ORDER_LINES), "id") == [("stored",)]

    inserted_df = order_load.load_deliveries(webhooks_df, lines, quarantine)
    assert collect_sorted_tuples(inserted_df, "id", "delivery_id") == [
        ("a", 1),
        ("b", 1),
        ("c", 4),
    ]
    assert order_load.load_deliveries(webhooks_df, lines, quarantine).isEmpty()
    assert lines.read(ORDER_LINES).count() == 4
    rejected_df = quarantine.read(order_load.REJECTED_DELIVERIES_SCHEMA)
    assert collect_sorted_tuples(rejected_df, "delivery_id", "reason", "body") == [
        (2, "duplicate", json.dumps(make_order_payload("b", "c"))),
        (3, "invalid_json", "{"),
    ]


def test_validation_quarantines_each_invalid_delivery_once(spark, targets):
    _, quarantine = targets
    webhooks_df = table(
        spark,
        "order_hooks",
        make_order_deliveries(make_order_payload("a"), "[]", make_order_payload()),
    )
    for _ in range(2):
        order_load.validate_deliveries(webhooks_df, quarantine)
    rejected_df = quarantine.read(order_load.REJECTED_DELIVERIES_SCHEMA)
    assert collect_sorted_tuples(rejected_df, "body", "reason") == [
        ("[]", "missing_field")
    ]


def test_backfill_loads_latest_versions_and_is_idempotent(spark, targets):
    lines, _ = targets
    updated_order = order(
        "2",
        line("Hat", id="a"),
        line("Mug", id="a"),
        line("Cap", id="stored"),
        at=minutes_after_noon(5),
    )
    orders = [
        order("1", line("Cap", id="a")),
        order("2", line("Cap", id="dropped")),
        updated_order,
        updated_order,
    ]
    documents_df = table(spark, "order_docs", orders)
    assert collect_sorted_tuples(
        order_load.backfill_lines(documents_df, lines), "id", "product_name"
    ) == [("a", "Hat")]
    assert order_load.backfill_lines(documents_df, lines).isEmpty()


def test_load_pages_loads_full_documents_and_quarantines_invalid_pages(spark, tmp_path):
    options = [{"option_name": "Row", "value": "É"}]
    document = order(
        "1", line("Cap", ("Q", "A"), variant_options=options), testmode=True
    )
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    (landing_dir / "7.json").write_text(
        json.dumps({"result": [to_wire(document)]}, indent=2)
    )
    (landing_dir / "cut.json").write_text('{"result": [{"orderId": "x"}, {"ord')
    invalid_pages_df = table(
        spark,
        "api_pages",
        [page(8, document, http_status=502), page(9, body='{"result": {}}')],
    )
    pages_df = read_page_files(spark, str(landing_dir), ORDERS).unionByName(
        invalid_pages_df, allowMissingColumns=True
    )

    inserted_df = page_load.load_pages(pages_df, ORDERS, str(tmp_path))
    assert collect_records(inserted_df.drop("page_id")) == [{"doc_no": 1, **document}]
    assert page_load.load_pages(pages_df, ORDERS, str(tmp_path)).isEmpty()
    reasons = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "reason"
    )
    assert reasons == [("invalid_json",), ("no_document_list",), ("request_failed",)]


@pytest.mark.parametrize(
    ("feed", "document"),
    [(ORDERS, order), (PAYMENTS, payment)],
    ids=["orders", "payments"],
)
def test_file_names_can_be_reused_across_batches(spark, tmp_path, feed, document):
    inserted_counts = []
    for batch_name, number in [
        ("monday", "1"),
        ("tuesday", "2"),
        ("tuesday", "2"),
        ("tuesday", "3"),
        ("friday", "3"),
    ]:
        (tmp_path / batch_name).mkdir(exist_ok=True)
        (tmp_path / batch_name / "1.json").write_text(
            page(0, document(number), feed=feed.name)["body"]
        )
        pages_df = read_page_files(spark, str(tmp_path / batch_name), feed)
        inserted_counts.append(
            page_load.load_pages(pages_df, feed, str(tmp_path / "out")).count()
        )
    assert inserted_counts == [1, 1, 0, 1, 1]


def test_merge_is_idempotent(spark, tmp_path):
    existing_df = table(
        spark, "order_docs", [order(number, channel="stored") for number in "123"]
    )
    incoming_orders = [
        order("1", at=minutes_after_noon(1)),
        order("2"),
        order("3", at=minutes_after_noon(-1)),
        order("4"),
    ]
    pages_df = table(
        spark, "api_pages", [page(1, *incoming_orders, order("5", order_id=None))]
    )

    orders = page_load.MergedDocuments(spark, str(tmp_path), ORDERS)
    first_df = orders.merge(pages_df, seed=existing_df)
    files = list_data_files(tmp_path)
    second_df = orders.merge(pages_df, seed=existing_df)
    assert list_data_files(tmp_path) == files
    assert collect_sorted_tuples(first_df, "order_number", "change", "channel") == [
        ("1", "updated", None),
        ("2", "kept", "stored"),
        ("3", "kept", "stored"),
        ("4", "inserted", None),
    ]
    assert collect_sorted_tuples(second_df, *ORDER_DOCS.names) == collect_sorted_tuples(
        first_df, *ORDER_DOCS.names
    )
    assert set(collect_sorted_tuples(second_df, "change")) == {("kept",)}
    assert collect_sorted_tuples(orders.bad_documents.read(), "reason") == [
        ("no_order_id",)
    ]


def test_incremental_merge_upserts_incoming_orders_and_preserves_others(
    spark, tmp_path
):
    existing_df = table(spark, "order_docs", [order("1"), order("2"), order("2")])
    for incoming_page in (
        page(1, order("3")),
        page(2, order("1", at=minutes_after_noon(1)), order("4")),
    ):
        orders = page_load.MergedDocuments(spark, str(tmp_path), ORDERS)
        merged_df = orders.merge(
            table(spark, "api_pages", [incoming_page]), seed=existing_df
        )
    assert collect_sorted_tuples(merged_df, "order_number", "change", "page_id") == [
        ("1", "updated", 2),
        ("2", "kept", None),
        ("3", "kept", None),
        ("4", "inserted", 2),
    ]


def test_small_merge_rewrites_only_affected_partitions(spark, tmp_path, setting):
    setting(MIN_BUCKETS_SETTING, 5)
    orders = page_load.MergedDocuments(spark, str(tmp_path), ORDERS)
    existing_orders = [
        order(str(number), at=datetime(2022 + number % 2, 1, 1)) for number in range(50)
    ]
    orders.merge(
        table(spark, "api_pages", []), table(spark, "order_docs", existing_orders)
    )
    files_before = list_data_files(tmp_path)
    orders.merge(
        table(
            spark,
            "api_pages",
            [page(1, order("7", channel="pulled"), existing_orders[8])],
        )
    )

    (removed_file,), (added_file,) = (
        files_before - list_data_files(tmp_path),
        list_data_files(tmp_path) - files_before,
    )
    assert (
        removed_file.parent == added_file.parent
        and added_file.parent.name == "modified_year=2023"
    )
    assert ("7", "pulled") in collect_sorted_tuples(
        spark.read.parquet(str(added_file)), "order_number", "channel"
    )
    assert read_table(spark, str(tmp_path), "order_docs").count() == 50


def test_read_prunes_by_year_and_updated_order_moves_partition(spark, tmp_path):
    orders = page_load.MergedDocuments(spark, str(tmp_path), ORDERS)
    existing_df = table(
        spark,
        "order_docs",
        [order("1", at=datetime(2021, 1, 1)), order("2", at=datetime(2022, 1, 1))],
    )
    for incoming_page in (page(1), page(2, order("1"))):
        orders.merge(table(spark, "api_pages", [incoming_page]), seed=existing_df)

    parquet_df = spark.read.parquet(orders.table.path)
    assert collect_sorted_tuples(parquet_df, "order_number", "modified_year") == [
        ("1", 2023),
        ("2", 2022),
    ]
    assert not list(tmp_path.rglob("modified_year=2021"))
    assert collect_sorted_tuples(orders.read([2023]), "order_number") == [("1",)]
    assert re.search(
        r"PartitionFilters: \[[^]]*modified_year#\d+ = 2023",
        plan_of(orders.read([2023])),
    )


def test_read_statement_maps_export_fields_to_table_columns(spark, tmp_path):
    (tmp_path / "a.json").write_text(
        '{"id": "t", "amount": 5, "type": "charge", "source": "c1"}\n'
    )
    statement_df = read_statement(spark, str(tmp_path))
    assert collect_sorted_tuples(
        statement_df, "id", "amount", "txn_type", "source_id"
    ) == [("t", 5, "charge", "c1")]
