"""Helpers for building test tables and comparing results. All people and addresses are fictional."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slipway.queries.definitions import build_query_sql
from slipway.sources.flat_layout import JSON_LISTS
from slipway.sources.pages import FEEDS
from slipway.sources.schemas import BILLING_ADDRESS, LINE_ITEM, ORDER_DOCS, TABLES
from slipway.sources.wire import camel_case

Record = dict[str, Any]
NOON = datetime(2023, 6, 1, 12)


def minutes_after_noon(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def table(spark: SparkSession, name: str, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(TABLES[name], records), TABLES[name])


def write_input_file(input_dir: Path, name: str, records: Iterable[Record]) -> None:
    """Atomically add a file to an input table, so a running stream never reads a partial file."""
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(TABLES[name], records), table_dir / "_landing")
    (table_dir / "_landing").rename(file_path)


def list_data_files(directory: Path) -> set[Path]:
    return {path for path in directory.rglob("*.parquet") if path.is_file()}


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_tables(input_dir: Path, **tables: list[Record]) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name in TABLES:
        write_input_file(input_dir, name, tables.get(name, []))
    return str(input_dir)


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only `columns`."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(tuple(record.values()) for record in collect_records(selected_df))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def run_duckdb_query(input_dir: str, sql: str) -> list[Record]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(input_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(actual: list[Record], expected: list[Record]) -> None:
    """Assert that the rows are equal as multisets, with the same columns in the same order."""
    actual_counts, expected_counts = (
        Counter(map(_normalize_record, rows)) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(rows, key=repr)[:3]
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert not extra and not missing, f"surplus: {extra}\nmissing: {missing}"


def assert_matches_sql(df: DataFrame, input_dir: str, query: str) -> None:
    assert_same_rows(
        collect_records(df), run_duckdb_query(input_dir, build_query_sql(query))
    )


def money(value: str | None) -> Record:
    return {"value": value}


def line(
    product: str | None, *answers: tuple[str | None, str | None], **fields: Any
) -> Record:
    form = [{"label": label, "value": value} for label, value in answers]
    base_fields = {
        "product_name": product,
        "customizations": form,
        "quantity": 1,
        "id": "line",
    }
    return {
        **dict.fromkeys(LINE_ITEM.names),
        "unit_price_paid": money("10.00"),
        **base_fields,
        **fields,
    }


def order(number: str, *lines: Record, at: datetime = NOON, **fields: Any) -> Record:
    address = (
        "Ada",
        "Marsh",
        "1 Quay Road",
        None,
        "Reedham",
        "ZZ",
        "US",
        "00001",
        None,
    )
    totals = {
        name: money("10.00") for name in ORDER_DOCS.names if name.endswith("total")
    }
    return {
        **dict.fromkeys(ORDER_DOCS.names),
        "order_id": f"id-{number}",
        "order_number": number,
        "created_on": at,
        "modified_on": at,
        "customer_email": "ada@example.org",
        "billing_address": dict(zip(BILLING_ADDRESS.names, address, strict=True)),
        "line_items": list(lines),
        **totals,
        **fields,
    }


def flat_line(
    line_id: str,
    product: str | None,
    *answers: tuple[str | None, str | None],
    **fields: Any,
) -> Record:
    form = json.dumps([{"label": label, "value": value} for label, value in answers])
    base_fields = {"id": line_id, "product_name": product, "customizations": form}
    return {
        "order_number": "1",
        "created_on": NOON,
        "modified_on": NOON,
        **base_fields,
        **fields,
    }


def make_charge(amount: str | None, *fees: str, **fields: Any) -> Record:
    base_fields = {
        "amount": money(amount),
        "processing_fees": [{"amount": money(fee)} for fee in fees],
    }
    return {"provider": "CARDWAY", "credit_card_type": "VISA", **base_fields, **fields}


def payment(
    number: str, *charges: Record, at: datetime = NOON, **fields: Any
) -> Record:
    """Build a payment document for the `order` with the given number."""
    return {
        "payment_id": f"p-{number}",
        "sales_order_id": f"id-{number}",
        "created_on": at,
        "modified_on": at,
        "customer_email": "ada@example.org",
        "total": money("10.00"),
        "payments": list(charges),
        **fields,
    }


def page(
    page_id: int,
    *documents: Record,
    feed: str = "orders",
    next_url: str | None = None,
    **fields: Any,
) -> Record:
    pagination = {"hasNextPage": next_url is not None, "nextPageUrl": next_url}
    body = json.dumps(
        {FEEDS[feed].list_key: to_wire(list(documents)), "pagination": pagination}
    )
    return {
        "page_id": page_id,
        "feed": feed,
        "http_status": 200,
        "body": body,
        **fields,
    }


def appointment(
    booking: str, at: datetime = minutes_after_noon(-60), **fields: Any
) -> Record:
    return {
        "id": booking,
        "saved_at": at,
        "first_name": "Ada",
        "last_name": "Marsh",
        "email": "ada@example.org",
        "datetime": "2023-07-27T14:30:00-0400",
        "type_name": "Kayak",
        "forms": [],
        **fields,
    }


def make_form(*answers: tuple[str | None, str | None]) -> list[Record]:
    return [{"values": [{"name": name, "value": value} for name, value in answers]}]


def make_schedule_hooks(*events: tuple[str, str], first_id: int = 1) -> list[Record]:
    """Build booking webhook deliveries, one minute apart, from (action, appointment id) pairs."""
    return [
        {
            "delivery_id": delivery_id,
            "received_at": minutes_after_noon(delivery_id),
            "body": f"action={action}&id={booking_id}",
        }
        for delivery_id, (action, booking_id) in enumerate(events, first_id)
    ]


def make_order_deliveries(*bodies: Any) -> list[Record]:
    """Build order webhook deliveries, one minute apart. Bodies other than str or None are serialized as JSON."""
    payloads = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return [
        {
            "delivery_id": delivery_id,
            "received_at": minutes_after_noon(delivery_id),
            "body": payload,
        }
        for delivery_id, payload in enumerate(payloads, 1)
    ]


def to_wire(value: Any) -> Any:
    """Convert a document to the shop's JSON wire format: camelCase keys and ISO 8601 timestamps."""
    if isinstance(value, dict):
        return {camel_case(key): to_wire(item) for key, item in value.items()}
    if isinstance(value, list):
        return [to_wire(item) for item in value]
    return f"{value.isoformat()}Z" if isinstance(value, datetime) else value


def _to_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _normalize_record(record: Record) -> tuple:
    return tuple(
        (name, _normalize_value(name, value)) for name, value in record.items()
    )


def _normalize_value(name: str, value: Any) -> Any:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    if name in JSON_LISTS and value:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value
