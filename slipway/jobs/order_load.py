"""Load the flat order table from webhooks, and backfill missed webhooks from the order documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, when
from pyspark.sql.types import StructType

from slipway.jobs.line_table import LineTable
from slipway.plans.ingest.line_load import INSERTED, classify_deliveries
from slipway.plans.shop.flat_orders import find_missing_lines, nest_lines
from slipway.sinks.scratch import materialize
from slipway.sinks.tables import AppendTable, SnapshotTable
from slipway.sources.order_hooks import (
    EMPTY,
    VALID,
    check_deliveries,
    extract_valid_lines,
)
from slipway.sources.schemas import LONG, ORDER_HOOKS, ORDER_LINES, TEXT, TIME, record

# The two provenance columns are set for lines loaded from a webhook and null otherwise.
LOADED_LINES_SCHEMA = StructType(
    [*ORDER_LINES, *record(delivery_id=LONG, received_at=TIME)]
)
REJECTED_DELIVERIES_SCHEMA = StructType([*ORDER_HOOKS, *record(reason=TEXT)])


def open_line_table(
    spark: SparkSession, path: str, seed: DataFrame | None = None
) -> LineTable:
    """Open the flat order table for writing, initializing it from `seed` if it is new."""
    table = LineTable(spark, path)
    table.recover()
    if seed is not None and not table.commits():
        table.append(seed.to(LOADED_LINES_SCHEMA))
    return table


def load_deliveries(
    order_hooks: DataFrame, table: LineTable, quarantine: AppendTable
) -> DataFrame:
    """Insert all lines of each accepted delivery, quarantine rejected deliveries, and return the new lines.

    All new lines are written in one commit. Deliveries already in either table are skipped, so reruns
    are idempotent. The quarantine is written first: if the job fails between the two commits, only
    non-conflicting deliveries remain, and a retry classifies them the same way.

    Existing line ids are looked up in the index, so the table itself is not scanned.
    """
    checked_df = materialize(
        check_deliveries(quarantine.not_stored(order_hooks, "delivery_id"))
    )
    existing_lines = materialize(
        table.holders(checked_df.select(explode("lines.id").alias("id")))
    )
    checked_df = checked_df.join(
        existing_lines.select("delivery_id").dropna(), "delivery_id", "left_anti"
    )
    outcomes = materialize(classify_deliveries(checked_df, existing_lines))
    outcome = col("outcome")
    classified_df = checked_df.join(outcomes, "delivery_id")
    rejected_df = classified_df.filter(~outcome.isin(INSERTED, EMPTY))
    quarantine.append(rejected_df.select(*ORDER_HOOKS.names, outcome.alias("reason")))
    return table.append(extract_valid_lines(classified_df.filter(outcome == INSERTED)))


def validate_deliveries(order_hooks: DataFrame, quarantine: AppendTable) -> DataFrame:
    """Validate deliveries without loading them, quarantine the invalid ones, and return every delivery's verdict."""
    is_invalid = ~col("verdict").isin(VALID, EMPTY)
    checked_df = materialize(
        check_deliveries(order_hooks)
        .withColumn("body", when(is_invalid, col("body")))
        .drop("order", "lines")
    )
    invalid_df = checked_df.filter(is_invalid).select(
        *ORDER_HOOKS.names, col("verdict").alias("reason")
    )
    quarantine.append_new(invalid_df, "delivery_id")
    return checked_df.select("delivery_id", "verdict", "line_count")


def backfill_lines(order_docs: DataFrame, table: AppendTable) -> DataFrame:
    """Append and return the line items of current documents that are missing from the table."""
    return table.append(
        find_missing_lines(order_docs, table.read(ORDER_LINES)).to(LOADED_LINES_SCHEMA)
    )


def rebuild_orders(order_lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the flat table as nested documents, one per order, and return them."""
    return SnapshotTable(order_lines.sparkSession, output_dir).replace(
        nest_lines(order_lines)
    )
