"""Determine which order deliveries to insert into the flat table, which is keyed by line id.

Deliveries are processed atomically, in arrival order. If any of a delivery's line ids is already in
the table, the whole delivery is rejected; a later delivery may still insert its other lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from slipway.functions.logic import first_matching_case
from slipway.operators.claims import allocate_in_order
from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric
from slipway.sources.order_hooks import EMPTY, VALID
from slipway.sources.schemas import LONG, TEXT, TIME, record

INSERTED = "inserted"
PROVENANCE_SCHEMA = record(id=TEXT, delivery_id=LONG, received_at=TIME)


def classify_deliveries(
    checked_deliveries: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Determine the load outcome of each delivery from `check_deliveries`. That input is read twice.

    For an invalid delivery, `outcome` is its `verdict`. For a valid one, it is `inserted`,
    `duplicate` (delivery `blocked_by` inserted one of its lines first, including in an earlier load if
    the table has provenance for it), `already_loaded` (a line was loaded from another source) or
    `landed_late` (it was received before `blocked_by`, but landed only after that one was loaded).
    `status_code` is the HTTP status for the sender, and `lines_lost` counts the lines of a rejected
    delivery that are still missing from the table after the load.
    """
    line_owners = _resolve_line_owners(
        checked_deliveries.filter(col("verdict") == VALID), order_lines
    )
    first_owner = col("first_owner")
    load_outcome = first_matching_case(
        {
            "already_loaded": col("from_elsewhere"),
            INSERTED: first_owner["delivery_id"] == col("delivery_id"),
            "landed_late": first_owner > _arrival_order(),
            "duplicate": first_owner.isNotNull(),
        }
    )
    outcome = coalesce(load_outcome, col("verdict"))
    status_code = (
        when(outcome.isin(INSERTED, EMPTY), 200)
        .when(outcome == "invalid_json", 400)
        .otherwise(500)
    )
    return checked_deliveries.join(line_owners, "delivery_id", "left").select(
        "delivery_id",
        outcome.alias("outcome"),
        status_code.alias("status_code"),
        when(outcome == INSERTED, col("line_count"))
        .otherwise(0)
        .alias("lines_inserted"),
        when(
            outcome.isin("duplicate", "landed_late"), first_owner["delivery_id"]
        ).alias("blocked_by"),
        when(outcome != INSERTED, col("unheld")).cast("int").alias("lines_lost"),
    )


def _resolve_line_owners(
    valid_deliveries: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Resolve the ownership of each delivery's line ids after the load.

    `from_elsewhere` is true if any line came from another source, `first_owner` is the earliest
    delivery that inserted one of them, and `unheld` counts the lines missing from the table.
    """
    arrival_order = _arrival_order()
    requests, claim_count = materialize_with_metric(
        valid_deliveries.select(
            arrival_order.alias("turn"), col("lines.id").alias("items")
        ),
        F.sum(array_size("items")),
    )
    claims = requests.select("turn.delivery_id", explode("items").alias("item"))
    # This is the only scan of the large table, and it prunes all the wide columns.
    stored_lines = order_lines.to(PROVENANCE_SCHEMA).select(
        col("id").alias("item"),
        when(isnotnull("delivery_id"), arrival_order).alias("owner"),
    )
    conflicting_lines = materialize(
        stored_lines.join(claims.select("item").distinct(), "item", "left_semi")
    )
    inserted_lines = allocate_in_order(requests, conflicting_lines, claim_count).select(
        explode("items"), "turn"
    )
    owned_lines = conflicting_lines.union(inserted_lines).withColumn(
        "from_elsewhere", isnull("owner")
    )
    return (
        salted_join(claims, owned_lines, ["item"], row_count=claim_count)
        .groupBy("delivery_id")
        .agg(
            bool_or("from_elsewhere").alias("from_elsewhere"),
            F.min("owner").alias("first_owner"),
            count_if(isnull("from_elsewhere")).alias("unheld"),
        )
    )


def _arrival_order() -> Column:
    return struct("received_at", "delivery_id")
