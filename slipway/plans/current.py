"""Deduplicated views of the stored tables, which retain older versions and duplicate rows.

Each view accepts any projection of its table that includes the key and version columns. Derive narrow
columns first to avoid shuffling nested documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from slipway.operators.versions import get_latest_records, get_earliest_records


def get_current_orders(order_docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `order_id`, `modified_on` and the given columns from each order's latest version."""
    return get_latest_records(
        order_docs.select("order_id", "modified_on", *columns),
        ["order_id"],
        "modified_on",
    )


def get_current_payments(payment_docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `payment_id`, `modified_on` and the given columns from each payment's latest version."""
    versions = payment_docs.select("payment_id", "modified_on", *columns)
    return get_latest_records(versions, ["payment_id"], "modified_on")


def get_current_appointments(
    appointments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `id`, `saved_at` and the given columns from each appointment's latest version."""
    return get_latest_records(
        appointments.select("id", "saved_at", *columns), ["id"], "saved_at"
    )


def get_original_appointments(
    appointments: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `id`, `saved_at` and the given columns from each appointment's earliest version."""
    return get_earliest_records(
        appointments.select("id", "saved_at", *columns), ["id"], "saved_at"
    )


def deduplicate_transactions(
    balance_txns: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return `id` and the given columns of each balance transaction, without duplicate rows."""
    return balance_txns.select("id", *columns).distinct()
