"""Parsing of booking webhook envelopes: `key=value&key=value` payloads, plain or base64-encoded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    substring_index,
    unbase64,
    when,
)

from slipway.functions.logic import first_matching_case, is_true
from slipway.operators.unnest import with_column_evaluated_once

OK = "ok"
ARRIVAL_ORDER = ("received_at", "delivery_id")
ACTIONS = ("scheduled", "rescheduled", "changed", "canceled", "order.completed")

# Maps each output column to its key in the booking service's payload.
_PAYLOAD_KEYS = {
    "action": "action",
    "appointment_id": "id",
    "calendar_id": "calendarID",
    "type_id": "appointmentTypeID",
}


def parse_envelopes(schedule_hooks: DataFrame) -> DataFrame:
    """Parse each envelope, adding its `status` and, if that is 'ok', its payload fields.

    The other statuses are `no_body`, `bad_encoding` (not padded base64 of ASCII text), `bad_piece`
    (a parameter without '=') and `missing_key` (no action or no id). Values are not URL-decoded.
    Supports both batch and streaming DataFrames.
    """
    body, text = col("body"), col("text")
    is_encoded = is_true(col("is_base64_encoded"))
    is_base64 = (length(body) % 4 == 0) & body.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")
    decoded = when(~is_encoded, body).when(is_base64, unbase64(body).cast("string"))
    status = first_matching_case(
        {
            "no_body": body.isNull(),
            "bad_encoding": text.isNull() | (is_encoded & text.rlike(r"\P{ASCII}")),
            "bad_piece": text.rlike(r"&[^=&]*+(&|\z)"),
            "missing_key": ~(text.contains("&action=") & text.contains("&id=")),
        },
        otherwise=OK,
    )
    # Prepend '&' so the first parameter needs no special handling.
    decoded_df = with_column_evaluated_once(
        schedule_hooks, "text", concat(lit("&"), decoded)
    )
    return with_column_evaluated_once(decoded_df, "status", status).select(
        *schedule_hooks.columns,
        "status",
        *(
            when(col("status") == OK, _extract_last_value(text, key)).alias(name)
            for name, key in _PAYLOAD_KEYS.items()
        ),
    )


def select_valid_events(envelopes: DataFrame) -> DataFrame:
    """Select `delivery_id`, `received_at`, `action` and `appointment_id` from envelopes with status 'ok'."""
    valid_df = envelopes.filter(col("status") == OK)
    return valid_df.select("delivery_id", "received_at", "action", "appointment_id")


def parse_booking_events(schedule_hooks: DataFrame) -> DataFrame:
    """Parse raw deliveries and return the valid events (see `select_valid_events`)."""
    return select_valid_events(parse_envelopes(schedule_hooks))


def _extract_last_value(text: Column, key: str) -> Column:
    """Extract the value of the key's last occurrence, up to the next '&' or '='; null if the key is absent."""
    key_prefix = f"&{key}="
    raw_value = substring_index(substring_index(text, key_prefix, -1), "&", 1)
    return when(text.contains(key_prefix), substring_index(raw_value, "=", 1))
