"""Item-to-item recommendations from co-occurrence: "people who booked this also booked that"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    row_number,
    sequence,
    struct,
)

from slipway.functions.text import is_filled
from slipway.functions.times import start_of_year
from slipway.operators.baskets import find_frequent_pairs
from slipway.operators.ordered import running_count, with_running_aggregates
from slipway.operators.skew import salted_join
from slipway.plans.current import get_original_appointments
from slipway.sinks.scratch import materialize, materialize_with_metric

DEFAULT_TOP_K = 3
# Sentinel reason for the popularity fallback, which applies to every customer. No type has an empty name.
_FALLBACK_REASON = ""


def recommend_bookings(
    appointments: DataFrame, before_year: int, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Recommend up to `top_k` not-yet-booked types to each customer with bookings before `before_year`.

    A candidate's score is its highest confidence over the types the customer has booked, where
    confidence is the share of a type's customers who also booked the candidate. The most popular
    types fill any remaining slots.

    This avoids a cross join of customers and types: for a customer who has booked n types, only the
    first n + `top_k` candidates for each of them can make the result, so only those are joined.
    """
    history = appointments.filter(col("saved_at") < start_of_year(before_year))
    booked_types, booked_count = materialize_with_metric(
        get_original_appointments(history, "email", "type_name")
        .filter(is_filled(col("email")) & is_filled(col("type_name")))
        .select("email", "type_name")
        .distinct()
    )
    candidates = materialize(_score_candidates(booked_types))
    ranked = with_running_aggregates(
        candidates, ["reason"], ["order"], {"rank": running_count()}
    )
    candidate_counts = candidates.groupBy("reason").agg(count("*").alias("available"))

    rank_limits = booked_types.groupBy("email").agg(
        (count("*") + top_k).alias("needed")
    )
    reasons = salted_join(
        booked_types.toDF("email", "reason"),
        rank_limits,
        ["email"],
        row_count=booked_count,
    )
    reasons = reasons.unionByName(
        rank_limits.withColumn("reason", lit(_FALLBACK_REASON))
    )
    ranks = explode(sequence(lit(1), least("needed", "available")))
    lookup_keys, lookup_count = materialize_with_metric(
        salted_join(
            reasons, candidate_counts, ["reason"], "inner", row_count=2 * booked_count
        ).select("email", "reason", ranks.alias("rank"))
    )
    return (
        salted_join(
            lookup_keys, ranked, ["reason", "rank"], "inner", row_count=lookup_count
        )
        .groupBy("email", "order.type_name")
        .agg(F.min("order").alias("order"))
        .join(booked_types, ["email", "type_name"], "left_anti")
        .withColumn(
            "pick_no", row_number().over(Window.partitionBy("email").orderBy("order"))
        )
        .filter(col("pick_no") <= top_k)
        .select("email", "pick_no", "type_name")
    )


def _score_candidates(booked_types: DataFrame) -> DataFrame:
    """Return rows of `reason` (a booked type) and `order` (a best-first sort key holding the candidate type)."""

    def build_candidate(
        reason: Column, confidence: Column, customer_count: Column, type_name: Column
    ) -> Column:
        sort_key = struct(
            (-confidence).alias("share"),
            (-customer_count).alias("customers"),
            type_name.alias("type_name"),
        )
        return struct(reason.alias("reason"), sort_key.alias("order"))

    pair_candidates = [
        build_candidate(
            col(f"item_{source}"),
            col("together") / col(f"baskets_{source}"),
            col(f"baskets_{target}"),
            col(f"item_{target}"),
        )
        for source, target in ("ab", "ba")
    ]
    frequent_pairs = find_frequent_pairs(
        booked_types.toDF("basket", "item"), min_baskets=2
    )
    fallback_candidate = build_candidate(
        lit(_FALLBACK_REASON), lit(0.0), col("count"), col("type_name")
    )
    return frequent_pairs.select(inline(array(*pair_candidates))).unionByName(
        booked_types.groupBy("type_name")
        .count()
        .select(inline(array(fallback_candidate)))
    )
