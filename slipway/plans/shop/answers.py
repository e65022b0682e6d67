"""Extract and profile order form answers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    get,
    inline,
    length,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    upper,
    when,
    year,
)

from slipway.catalog import FormLabel
from slipway.functions.arrays import select_struct_fields
from slipway.functions.forms import get_answer_after, answers
from slipway.functions.text import is_filled, normalised, strip_space
from slipway.plans.current import get_current_orders
from slipway.plans.shop.flat_orders import with_parsed_form
from slipway.sources.schemas import FORM

# This many counters per label keeps the count error below 0.2% of the label's answers.
_SKETCH_COUNTERS = 1_000


def form_answers_long(order_docs: DataFrame) -> DataFrame:
    """Return one row per form answer and product option in each current order, with its position."""
    elements_by_kind = create_map(
        lit("answer"),
        col("line.customizations"),
        lit("option"),
        col("line.variant_options").cast(FORM),
    )
    lines = select_struct_fields(
        col("line_items"), "product_name", "customizations", "variant_options"
    )
    return (
        get_current_orders(order_docs, lines.alias("lines"))
        .select("order_id", posexplode("lines").alias("line_at", "line"))
        .select("*", explode(elements_by_kind).alias("kind", "elements"))
        .select("*", posexplode("elements").alias("at", "element"))
        .select(
            "order_id",
            (col("line_at") + 1).alias("line_no"),
            "kind",
            (col("at") + 1).alias("element_no"),
            "line.product_name",
            "element.label",
            col("element.value").alias("answer"),
            get_answer_after(col("elements"), col("at")).alias("next_answer"),
        )
    )


def label_usage_by_year(order_lines: DataFrame) -> DataFrame:
    """Count how often each label is used, repeated and left blank per year.

    This helps detect a renamed or misspelt question before it leaves a report column empty.
    """

    def matches_previous_label(offset: int) -> Column:
        previous_label = get("form", col("at") - offset)["label"]
        return (col("at") >= offset) & previous_label.eqNullSafe(col("element.label"))

    # Sorting the form identifies a label's first and second occurrences without grouping by line.
    is_first = ~matches_previous_label(1)
    is_second = matches_previous_label(1) & ~matches_previous_label(2)
    value_counts = (
        with_parsed_form(order_lines)
        .select(
            year("created_on").alias("order_year"), sort_array("form").alias("form")
        )
        .select("*", posexplode("form").alias("at", "element"))
        .groupBy("order_year", "element.label", "element.value")
        .agg(
            count("*").alias("uses"),
            count_if(is_first).alias("first_uses"),
            count_if(is_second).alias("second_uses"),
        )
    )
    is_answered = is_filled(strip_space(col("value")))
    return value_counts.groupBy("order_year", "label").agg(
        F.sum("uses").alias("answers"),
        F.sum("first_uses").alias("line_count"),
        F.sum("second_uses").alias("repeated_lines"),
        F.sum(when(is_answered, 0).otherwise(col("uses"))).alias("blank_answers"),
        count("value").alias("distinct_answers"),
        F.max(length("value")).alias("longest"),
    )


def find_frequent_answers(order_lines: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Return answers that account for at least `min_share` of their label's total, with estimated counts.

    Each task keeps a fixed-size sketch per label to avoid shuffling raw free-text answers. There are
    no false negatives, but answers with a share as low as 80% of `min_share` may be included.
    """
    threshold = 0.9 * min_share
    num_counters = max(_SKETCH_COUNTERS, int(50 / min_share))
    top_k = call_function(
        "approx_top_k", col("answer"), lit(int(2 / threshold)), lit(num_counters)
    )
    return (
        with_parsed_form(order_lines)
        .select(inline("form"))
        .select("label", normalised(col("value")).alias("answer"))
        .filter(col("label").isNotNull() & is_filled(col("answer")))
        .groupBy("label")
        .agg(count("*").alias("label_total"), top_k.alias("top"))
        .select("label", "label_total", inline("top").alias("answer", "estimate"))
        .filter(col("estimate") >= threshold * col("label_total"))
        .select("label", "answer", "label_total", "estimate")
    )


def find_permit_conflicts(order_lines: DataFrame) -> DataFrame:
    """Find town boat permits used by multiple customers in the same year, ignoring case and punctuation."""
    permits = transform(
        answers(col("form"), FormLabel.BOAT_PERMIT),
        lambda value: upper(regexp_replace(value, "[^A-Za-z0-9]+", "")),
    )
    customer_lines = order_lines.withColumn(
        "customer", normalised(col("customer_email"))
    )
    return (
        with_parsed_form(customer_lines.filter(is_filled(col("customer"))))
        .withColumn("permit", explode(array_distinct(permits)))
        .filter(col("permit").rlike("[0-9]"))
        .groupBy(year("created_on").alias("order_year"), "permit")
        .agg(
            count_distinct("customer").alias("customers"),
            count("*").alias("line_count"),
            F.min(struct("created_on", "id", "order_number", "customer")).alias(
                "first"
            ),
        )
        .filter(col("customers") > 1)
        .withColumns(
            {
                f"first_{name}": col("first")[name]
                for name in ("order_number", "customer")
            }
        )
        .drop("first")
    )
