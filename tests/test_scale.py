"""Tests for the physical plan properties that determine whether the jobs scale to large datasets."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    md5,
    spark_partition_id,
    substring,
    when,
)

from slipway.operators.ordered import running_count, with_running_aggregates
from slipway.operators.similarity import find_similar_pairs
from slipway.operators.skew import (
    HOT_KEY_ROWS_CONF,
    find_hot_keys,
    salted_join,
    tiled_join,
)
from slipway.plans.finance.reports import balance_report, payments_report
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import orders_report
from slipway.plans.shop.rosters import member_roster
from slipway.queries import bookings, members
from slipway.sinks.scratch import materialize
from slipway.sources.tables import read_table

NUM_ROWS = 240_000
NUM_TASKS = 24


def plan_of(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def filter_plan_lines(plan: str, prefix: str) -> str:
    return "\n".join(line for line in plan.splitlines() if line.startswith(prefix))


@pytest.mark.parametrize(
    ("name", "report", "column"),
    [
        (
            "order_docs",
            lambda df, year: orders_report(enrich_orders(df), year),
            "modified_on",
        ),
        ("payment_docs", payments_report, "modified_on"),
        ("balance_txns", balance_report, "created"),
        ("order_lines", member_roster, "created_on"),
    ],
)
def test_yearly_report_uses_single_scan_with_predicate_pushdown(
    spark, small_dir, name, report, column
):
    plan = plan_of(report(read_table(spark, small_dir, name), 2023))
    (pushed_filters,) = filter_plan_lines(plan, "PushedFilters").splitlines()
    assert (
        f"GreaterThanOrEqual({column}," in pushed_filters
        and f"LessThan({column}," in pushed_filters
    )
    assert "Exchange" not in plan and "Python" not in plan


def test_roster_parses_each_form_once(spark, small_dir):
    assert (
        plan_of(member_roster(read_table(spark, small_dir, "order_lines"), 2023)).count(
            "from_json("
        )
        == 1
    )


def test_membership_history_prunes_form_answers(spark, small_dir):
    read_schema = filter_plan_lines(
        plan_of(members.membership_movements(spark, small_dir)), "ReadSchema"
    )
    assert "product_name" in read_schema and "customizations" not in read_schema


def test_enrich_orders_prunes_unused_line_item_fields(spark, small_dir):
    report_df = orders_report(
        enrich_orders(read_table(spark, small_dir, "order_docs")), 2023
    )
    assert "image_url" not in filter_plan_lines(plan_of(report_df), "ReadSchema")


def test_routing_prunes_unused_appointment_columns(spark, small_dir):
    read_schema = filter_plan_lines(
        plan_of(bookings.schedule_events_route(spark, small_dir)), "ReadSchema"
    )
    assert "datetime" in read_schema and "first_name" not in read_schema


def materialize_names(spark: SparkSession, per_code: int) -> DataFrame:
    code = floor(col("id") / per_code)
    name = substring(md5(col("id").cast("string")), 1, 8)
    return materialize(spark.range(1_200).select(code.alias("code"), name.alias("a")))


def test_signatures_of_small_materialized_table_are_not_broadcast(spark):
    names_df = materialize_names(spark, per_code=1_100)
    plan = plan_of(
        find_similar_pairs(names_df, names_df.toDF("code", "b"), ["code"], "a", "b", 2)
    )
    assert "_signature" in plan and "BroadcastHashJoin Inner" not in plan


def test_similarity_join_skips_signatures_for_keys_with_few_strings(spark):
    names_df = materialize_names(spark, per_code=30)
    plan = plan_of(
        find_similar_pairs(names_df, names_df.toDF("code", "b"), ["code"], "a", "b", 2)
    )
    assert "Generate" not in plan and "Broadcast" not in plan


@pytest.fixture
def skewed(spark: SparkSession) -> DataFrame:
    """Return a DataFrame where a third of the rows are identical, with auto-broadcast and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", NUM_TASKS)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return session.range(NUM_ROWS, numPartitions=NUM_TASKS).select(
        key.alias("key"), lit(0).alias("turn")
    )


def largest_task_share(df: DataFrame, column: str) -> float:
    partition_counts_df = df.groupBy(spark_partition_id()).agg(
        count_if(col(column) >= 0)
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


def test_salted_join_distributes_hot_key_that_skews_plain_join(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(lookup_df, "key"), "count") > 1 / 3
    assert (
        largest_task_share(salted_join(skewed, lookup_df, ["key"]), "count")
        < 3 / NUM_TASKS
    )


def test_hot_keys_get_tasks_in_proportion_to_row_count(skewed):
    # Up to this threshold every row is counted, so the shares are exact.
    skewed.sparkSession.conf.set(HOT_KEY_ROWS_CONF, "200")
    df = skewed.select(when(col("key") > 0, 1).otherwise(0).alias("key"))
    shares_df = df.select(
        "key", find_hot_keys(df, ["key"]).share_of(NUM_TASKS)
    ).distinct()
    assert dict(shares_df.collect()) == {0: NUM_TASKS / 3, 1: NUM_TASKS * 2 / 3}


def test_tiled_join_distributes_key_skewed_on_both_sides(skewed):
    skewed.sparkSession.conf.set(HOT_KEY_ROWS_CONF, "20")
    left, right = (
        skewed.sparkSession.range(size).select(
            (col("id") < 0).alias("key"), col("id").alias(name)
        )
        for name, size in (("a", 400), ("b", NUM_ROWS // 400))
    )
    assert largest_task_share(left.join(right, "key"), "a") == 1
    assert largest_task_share(tiled_join(left, right, ["key"]), "a") < 3 / NUM_TASKS


def test_running_count_distributes_hot_key(skewed):
    assert (
        largest_task_share(
            with_running_aggregates(skewed, ["key"], ["turn"], {"n": running_count()}),
            "n",
        )
        < 3 / NUM_TASKS
    )
