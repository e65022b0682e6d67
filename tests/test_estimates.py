"""Tests that compare sketch-based estimates with exact results."""

from __future__ import annotations

import json
import math
import random

import pytest

from slipway.queries import finance, members, shop
from slipway.queries.definitions import build_query_sql
from tests.support import (
    run_duckdb_query,
    write_input_file,
    collect_records,
    write_tables,
)


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = run_duckdb_query(folder, build_query_sql("distinct_customers_exact"))
    approx_rows = collect_records(members.distinct_customers_approx(spark, folder))
    estimates = {
        (row["activity_year"], row["activity_month"]): row for row in approx_rows
    }
    assert len(approx_rows) == len(exact_rows)
    for expected in exact_rows:
        estimate = estimates[expected["activity_year"], expected["activity_month"]]
        for column in ("buyers", "bookers", "people"):
            tolerance = max(0.05 * expected[column], 2) if expected[column] else 0
            assert abs(estimate[column] - expected[column]) <= tolerance


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = run_duckdb_query(folder, build_query_sql("sorted_order_values"))
    approx_rows = collect_records(finance.order_value_quantiles_approx(spark, folder))
    estimates = {(row["order_year"], row["channel"]): row for row in approx_rows}
    assert len(approx_rows) == len(groups)
    for group in groups:
        row, count = estimates[group["order_year"], group["channel"]], len(
            group["totals"]
        )
        assert row["order_count"] == count
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert row[column] in group["totals"][max(min_rank - 1, 0) : max_rank]


def assert_frequent_answers(spark, input_dir: str) -> None:
    exact_rows = run_duckdb_query(input_dir, build_query_sql("answer_counts"))
    approx_rows = collect_records(shop.frequent_answers_approx(spark, input_dir))
    estimates = {(row["label"], row["answer"]): row for row in approx_rows}
    assert estimates
    for expected in exact_rows:
        row = estimates.pop((expected["label"], expected["answer"]), None)
        if row is None:
            assert expected["uses"] < 0.05 * expected["total"]
        else:
            assert expected["uses"] >= 0.04 * expected["total"]
            assert row["label_total"] == expected["total"]
            assert abs(row["estimate"] - expected["uses"]) <= 0.01 * expected["total"]
    assert not estimates


def test_frequent_answers_are_found(spark, folder):
    assert_frequent_answers(spark, folder)


def test_frequent_answers_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    values = (
        ["at five percent"] * 2_500
        + ["just under four"] * 1_999
        + [str(n) for n in range(45_501)]
    )
    random.Random(1).shuffle(values)
    lines = [
        {"customizations": json.dumps([{"label": "Q", "value": value}])}
        for value in values
    ]
    for part in range(5):
        write_input_file(tmp_path, "order_lines", lines[part::5])
    assert_frequent_answers(spark, write_tables(tmp_path))
