"""Tests that evaluate the models on a holdout year."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from slipway.models.logistic import fit_logistic_regression
from slipway.queries import models
from slipway.queries.definitions import build_query_sql
from tests.support import (
    appointment,
    run_duckdb_query,
    make_df,
    order,
    collect_records,
    collect_sorted_tuples,
    write_tables,
)

FIRST_VERSIONS_SQL = build_query_sql("first_versions")


@pytest.fixture(scope="module")
def past_dir(small_dir, tmp_path_factory) -> str:
    """Write a snapshot of the small tables as of the end of 2023 and return its directory."""
    time_cols = {
        "order_docs": "created_on",
        "appointments": "saved_at",
        "schedule_hooks": "received_at",
    }
    snapshot = {
        name: run_duckdb_query(small_dir, f"FROM {name} WHERE year({time_col}) < 2024")
        for name, time_col in time_cols.items()
    }
    return write_tables(tmp_path_factory.mktemp("past"), **snapshot)


def area_under_curve(rows: list[tuple[bool, float]]) -> float:
    labels, scores = (np.array(column) for column in zip(*rows, strict=True))
    assert np.all((scores >= 0) & (scores <= 1))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_logistic_regression_recovers_known_rates_with_null_and_constant_features(
    spark,
):
    rates = {None: 0.2, 0: 0.2, 1: 0.5, 2: 0.8}
    rows = [
        (value, 1, i < rate * 500) for value, rate in rates.items() for i in range(500)
    ]
    train_df = make_df(spark, "telling int, constant int, outcome boolean", rows)
    probability = fit_logistic_regression(
        train_df, [col("telling"), col("constant")], col("outcome")
    )
    assert dict(
        collect_sorted_tuples(train_df.select("telling", probability).distinct())
    ) == pytest.approx(rates, abs=0.02)


def test_renewal_model_auc_beats_random_baseline(spark, large_dir):
    predictions = collect_sorted_tuples(
        models.renewal_model(spark, large_dir), "renewed", "renewal_probability"
    )
    assert area_under_curve(predictions) >= 0.58


def test_cancellation_model_auc_beats_random_baseline(spark, large_dir):
    predictions = collect_sorted_tuples(
        models.cancellation_model(spark, large_dir), "canceled", "cancel_probability"
    )
    assert area_under_curve(predictions) >= 0.65


def test_forecast_beats_prior_year_daily_average(spark, large_dir):
    prior_year_counts = Counter(
        row["type_name"]
        for row in run_duckdb_query(large_dir, FIRST_VERSIONS_SQL)
        if str(row["datetime"]).startswith("2023")
    )
    rows = collect_records(models.booking_demand_forecast(spark, large_dir))
    assert set(Counter(row["type_name"] for row in rows).values()) == {366}
    forecast_error = sum((row["forecast"] - row["actual"]) ** 2 for row in rows)
    baseline_error = sum(
        (prior_year_counts[row["type_name"]] / 365 - row["actual"]) ** 2 for row in rows
    )
    assert forecast_error <= 0.6 * baseline_error


def booked_types(data_dir: str) -> tuple[dict, dict]:
    """Return the appointment types each customer booked before 2024 and from 2024 onward."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_duckdb_query(data_dir, FIRST_VERSIONS_SQL):
        if row["email"] and row["type_name"]:
            (history if row["saved_at"].year < 2024 else holdout)[row["email"]].add(
                row["type_name"]
            )
    return history, holdout


def collect_recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    recommendations = defaultdict(list)
    for email, rank, type_name in collect_sorted_tuples(
        models.booking_recommendations(spark, data_dir)
    ):
        recommendations[email].append(type_name)
        assert rank == len(recommendations[email])
    return recommendations


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_dir):
    (history, holdout), recommendations = booked_types(
        large_dir
    ), collect_recommendations(spark, large_dir)
    customer_counts = Counter(name for booked in history.values() for name in booked)
    by_popularity = sorted(
        customer_counts, key=lambda name: (-customer_counts[name], name)
    )
    baseline = {
        email: [name for name in by_popularity if name not in history[email]][:3]
        for email in history
    }

    def count_hits(recommended: dict[str, list[str]]) -> int:
        return sum(
            bool(holdout[email].intersection(recommended[email])) for email in history
        )

    assert count_hits(recommendations) > count_hits(baseline)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recommends_up_to_three_unbooked_types_per_customer(
    request, spark, either_way, folder
):
    path = request.getfixturevalue(folder)
    (history, _), recommendations = booked_types(path), collect_recommendations(
        spark, path
    )
    known_types = set().union(*history.values())
    assert set(recommendations) <= set(history)
    for email, booked in history.items():
        assert set(recommendations[email]) <= known_types - booked
        assert (
            len(recommendations[email])
            == len(set(recommendations[email]))
            == min(3, len(known_types - booked))
        )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_segmentation_converges_to_compact_clusters(request, spark, folder):
    rows = collect_records(
        models.customer_segments(spark, request.getfixturevalue(folder))
    )
    features = np.array(
        [
            [r["idle_days"], np.log1p(r["order_count"]), np.log1p(float(r["spend"]))]
            for r in rows
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([r["segment"] for r in rows])
    assert set(segments) == set(range(5))
    assert features[:, 0].min() == 0
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.35 * (points**2).sum()


@pytest.mark.parametrize(
    ("query", "hindsight"),
    [
        (models.renewal_model, ["renewed"]),
        (models.booking_demand_forecast, ["actual"]),
        (models.booking_recommendations, []),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_dir, past_dir, query, hindsight
):
    assert collect_sorted_tuples(
        query(spark, small_dir).drop(*hindsight)
    ) == collect_sorted_tuples(query(spark, past_dir).drop(*hindsight))


def test_later_events_and_versions_do_not_leak_into_cancellation_predictions(
    spark, small_dir, past_dir, tmp_path
):
    as_booked_dir = write_tables(
        tmp_path,
        appointments=run_duckdb_query(small_dir, FIRST_VERSIONS_SQL),
        schedule_hooks=run_duckdb_query(past_dir, "FROM schedule_hooks"),
    )
    full_history_df, as_booked_df = (
        models.cancellation_model(spark, path) for path in (small_dir, as_booked_dir)
    )
    assert collect_sorted_tuples(
        full_history_df.drop("canceled")
    ) == collect_sorted_tuples(as_booked_df.drop("canceled"))


@pytest.mark.parametrize(
    "query",
    [models.renewal_model, models.booking_demand_forecast, models.customer_segments],
)
def test_edge_case_rows_get_non_negative_predictions(spark, odd_dir, query):
    predictions = [row[-1] for row in collect_sorted_tuples(query(spark, odd_dir))]
    assert predictions and all(prediction >= 0 for prediction in predictions)


def test_predictions_fall_back_to_defaults_with_insufficient_training_data(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        appointments=[appointment("1", datetime=None)],
        order_docs=[order("1")],
    )
    assert collect_sorted_tuples(
        models.cancellation_model(spark, data_dir, year=2023), "cancel_probability"
    ) == [(0.5,)]
    assert collect_sorted_tuples(
        models.customer_segments(spark, data_dir), "idle_days", "segment"
    ) == [(0, 0)]
