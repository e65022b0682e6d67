"""Tests comparing each query with its reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from slipway.operators.skew import HOT_KEY_ROWS_CONF
from slipway.queries import get_all_queries
from slipway.queries.definitions import has_sql_definition, build_query_sql
from tests.support import Record, assert_same_rows, run_duckdb_query, collect_records

QUERIES = get_all_queries()
DATA_DIR_FIXTURES = ("small_dir", "odd_dir", "empty_dir")


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Run the selected queries in a thread pool, splitting hot keys on the edge-case tables."""
    skew_session = spark.newSession()
    skew_session.conf.set(HOT_KEY_ROWS_CONF, "15")

    def run_query(session: SparkSession, name: str, path: str) -> list[Record]:
        return collect_records(QUERIES[name](session, path))

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query,
            skew_session if case["folder"] == "odd_dir" else spark,
            case["name"],
            request.getfixturevalue(case["folder"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_reference_sql(request, results, name, folder):
    expected = run_duckdb_query(request.getfixturevalue(folder), build_query_sql(name))
    assert expected or folder == "empty_dir", "the comparison would prove nothing"
    assert_same_rows(results[name, folder].result(), expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not has_sql_definition(name)]
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_without_reference_sql_returns_no_data_for_empty_tables(
    results, name, folder
):
    assert not any(
        value for row in results[name, folder].result() for value in row.values()
    )
