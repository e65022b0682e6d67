from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slipway.queries import get_all_queries
from tests.support import Record, collect_sorted_tuples, write_tables


@pytest.fixture
def example(spark: SparkSession, tmp_path: Path) -> Callable:
    """Return a factory that writes input tables and builds a query runner. Decimals are returned as strings."""

    def make_query_runner(**tables: list[Record]) -> Callable[..., list[tuple]]:
        data_dir = write_tables(tmp_path, **tables)

        def run_query(query_name: str, *columns: str) -> list[tuple]:
            rows = collect_sorted_tuples(
                get_all_queries()[query_name](spark, data_dir), *columns
            )
            formatted_rows = [
                tuple(
                    f"{value}" if isinstance(value, Decimal) else value for value in row
                )
                for row in rows
            ]
            return sorted(
                formatted_rows,
                key=lambda row: [(value is None, value) for value in row],
            )

        return run_query

    return make_query_runner
