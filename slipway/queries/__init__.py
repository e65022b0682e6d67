"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that wrap a job write to a scratch directory and return the stored output, so they can be
used as a dry run. To persist the output, use `slipway.jobs`, `slipway.streaming` or the CLI.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from slipway.queries import bookings, finance, ingest, members, models, shop, streams


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (shop, ingest, bookings, finance, members, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
