"""Flat table of order lines, indexed by line id."""

from __future__ import annotations

from pyspark.sql import SparkSession

from slipway.plans.ingest.line_load import PROVENANCE_SCHEMA
from slipway.sinks.indexed import IndexedTable


class LineTable(IndexedTable):
    """Order line table whose `holders` lookup returns each line's `id`, source `delivery_id` and `received_at`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "line_ids", PROVENANCE_SCHEMA)
