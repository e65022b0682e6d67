"""Incrementally maintain the memberships reports for all years from a stream of order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.plans.current import get_current_orders
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import MEMBERSHIP_COLUMNS, on_memberships_report
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.scratch import materialize
from slipway.sinks.tables import BY_YEAR
from slipway.sources.schemas import INT, TEXT, record
from slipway.streaming.base import start_foreach_batch

_REPORT_SCHEMA = record(
    order_id=TEXT, report_year=INT, **dict.fromkeys(MEMBERSHIP_COLUMNS, TEXT)
)


class CurrentMemberships:
    """Tracks each order's latest version, which may move it to another year's report or remove it.

    Spark's state store holds the latest version per order, so a late-arriving older version
    has no effect, and a micro-batch needs no lookup in the table.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, catalog: Catalog = DEFAULT_CATALOG
    ) -> None:
        self.spark = spark
        self.catalog = catalog
        self.table = BucketedTable(spark, output_dir, ["order_id"], BY_YEAR)

    def start(
        self,
        order_docs: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over order versions."""
        report_row = when(
            on_memberships_report(None), struct("report_year", *MEMBERSHIP_COLUMNS)
        )
        latest_df = get_current_orders(
            enrich_orders(order_docs, self.catalog), report_row.alias("row")
        )
        return start_foreach_batch(
            latest_df,
            self.apply_batch,
            checkpoint_dir,
            trigger_interval,
            output_mode="update",
        )

    def apply_batch(self, latest_df: DataFrame, _batch_id: int) -> None:
        """Upsert the `row` of each order in the micro-batch, or delete the order if `row` is null."""
        # Adaptive query execution is disabled in a stateful query's session, but the write needs it.
        latest_df = materialize(latest_df, self.spark)
        is_on_report = col("row").isNotNull()
        upserts_df = latest_df.filter(is_on_report).select("order_id", "row.*")
        self.table.merge(upserts_df, replacing=latest_df.filter(~is_on_report))

    def read(self) -> DataFrame:
        """Return one row per order that appears on any year's report."""
        return self.table.read(_REPORT_SCHEMA)
