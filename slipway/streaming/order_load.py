"""Streaming ingestion of order webhooks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from slipway.jobs.line_table import LineTable
from slipway.jobs.order_load import LOADED_LINES_SCHEMA, load_deliveries
from slipway.sinks import folders
from slipway.sinks.scratch import scratch_scope
from slipway.sinks.tables import AppendTable
from slipway.sources.schemas import ORDER_HOOKS
from slipway.streaming.base import repeat, start_foreach_batch


class OrderLoader:
    """Inserts each order line exactly once, processing webhook deliveries in arrival order.

    Files can land out of order, and inserted lines are never retracted. Micro-batches therefore only
    buffer deliveries, which are loaded together once the stream has read all available files.
    A delivery that lands after a later, conflicting one has been loaded is rejected as `landed_late`.
    """

    def __init__(self, table: LineTable, quarantine: AppendTable) -> None:
        self.spark = table.spark
        self.table = table
        self.quarantine = quarantine
        self._waiting_room = f"{table.path}/_waiting/batches"

    def run(
        self,
        order_hooks: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> None:
        """Run `catch_up` once, or indefinitely at an interval such as '1 minute'."""
        repeat(
            self.spark,
            lambda: self.catch_up(order_hooks, checkpoint_dir),
            trigger_interval,
        )

    def catch_up(self, order_hooks: DataFrame, checkpoint_dir: str) -> None:
        """Buffer all order deliveries available since the checkpoint, then load them."""
        start_foreach_batch(
            order_hooks, self.apply_batch, checkpoint_dir
        ).awaitTermination()
        self._serve()

    def apply_batch(self, order_hooks: DataFrame, batch_id: int) -> None:
        """Buffer one micro-batch, skipping a replay of a batch that is already buffered."""
        batch_path = f"{self._waiting_room}/{batch_id}"
        if not folders.exists(self.spark, batch_path):
            staging_path = folders.generate_unique_path(self.table.path, "_staged")
            order_hooks.write.parquet(staging_path)
            folders.publish(self.spark, staging_path, batch_path)

    def read(self) -> DataFrame:
        """Return the order lines inserted from webhook deliveries."""
        return self.table.read(LOADED_LINES_SCHEMA).dropna(subset="delivery_id")

    def _serve(self) -> None:
        """Load and remove the buffered batches. Deliveries are tracked by ID, so retries are idempotent."""
        buffer_dir = self._waiting_room
        batch_paths = [
            f"{buffer_dir}/{name}"
            for name in folders.list_children(self.spark, buffer_dir)
        ]
        if not batch_paths:
            return
        buffered_df = self.spark.read.schema(ORDER_HOOKS).parquet(*batch_paths)
        with scratch_scope():
            load_deliveries(buffered_df, self.table, self.quarantine)
        for batch_path in batch_paths:
            folders.retire(self.spark, batch_path, self.table.path)
