"""Detect orders that aren't paid within a day from the order and payment streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from slipway.functions.logic import any_of
from slipway.functions.money import PRICE_TYPE, parse_amount
from slipway.plans.finance.reconciliation import has_valid_payment
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.scratch import materialize
from slipway.sources.schemas import TEXT, TIME, record
from slipway.streaming.base import start_foreach_batch

_GRACE_PERIOD = timedelta(days=1)
_FACT_KEY = ["order_id", "payment_day"]
_UNPAID_SCHEMA = record(
    order_id=TEXT,
    order_number=TEXT,
    created_on=TIME,
    customer_email=TEXT,
    grand_total=PRICE_TYPE,
)


class UnpaidOrders:
    """Lists an order as unpaid on arrival and removes it once a payment within the grace period arrives.

    A stream-stream join would need a watermark and so drop late rows. This job stores aggregated facts
    instead: each order's earliest version, and its first and last payment of each calendar day.
    The grace period spans the end of one day and the start of the next, so it contains a payment if and
    only if it contains one of those. Facts are min/max aggregates, so duplicates don't affect them.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.facts = BucketedTable(spark, f"{output_dir}/facts", _FACT_KEY)
        self.unpaid = BucketedTable(spark, f"{output_dir}/unpaid", ["order_id"])

    def start(
        self,
        order_docs: DataFrame,
        payment_docs: DataFrame,
        checkpoint_dir: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query over order versions and payment versions."""
        return start_foreach_batch(
            build_order_payment_facts(order_docs, payment_docs),
            self.apply_batch,
            checkpoint_dir,
            trigger_interval,
        )

    def apply_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Merge one micro-batch from `build_order_payment_facts` and re-evaluate the affected orders."""
        self.facts.recover()
        new_facts_df = materialize(_aggregate_facts(batch_df))
        affected_ids_df = new_facts_df.select("order_id")
        facts_df = materialize(
            _aggregate_facts(
                new_facts_df.unionByName(
                    self.facts.read(new_facts_df.schema, among=affected_ids_df)
                )
            )
        )
        run_in_parallel(
            self.spark,
            lambda: self.facts.merge(facts_df),
            lambda: self.unpaid.merge(
                _find_unpaid_orders(facts_df), replacing=affected_ids_df
            ),
        )

    def read(self) -> DataFrame:
        """Return orders with no on-time payment, including those still within their grace period."""
        return self.unpaid.read(_UNPAID_SCHEMA)


def build_order_payment_facts(
    order_docs: DataFrame, payment_docs: DataFrame
) -> DataFrame:
    """Union order versions and valid payments into fact rows. Order rows have a null `payment_day`."""
    version = struct(
        "modified_on",
        "order_number",
        "created_on",
        "customer_email",
        parse_amount(col("grand_total"), PRICE_TYPE).alias("grand_total"),
    )
    payments_df = payment_docs.filter(
        has_valid_payment() & col("sales_order_id").isNotNull()
    ).select(
        col("sales_order_id").alias("order_id"),
        col("created_on").cast("date").alias("payment_day"),
        col("created_on").alias("first_paid"),
        col("created_on").alias("last_paid"),
    )
    orders_df = order_docs.select("order_id", version.alias("version"))
    return orders_df.unionByName(payments_df, allowMissingColumns=True)


def _aggregate_facts(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy(*_FACT_KEY).agg(
        F.min("version").alias("version"),
        F.min("first_paid").alias("first_paid"),
        F.max("last_paid").alias("last_paid"),
    )


def _find_unpaid_orders(facts_df: DataFrame) -> DataFrame:
    """Return the unpaid orders. `facts_df` must hold all facts for its orders, at most one per order and day."""
    created_on = col("version.created_on")
    is_paid_on_time = any_of(
        col(name).between(created_on, created_on + lit(_GRACE_PERIOD))
        for name in ("first_paid", "last_paid")
    )
    return (
        facts_df.withColumn(
            "version", F.min("version").over(Window.partitionBy("order_id"))
        )
        .groupBy("order_id", "version")
        .agg(count_if(is_paid_on_time).alias("timely"))
        .filter((col("version.grand_total") > 0) & (col("timely") == 0))
        .select("order_id", *(f"version.{name}" for name in _UNPAID_SCHEMA.names[1:]))
    )
