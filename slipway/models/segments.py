"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from slipway.functions.money import parse_amount, total
from slipway.functions.text import is_filled
from slipway.plans.current import get_current_orders
from slipway.sinks.scratch import materialize

DEFAULT_NUM_SEGMENTS = 5
_SEED = 7
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def segment_customers(
    order_docs: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Return each customer's order count, spend, days since their last order and k-means `segment`.

    Order count and spend are log-transformed, and all three features are standardised, so that neither
    outliers such as the front desk nor differences in feature scale dominate the clustering.
    """
    orders = get_current_orders(
        order_docs,
        col("customer_email").alias("email"),
        unix_date(col("created_on").cast("date")).alias("day"),
        parse_amount(col("grand_total")).alias("total"),
    )
    customers = materialize(
        orders.filter(is_filled(col("email")))
        .groupBy("email")
        .agg(
            count("*").alias("order_count"),
            total(col("total")).alias("spend"),
            F.max("day").alias("last_day"),
        )
        .sortWithinPartitions("email")
    )
    features = [
        -col("last_day"),
        log1p("order_count"),
        log1p(greatest("spend", lit(0))),
    ]
    latest_day, *feature_stats = customers.agg(
        F.max("last_day"),
        *(struct(avg(feature), stddev_pop(feature)) for feature in features),
    ).first()
    customer_rfm = customers.withColumn(
        "idle_days", lit(latest_day).cast("int") - col("last_day")
    )
    if not any(stddev for _, stddev in feature_stats):
        return customer_rfm.drop("last_day").withColumn("segment", lit(0))

    scaled_features = array(
        *(
            (feature - mean) / (stddev or 1)
            for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        )
    )
    training_data = customer_rfm.withColumn(
        "features", array_to_vector(scaled_features)
    )
    k_means = KMeans(
        k=num_segments,
        seed=_SEED,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    return (
        k_means.fit(training_data).transform(training_data).drop("last_day", "features")
    )
