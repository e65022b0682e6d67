"""Logistic regression that returns the fitted model as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    struct,
)

from slipway.sinks.scratch import materialize_with_metric

_REG_PARAM = 0.01
# Task completion order affects the last digits of the coefficients, so round to a reproducible precision.
_COEFFICIENT_DIGITS = 6


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return a probability expression for any row with the same features.

    Null features are treated as 0. Fitting takes a few passes over the examples. If they don't
    contain both classes, no model can be fitted and the Laplace-smoothed positive rate is returned.
    """
    feature_cols = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    training_data, (row_count, positive_count) = materialize_with_metric(
        examples.select(
            array(*feature_cols).alias("features"), label.cast("double").alias("label")
        ),
        struct(count("*"), count_if(col("label") == 1)),
    )
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = GeneralizedLinearRegression(family="binomial", regParam=_REG_PARAM).fit(
        training_data.withColumn("features", array_to_vector(col("features")))
    )
    log_odds = lit(round(model.intercept, _COEFFICIENT_DIGITS))
    for weight, feature_col in zip(
        model.coefficients.toArray().tolist(), feature_cols, strict=True
    ):
        log_odds += round(weight, _COEFFICIENT_DIGITS) * feature_col
    return 1 / (1 + exp(-log_odds))
