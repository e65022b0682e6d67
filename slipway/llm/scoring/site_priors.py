"""Estimate site-level priors with a hierarchical beta-binomial model over corpus, host and path.

Each host's defect rate is shrunk toward the corpus rate, and each path's rate toward its host's. The prior
strength is estimated from the data: the less sites vary beyond sampling noise, the stronger the shrinkage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
)

from slipway.sinks.scratch import materialize

# Minimum and maximum prior strength, as an equivalent number of documents.
_STRENGTH_RANGE = (2.0, 1e6)


def url_host(url: Column) -> Column:
    """Return the lowercase host without a leading `www.`, or null if the URL cannot be parsed."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_path(url: Column) -> Column:
    """Return the first directory in the URL path, or an empty string for a root-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def with_site_priors(scored: DataFrame, prob_cols: Sequence[str]) -> DataFrame:
    """Add the posterior means `<name>_host_rate` and `<name>_path_rate` for each probability column.

    `scored` must be materialized and have non-null `host` and `path` keys, with no path key shared between
    hosts. Rates are leave-one-out so that a row's own evidence is not counted twice. Sites are aggregated
    map-side before any shuffle, and Spark splits skewed partitions in the single join back to the rows.
    """
    paths = materialize(
        scored.groupBy("host", "path").agg(
            count("*").alias("path_docs"),
            *(F.sum(name).alias(f"{name}_path_sum") for name in prob_cols),
        )
    )
    hosts = materialize(
        paths.groupBy("host").agg(
            F.sum("path_docs").alias("host_docs"),
            *(
                F.sum(f"{name}_path_sum").alias(f"{name}_host_sum")
                for name in prob_cols
            ),
        )
    )
    sites = materialize(paths.join(hosts, "host"))
    doc_count, *sums = hosts.agg(
        F.sum("host_docs"), *(F.sum(f"{name}_host_sum") for name in prob_cols)
    ).first()

    rates = {}
    host_docs = col("host_docs")
    path_docs = col("path_docs")
    for name, total in zip(prob_cols, sums, strict=True):
        host_sum = col(f"{name}_host_sum")
        path_sum = col(f"{name}_path_sum")
        corpus_rate = lit(((total or 0) + 0.5) / ((doc_count or 0) + 1))
        host_strength = _estimate_prior_strength(
            hosts, host_sum, host_docs, corpus_rate, lit(doc_count or 1)
        )
        path_strength = _estimate_prior_strength(
            sites, path_sum, path_docs, host_sum / host_docs, host_docs
        )
        sibling_count = path_docs - 1
        sibling_sum = path_sum - col(name)
        # Downweight the row's own path so that it adds at most `path_strength` documents to the host estimate.
        path_weight = path_strength / (sibling_count + path_strength)
        host_rate = _smoothed_rate(
            host_sum - path_sum + path_weight * sibling_sum,
            host_docs - path_docs + path_weight * sibling_count,
            corpus_rate,
            host_strength,
        )
        rates[f"{name}_host_rate"] = host_rate
        rates[f"{name}_path_rate"] = _smoothed_rate(
            sibling_sum, sibling_count, host_rate, path_strength
        )
    return (
        scored.join(sites, ["host", "path"])
        .withColumns(rates)
        .select(*scored.columns, *rates)
    )


def _smoothed_rate(
    total: Column, doc_count: Column, prior_rate: Column, strength: float
) -> Column:
    return (total + strength * prior_rate) / (doc_count + strength)


def _estimate_prior_strength(
    groups: DataFrame,
    total: Column,
    doc_count: Column,
    parent_rate: Column,
    parent_doc_count: Column,
) -> float:
    """Estimate the prior strength, as an equivalent number of documents, by the method of moments.

    Under a beta prior of strength `s`, the variance of group rates around the parent rate exceeds the
    sampling variance by `1 / (s + 1)` times a known factor (Kleinman, 1973).
    """
    sampling_var = parent_rate * (1 - parent_rate) * (1 - doc_count / parent_doc_count)
    observed_var = doc_count * (total / doc_count - parent_rate) ** 2
    excess, scale = groups.agg(
        F.sum(observed_var - sampling_var), F.sum(sampling_var * (doc_count - 1))
    ).first()
    min_strength, max_strength = _STRENGTH_RANGE
    if not scale or excess <= 0:
        return max_strength
    return min(max(scale / excess - 1, min_strength), max_strength)
