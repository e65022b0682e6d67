"""Prefix filtering: bucket sets by their rarest shingles when many dissimilar documents share LSH bands.

Pages built from one template share most of their shingles, so they collide in many buckets. Under any global
shingle ordering, however, the prefixes of two similar sets must overlap (Xiao, Wang, Lin and Yu, "Efficient
similarity joins for near duplicate detection", 2008). Ordering rarest first puts page-specific content in the
prefix. The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from slipway.llm.support.arrays import get_parent_indices, get_text_buffers
from slipway.llm.support.sizing import broadcast_if_small
from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize_with_metric, release

_PROBE_ONLY_LABEL = -(2**63)
_ROUNDING_TOLERANCE = 1e-6


def build_prefix_buckets(
    shingle_sets: DataFrame, threshold: float
) -> tuple[DataFrame, int]:
    """Return prefix bucket members for `tiles`, and an upper bound on their count.

    The input has `id`, `weight`, `label` and `shingles` columns. Any two sets with different labels and a
    similarity of at least `threshold` form a candidate pair in some bucket.
    """
    shingles, shingle_count = materialize_with_metric(_explode_shingles(shingle_sets))
    doc_frequencies = (
        shingles.groupBy("bucket")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    # The suffix starting at the first shingle shared by two similar sets must contain their entire overlap.
    suffix_length = row_number().over(
        Window.partitionBy("id", "set").orderBy(desc("holders"), "bucket")
    )
    members, member_count = materialize_with_metric(
        salted_join(
            shingles, doc_frequencies, ["bucket"], "inner", row_count=shingle_count
        )
        .withColumn("from_here", suffix_length)
        .filter(_is_in_prefix(threshold))
        .select(
            "bucket",
            "id",
            "weight",
            "label",
            _is_in_prefix(2 * threshold / (1 + threshold)).alias("may_be_smaller"),
        )
    )
    release(shingles)
    return _merge_probe_only_labels(members), member_count


def _is_in_prefix(min_fraction: float) -> Column:
    """Check whether a shingle and the more frequent ones after it make up at least `min_fraction` of their set."""
    return col("from_here") >= min_fraction * col("size") - _ROUNDING_TOLERANCE


def _merge_probe_only_labels(members: DataFrame) -> DataFrame:
    """Give probe-only members a shared label in buckets where they outweigh every label group.

    Probe-only members can't be the smaller set of a pair, so, like members with the same label, they needn't
    be compared with each other. Tiles skip comparisons only within the largest such group in a bucket.
    """
    probe_only_weight = when(~col("may_be_smaller"), col("weight"))
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum("weight").alias("weight"), F.sum(probe_only_weight).alias("outside")
    )
    buckets = label_weights.groupBy("bucket").agg(
        (F.sum("outside") > F.max("weight")).alias("is_mostly_outside")
    )
    buckets_to_relabel = broadcast_if_small(
        *materialize_with_metric(buckets.filter("is_mostly_outside"))
    )
    label = when(
        col("is_mostly_outside") & probe_only_weight.isNotNull(), _PROBE_ONLY_LABEL
    ).otherwise(col("label"))
    return members.join(buckets_to_relabel, "bucket", "left").select(
        "bucket", "id", "weight", label.alias("label")
    )


def _explode_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per shingle, as `bucket`, with its set's `size`. `set` distinguishes sets that share an ID."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                batch_slice = batch.slice(start, 256)
                data, offsets = get_text_buffers(batch_slice["shingles"])
                row_indices = get_parent_indices(offsets // 8)
                repeated_rows = batch_slice.drop_columns("shingles").take(row_indices)
                yield repeated_rows.append_column(
                    "bucket", pa.array(data.view(np.int64))
                )

    set_size = (octet_length("shingles") / 8).cast("long").alias("size")
    annotated_sets = shingle_sets.select(
        "id", "weight", "label", xxhash64("shingles").alias("set"), set_size, "shingles"
    )
    return annotated_sets.mapInArrow(
        explode_batches,
        "id long, weight long, label long, set long, size long, bucket long",
    )
