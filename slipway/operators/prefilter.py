"""Join prefiltering, to avoid shuffling a large table when only a few of its keys are needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Each row is broadcast as an 8-byte hash, regardless of key length.
MOST_BROADCAST_ROWS = 1_000_000
MOST_LISTED_KEYS = 200


def prefilter(
    table: DataFrame, keys_df: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Filter `table` to a superset of the rows matching `keys_df`. An exact join must follow.

    If `keys_df` is small, as in a micro-batch, the table is filtered as it is scanned. Very few keys are
    pushed down as an IN predicate, so the scan can skip row groups. If it is large, no filter is applied.
    """
    if row_count > MOST_BROADCAST_ROWS:
        return table
    if row_count <= MOST_LISTED_KEYS and len(key) == 1:
        return table.filter(
            col(key[0]).isin({value for (value,) in keys_df.select(*key).collect()})
        )
    key_hashes = broadcast(keys_df.select(xxhash64(*key).alias("_wanted")))
    return table.join(key_hashes, xxhash64(*key) == col("_wanted"), "left_semi")
