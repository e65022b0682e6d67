"""Plain Parquet tables, hash-partitioned by key so that accessing a few keys only touches a few small partitions."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from slipway.operators.prefilter import MOST_LISTED_KEYS, prefilter
from slipway.sinks import folders
from slipway.sinks.partitions import create_empty_df, partition_path, swap_partitions
from slipway.sinks.scratch import materialize, release
from slipway.sinks.tables import PartitionedTable

BUCKET_BYTES_SETTING = "spark.slipway.bucketBytes"
MIN_BUCKETS_SETTING = "spark.slipway.minBuckets"
DEFAULT_BUCKET_BYTES = 32 << 20
MOST_APPENDED_FILES = 64
# Files are sorted by key, so a point lookup reads one Parquet page of this many rows.
_PAGE_ROW_LIMIT = 2_000
_BUCKET_COUNT_PREFIX = "buckets="
_IS_ADDED = "_is_added"


class BucketedTable(PartitionedTable):
    """A table stored as `buckets=<n>/bucket=<b>/<layout>`, where b is the hash of the first key column modulo n.

    The files contain exactly the current rows, so any Parquet reader can read the directory directly. Updates
    rewrite only the affected partitions. Keys need not be unique, and key comparisons are null-safe.

    Once the buckets reach twice the session's target size, the table is rewritten with more buckets. An empty
    table has no buckets, only a file that preserves its schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        layout: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, layout)
        self.key = list(key)

    def buckets(self) -> int | None:
        """Return the number of buckets, or None if the table has never been written."""
        dir_names = self._top_folders()
        if len(dir_names) > 1 or not all(
            name.startswith(_BUCKET_COUNT_PREFIX) for name in dir_names
        ):
            raise FileExistsError(
                f"{self.path} holds something other than a bucketed table."
            )
        return (
            int(dir_names[0].removeprefix(_BUCKET_COUNT_PREFIX)) if dir_names else None
        )

    def read(
        self, schema: StructType | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. If given, `among` filters on the leading key columns and prunes the buckets scanned."""
        num_buckets = self.buckets()
        schema = schema or self._written_schema()
        if among is None:
            return self._read_folders(
                [f"{_BUCKET_COUNT_PREFIX}{num_buckets}"] if num_buckets else [], schema
            )
        return _filter_by_keys(
            self.candidates(schema, among), _cast_keys(among, schema), "left_semi"
        )

    def candidates(
        self, schema: StructType, among: DataFrame, max_keys: int | None = None
    ) -> DataFrame:
        """Like `read`, but may include other rows from the same buckets, so callers must apply an exact join.

        Small key sets are pushed down to the scan to skip Parquet pages. Given `max_keys`, an upper bound on the
        number of keys, larger sets are still used to prefilter rows before any shuffle.
        """
        if not (num_buckets := self.buckets()):
            return create_empty_df(self.spark, schema)
        keys = _cast_keys(among, schema)
        key_col = self.key[0]
        bucketed_keys = keys.select(key_col, self._bucket(num_buckets).alias("_bucket"))

        def read_buckets(ids: Iterable[int]) -> DataFrame:
            return self._read_existing(
                {f"{_BUCKET_COUNT_PREFIX}{num_buckets}/bucket={i}" for i in ids}, schema
            )

        try_pushdown = max_keys is None or max_keys <= MOST_LISTED_KEYS
        if (
            try_pushdown
            and len(key_rows := bucketed_keys.take(MOST_LISTED_KEYS + 1))
            <= MOST_LISTED_KEYS
        ):
            df = read_buckets(bucket_id for _, bucket_id in key_rows)
            values = {value for value, _ in key_rows}
            return (
                df.filter(col(key_col).isin(values))
                if all(map(_is_safe_filter_literal, values))
                else df
            )
        df = read_buckets(
            [0]
            if num_buckets == 1
            else (
                row[0] for row in bucketed_keys.select("_bucket").distinct().collect()
            )
        )
        return prefilter(df, keys, keys.columns, max_keys) if max_keys else df

    def merge(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Upsert `df`: delete existing rows whose key is in `df` or `replacing`, then insert `df`. Idempotent."""
        self.recover()
        if not (num_buckets := self.buckets()):
            return self.replace(df)
        changes_df = df.withColumn(_IS_ADDED, lit(True))
        if replacing is not None:
            changes_df = changes_df.unionByName(
                replacing.select(*self.key), allowMissingColumns=True
            )
        changes_df = materialize(changes_df, self.spark)
        upserts_df = changes_df.filter(_IS_ADDED).select(*df.columns)
        keys = changes_df.select(*self.key)

        affected_df = self._placed(
            upserts_df.union(self.read(df.schema, among=keys)), num_buckets
        )
        partitions = (
            affected_df.select(partition_path("bucket", *self.layout))
            .distinct()
            .collect()
        )
        if affected_paths := [
            f"{_BUCKET_COUNT_PREFIX}{num_buckets}/{partition}"
            for (partition,) in partitions
        ]:
            unchanged_df = _filter_by_keys(
                self._read_existing(affected_paths, df.schema), keys, "left_anti"
            )
            swap_partitions(
                self.spark,
                self.path,
                self._staged(unchanged_df.union(upserts_df), num_buckets),
                affected_paths,
            )
            self._refit(df.schema)
        release(changes_df)

    def replace(self, df: DataFrame, partition: str | None = None) -> None:
        """Make the rows the table's content, or that of one `partition` of the layout such as 'report_year=2024'."""
        self.recover()
        num_buckets = self.buckets()
        if num_buckets and partition:
            affected_paths = [
                f"{_BUCKET_COUNT_PREFIX}{num_buckets}/bucket={i}/{partition}"
                for i in range(num_buckets)
            ]
            swap_partitions(
                self.spark, self.path, self._staged(df, num_buckets), affected_paths
            )
        else:
            self._rewrite(df, num_buckets or self._buckets_for(0))
        self._refit(df.schema)

    def append(self, df: DataFrame) -> None:
        """Append a file to each affected bucket without reading existing data.

        Not idempotent, so use it only for tables that tolerate duplicate rows. The table is compacted when a
        bucket accumulates too many files, which adds a constant amortized cost per file.
        """
        self.recover()
        if not (num_buckets := self.buckets()):
            return self.replace(df)
        self._writer(df, num_buckets).mode("append").parquet(
            f"{self.path}/{_BUCKET_COUNT_PREFIX}{num_buckets}"
        )
        self._refit(df.schema, MOST_APPENDED_FILES)

    def _refit(self, schema: StructType, max_files: float = math.inf) -> None:
        """Rebucket or compact the table if needed. Buckets grow evenly, so checking one is usually enough."""
        num_buckets = self.buckets()
        if num_buckets is None:
            return self._rewrite(create_empty_df(self.spark, schema), 1)
        data_dir = f"{self.path}/{_BUCKET_COUNT_PREFIX}{num_buckets}"
        fill_ratio = (
            folders.size(self.spark, f"{data_dir}/bucket=0") / self._bucket_bytes()
        )
        needs_compaction = folders.count_files(
            self.spark, f"{data_dir}/bucket=0"
        ) > max_files * max(fill_ratio, 1)
        if needs_compaction or fill_ratio > 2:
            required_buckets = self._buckets_for(folders.size(self.spark, data_dir))
            if needs_compaction or required_buckets >= 2 * num_buckets:
                self._rewrite(self.read(schema), max(required_buckets, num_buckets))

    def _rewrite(self, df: DataFrame, num_buckets: int) -> None:
        staging_dir = self._staged(df, num_buckets)
        if not folders.list_visible_children(
            self.spark, f"{staging_dir}/{_BUCKET_COUNT_PREFIX}{num_buckets}"
        ):
            num_buckets = 0
            create_empty_df(self.spark, df.schema).write.parquet(
                f"{staging_dir}/{_BUCKET_COUNT_PREFIX}0"
            )
        swap_partitions(
            self.spark,
            self.path,
            staging_dir,
            {f"{_BUCKET_COUNT_PREFIX}{num_buckets}", *self._top_folders()},
        )

    def _staged(self, df: DataFrame, num_buckets: int) -> str:
        staging_dir = self._stage()
        self._writer(df, num_buckets).parquet(
            f"{staging_dir}/{_BUCKET_COUNT_PREFIX}{num_buckets}"
        )
        return staging_dir

    def _writer(self, df: DataFrame, num_buckets: int) -> DataFrameWriter:
        partition_cols = ["bucket", *self.layout]
        # Rebalancing writes few files per partition while still splitting a hot key's bucket across many tasks.
        sorted_df = (
            self._placed(df, num_buckets)
            .hint("rebalance", *partition_cols)
            .sortWithinPartitions(*partition_cols, self.key[0])
        )
        return sorted_df.write.partitionBy(*partition_cols).option(
            "parquet.page.row.count.limit", _PAGE_ROW_LIMIT
        )

    def _placed(self, df: DataFrame, num_buckets: int) -> DataFrame:
        return self._with_layout(df).withColumn("bucket", self._bucket(num_buckets))

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), num_buckets).cast("int")

    def _read_existing(
        self, partitions: Iterable[str], schema: StructType
    ) -> DataFrame:
        existing_paths = [
            path
            for path in partitions
            if folders.exists(self.spark, f"{self.path}/{path}")
        ]
        return self._read_folders(existing_paths, schema)

    def _buckets_for(self, size: int) -> int:
        return max(
            math.ceil(size / self._bucket_bytes()),
            int(self.spark.conf.get(MIN_BUCKETS_SETTING, "1")),
            1,
        )

    def _bucket_bytes(self) -> int:
        return int(self.spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))


def _cast_keys(keys: DataFrame, schema: StructType) -> DataFrame:
    """Cast the keys to the table's column types, since the hash depends on the data type."""
    return keys.select(
        *(col(name).cast(schema[name].dataType) for name in keys.columns)
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame, join_type: str) -> DataFrame:
    """Semi-join or anti-join on all columns of `keys`, wrapped in a struct to make the comparison null-safe."""
    join_key = struct(*keys.columns)
    return df.join(
        keys.distinct().select(join_key.alias("_key")),
        join_key == col("_key"),
        join_type,
    )


def _is_safe_filter_literal(value: object) -> bool:
    """Return whether a collected key reliably matches as a literal. Nulls, timestamps and undecodable text may not."""
    return isinstance(value, int) or (
        isinstance(value, str) and "\N{REPLACEMENT CHARACTER}" not in value
    )
