"""Index of all values in each year's memberships report, for point lookups by email address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slipway.plans.bookings.member_status import (
    build_member_lookup,
    with_status_from_lookup,
)
from slipway.sinks.bucketed import BucketedTable
from slipway.sinks.tables import BY_YEAR
from slipway.sources.schemas import INT, TEXT, record

_INDEX_SCHEMA = record(email=TEXT, report_year=INT)


class MemberIndex:
    """Distinct report cell values, partitioned by hash bucket and year. Written once per refresh, read per batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BucketedTable(spark, path, _INDEX_SCHEMA.names, BY_YEAR)

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self.table.buckets() is not None

    def refresh(self, memberships: DataFrame, year: int | None = None) -> None:
        """Index the all-years memberships report. If the index exists and `year` is given, rewrite only that year."""
        self.table.recover()
        if year is None or not self.exists():
            self.table.replace(build_member_lookup(memberships))
        else:
            self.table.replace(
                build_member_lookup(memberships.filter(col("report_year") == year)),
                f"report_year={year}",
            )

    def with_status(self, df: DataFrame, row_count: int | None = None) -> DataFrame:
        """Add `member_status`, as of the latest refresh, to stored rows with `email` and `report_year`."""
        lookup_df = self.table.candidates(
            _INDEX_SCHEMA, df.select(*_INDEX_SCHEMA.names).dropna(), row_count
        )
        return with_status_from_lookup(df, lookup_df, row_count)
