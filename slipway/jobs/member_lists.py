"""Member lists for a renewal campaign. Each worksheet is a separate table at `<output_dir>/<title>`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.plans.members.cohorts import (
    COHORT_COLUMNS,
    LAPSED_SHEET,
    build_campaign_lists,
    build_cohort_lists,
    get_cohort_members,
)
from slipway.plans.shop.fold import enrich_orders
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.scratch import cached
from slipway.sinks.tables import SnapshotTable


def write_cohort_lists(
    order_docs: DataFrame,
    prior_years: Sequence[int],
    current_year: int,
    output_dir: str,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Overwrite each prior year's member list and the combined list; return their union with a `worksheet` column."""
    with cached(
        get_cohort_members(enrich_orders(order_docs, catalog), prior_years)
    ) as members:
        return union_with_titles(
            _replace(build_cohort_lists(members, prior_years, current_year), output_dir)
        )


def write_lapsed_members(
    order_docs: DataFrame,
    prior_years: Sequence[int],
    current_year: int,
    output_dir: str,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Overwrite the cohort lists and the 'Not Renewed' worksheet, and return that worksheet."""
    return write_campaign_lists(
        order_docs, prior_years, current_year, output_dir, catalog
    )[LAPSED_SHEET]


def write_campaign_lists(
    order_docs: DataFrame,
    prior_years: Sequence[int],
    current_year: int,
    output_dir: str,
    catalog: Catalog = DEFAULT_CATALOG,
) -> dict[str, DataFrame]:
    """Overwrite the cohort lists and the 'Not Renewed' worksheet, and return the stored lists keyed by title."""
    orders = enrich_orders(order_docs, catalog)
    with cached(get_cohort_members(orders, prior_years)) as members:
        return _replace(
            build_campaign_lists(members, orders, prior_years, current_year), output_dir
        )


def union_with_titles(sheets: dict[str, DataFrame]) -> DataFrame:
    """Union all lists, prepending a `worksheet` column with each list's title."""
    titled_dfs = (
        df.select(lit(title).alias("worksheet"), "*") for title, df in sheets.items()
    )
    return reduce(DataFrame.unionByName, titled_dfs)


def _replace(sheets: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    spark = next(iter(sheets.values())).sparkSession
    write_tasks = [
        partial(
            SnapshotTable(spark, f"{output_dir}/{title}").replace,
            df.select(*COHORT_COLUMNS),
        )
        for title, df in sheets.items()
    ]
    return dict(zip(sheets, run_in_parallel(spark, *write_tasks), strict=True))
