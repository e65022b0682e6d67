"""Order the pages of paginated API pulls and upsert their documents into the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    isnull,
    max_by,
    struct,
    transform,
    when,
)

from slipway.catalog import DEFAULT_CATALOG, Catalog
from slipway.functions.arrays import length
from slipway.functions.logic import first_matching_case
from slipway.functions.money import PRICE_TYPE, parse_amount, array_total, fee_total
from slipway.operators.chains import traverse_chains
from slipway.operators.skew import salted_join
from slipway.plans.shop.fold import enrich_orders
from slipway.plans.shop.reports import MEMBERSHIP_COLUMNS, on_memberships_report
from slipway.sinks.scratch import materialize_with_metric
from slipway.sources.pages import ORDERS, Feed, extract_page_links

KEPT = "kept"


def traverse_pull_pages(api_pages: DataFrame) -> DataFrame:
    """Follow next-page links and return one row per pull and reachable page.

    A valid page without a URL starts a pull. If a link was fetched several times, the first valid
    response is used. A pull is complete if it reaches a page that explicitly reports no next page.
    """
    pages, page_count = materialize_with_metric(extract_page_links(api_pages))
    first_responses = pages.groupBy("feed", col("page_url").alias("next_url")).agg(
        F.min("page_id").alias("next_page_id")
    )
    links = salted_join(
        pages, first_responses, ["feed", "next_url"], row_count=page_count
    ).select(
        col("page_id").alias("node"),
        when(col("has_next"), col("next_page_id")).alias("next_node"),
        col("docs").alias("weight"),
        col("page_url").isNull().alias("is_start"),
    )
    page_chains = traverse_chains(links).withColumnsRenamed(
        {"start": "first_page_id", "node": "page_id"}
    )
    reachable_pages, reachable_count = materialize_with_metric(
        page_chains.join(pages.select("page_id", "feed", "docs", "has_next"), "page_id")
    )
    pull_status = reachable_pages.groupBy("first_page_id").agg(
        bool_or(col("has_next").eqNullSafe(False)).alias("pull_complete")
    )
    return salted_join(
        reachable_pages, pull_status, ["first_page_id"], row_count=reachable_count
    ).select(
        "first_page_id",
        "page_id",
        "feed",
        (col("steps") + 1).cast("int").alias("page_no"),
        "docs",
        col("weight_before").alias("docs_before"),
        "pull_complete",
    )


def summarise_pulls(pull_pages: DataFrame) -> DataFrame:
    """Return the page count, document count and last page of each pull from `traverse_pull_pages`."""
    return pull_pages.groupBy("first_page_id", "feed", "pull_complete").agg(
        count("*").alias("pages"),
        F.sum("docs").alias("docs"),
        max_by("page_id", "page_no").alias("last_page_id"),
    )


def get_complete_pull_pages(api_pages: DataFrame, pull_pages: DataFrame) -> DataFrame:
    """Return each row of `api_pages` once per complete pull that includes it."""
    return api_pages.join(
        pull_pages.filter("pull_complete").select("page_id"), "page_id"
    )


def build_order_index(documents: DataFrame) -> DataFrame:
    """Return the summary fields of each pulled order, with its source page and position."""
    answer_lists = array_compact("line_items.customizations")
    return documents.select(
        "page_id",
        "doc_no",
        "order_id",
        "order_number",
        "created_on",
        "modified_on",
        "customer_email",
        "fulfillment_status",
        parse_amount(col("grand_total"), PRICE_TYPE).alias("grand_total"),
        length(col("line_items.id")).alias("line_count"),
        length(flatten(answer_lists)).alias("answer_count"),
    )


def build_payment_index(documents: DataFrame) -> DataFrame:
    """Return the summary fields of each pulled payment document, with its source page and position."""
    return documents.select(
        "page_id",
        "doc_no",
        "payment_id",
        "sales_order_id",
        "modified_on",
        "customer_email",
        "voided",
        parse_amount(col("total"), PRICE_TYPE).alias("total"),
        length(col("payments")).alias("payment_count"),
        array_total(transform("payments", fee_total))
        .try_cast(PRICE_TYPE)
        .alias("fee_total"),
    )


def merge_rejection_reason(feed: Feed) -> Column:
    """Return the reason a pulled document cannot be merged, or null if it can."""
    return first_matching_case(
        {f"no_{name}": isnull(name) for name in (feed.id_column, "modified_on")}
    )


def merge_documents(
    stored_docs: DataFrame, pulled_docs: DataFrame, feed: Feed
) -> DataFrame:
    """Upsert pulled documents, returning the latest version of each with its `change` and `page_id`.

    Ties on `modified_on` prefer the stored version, then the smallest page id, so the merge
    is idempotent.
    """
    non_key_columns = [name for name in feed.schema.names if name != feed.id_column]
    change_type = first_matching_case(
        {KEPT: _is_stored(), "updated": col("was_stored")}, "inserted"
    )
    return (
        _union_merge_candidates(stored_docs, pulled_docs, feed)
        .groupBy(feed.id_column)
        .agg(
            max_by(struct(*non_key_columns, "page_id"), _precedence()).alias("winner"),
            bool_or(_is_stored()).alias("was_stored"),
        )
        .select(feed.id_column, "winner.*", "was_stored")
        .select(*feed.schema.names, change_type.alias("change"), "page_id")
    )


def build_merge_log(merged_orders: DataFrame) -> DataFrame:
    """Return each order's change type from `merge_documents`, with summary fields of the retained version."""
    return merged_orders.select(
        "order_id",
        "change",
        "page_id",
        "order_number",
        "modified_on",
        "customer_email",
        "fulfillment_status",
        parse_amount(col("grand_total"), PRICE_TYPE).alias("grand_total"),
        length(col("line_items.id")).alias("line_count"),
    )


def detect_report_changes(
    order_docs: DataFrame,
    pulled_docs: DataFrame,
    year: int,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Find orders whose row in the year's memberships report would be changed by `merge_documents`."""
    report_row = when(on_memberships_report(year), struct(*MEMBERSHIP_COLUMNS))
    old, new = col("old"), col("new")
    changed_columns = [
        when(~old[name].eqNullSafe(new[name]), name)
        for name in sorted(MEMBERSHIP_COLUMNS)
    ]
    change_type = first_matching_case(
        {"added": old.isNull(), "removed": new.isNull()}, "changed"
    )
    latest_row = coalesce(new, old)
    return (
        enrich_orders(_union_merge_candidates(order_docs, pulled_docs, ORDERS), catalog)
        .groupBy("order_id")
        .agg(
            max_by(report_row, when(_is_stored(), col("modified_on"))).alias("old"),
            max_by(report_row, _precedence()).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "order_id",
            change_type.alias("change"),
            latest_row["order_number"].alias("order_number"),
            latest_row["email"].alias("email"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )


def _union_merge_candidates(
    stored_docs: DataFrame, pulled_docs: DataFrame, feed: Feed
) -> DataFrame:
    mergeable_docs = pulled_docs.filter(merge_rejection_reason(feed).isNull())
    return stored_docs.select(*feed.schema.names).unionByName(
        mergeable_docs, allowMissingColumns=True
    )


def _is_stored() -> Column:
    return col("page_id").isNull()


def _precedence() -> Column:
    """Return a sort key that is greatest for the latest version, then a stored one, then the first pulled."""
    return struct("modified_on", _is_stored(), bitwise_not("page_id"), -col("doc_no"))
