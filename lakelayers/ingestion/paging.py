"""Fetch listings from paginated endpoints by following their next links."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from lakelayers.ingestion.fetch import FetchResults, fetch
from lakelayers.ingestion.transports import OK, REQUEST_KEY, HttpTransport, Transport
from lakelayers.operators.merge import join_aggregate
from lakelayers.scratch import materialize

_LISTING_KEY = ("listing_url", "run_date")


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    retries: int = 0,
    first_attempt: int = 1,
    keep_bodies: bool = False,
) -> DataFrame:
    """Follow the next links from each distinct request, with no page limit.

    Returns one row per requested page: `listing_url`, `page_no`, `records_before` (the record
    offset), `url` and the fetch result. Pagination stops when a page fails, has no next link, or
    links to an already visited page.
    """
    if isinstance(transport, HttpTransport):
        return transport.follow(
            requests, range(first_attempt, first_attempt + retries + 1)
        )
    results = fetch(requests, transport, retries, first_attempt).stored()
    page_window = Window.partitionBy(*_LISTING_KEY).orderBy("page_no")
    records_before = F.sum("records").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    pages = results.attach(_resolve_recorded_pages(requests, results))
    pages = pages.withColumn("records_before", F.zeroifnull(records_before))
    if keep_bodies:
        return results.attach_bodies(materialize(pages), "listing_url", "left")
    return pages


def fetch_listings(
    requests: DataFrame, transport: Transport, retries: int = 0, first_attempt: int = 1
) -> FetchResults:
    """Like `fetch`, but return one result per listing. A listing fails if any page fails."""
    pages = fetch_pages(requests, transport, retries, first_attempt, keep_bodies=True)
    failed_page_no = F.when(F.col("status") != OK, F.col("page_no"))
    status = F.coalesce(F.min_by("status", failed_page_no), F.lit(OK))
    listings = _group_by_listing(pages).agg(
        F.max("attempts").alias("attempts"),
        status.alias("status"),
        F.when(status == OK, F.sum("records")).alias("records"),
        F.sum("elapsed_ms").try_cast("int").alias("elapsed_ms"),
        F.when(status == OK, F.bit_xor(F.xxhash64("page_no", "digest"))).alias(
            "digest"
        ),
    )
    bodies = pages.select(
        F.col("listing_url").alias("url"), "run_date", "records_before", "body"
    )
    return FetchResults(listings.hint("rebalance"), bodies, first_attempt + retries)


def summarize_listings(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add `pages` (successful page count), `records`, `stop_reason` and `last_url` to each request.

    `stop_reason` is "end", "loop" (the next link points to a visited page) or "failed".
    """
    stop_reason = (
        F.when(F.col("status") != OK, "failed")
        .when(F.isnull("next_url"), "end")
        .otherwise("loop")
    )
    listings = _group_by_listing(pages).agg(
        F.count_if(F.col("status") == OK).cast("int").alias("pages"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.max_by(stop_reason, "page_no").alias("stop_reason"),
        F.max_by("url", "page_no").alias("last_url"),
    )
    return join_aggregate(requests.where(F.isnotnull("url")), listings, REQUEST_KEY)


def _resolve_recorded_pages(requests: DataFrame, results: FetchResults) -> DataFrame:
    """Resolve the `url` and `page_no` of each listing's pages when all links are known in advance.

    Uses pointer jumping: each iteration advances the known pages by the current jump length, then
    self-joins the jumps to double that length. A 1,000-page listing takes ten iterations.
    """
    seeds = requests.where(F.isnotnull("url")).select(*REQUEST_KEY).distinct()
    pages = seeds.select(
        F.col("url").alias("listing_url"), *REQUEST_KEY, F.lit(1).alias("page_no")
    )
    jumps = (
        results.rows.where(F.col("status") == OK)
        .select(*REQUEST_KEY, "next_url")
        .dropna()
    )
    jump_length = 1
    while True:
        reached_pages = pages.join(jumps, list(REQUEST_KEY)).select(
            "listing_url", "next_url", "run_date", F.col("page_no") + jump_length
        )
        pages_by_url = pages.union(reached_pages).groupBy("listing_url", *REQUEST_KEY)
        pages = materialize(pages_by_url.agg(F.min("page_no").alias("page_no")))
        jump_length *= 2
        if pages.where(F.col("page_no") == jump_length).isEmpty():
            return pages
        doubled = jumps.toDF("origin", "run_date", "url").join(jumps, list(REQUEST_KEY))
        jumps = materialize(
            doubled.select(F.col("origin").alias("url"), "run_date", "next_url")
        )


def _group_by_listing(pages: DataFrame) -> GroupedData:
    return pages.groupBy(F.col("listing_url").alias("url"), "run_date")
