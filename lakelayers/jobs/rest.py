"""Jobs that run the deployed endpoint manifest against recorded API responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.sql import date_path
from lakelayers.ingestion.fetch import fetch
from lakelayers.ingestion.health import source_health, stale_destinations
from lakelayers.ingestion.manifests import (
    flatten_entries,
    is_complete,
    validate_manifests,
)
from lakelayers.ingestion.paging import fetch_pages, summarize_listings
from lakelayers.ingestion.runs import Ingestion, plan_requests, get_request_statuses
from lakelayers.ingestion.transports import OK, RecordedTransport
from lakelayers.jobs.sandbox import Sandbox

APRIL_30 = date(2024, 4, 30)
MAY_1 = date(2024, 5, 1)
MAY_2 = date(2024, 5, 2)
RUN_DATES = (APRIL_30, MAY_1, MAY_2)


def load_deployed_entries(lake: Sandbox) -> DataFrame:
    """Load the entries of the deployed manifest."""
    return flatten_entries(lake.recorded("api_endpoints").read())


def create_recorded_transport(
    lake: Sandbox, run_dates: Sequence[date] = RUN_DATES
) -> RecordedTransport:
    """Create a transport that replays the responses recorded on `run_dates`."""
    responses = lake.recorded("api_responses").read()
    return RecordedTransport.of(responses.where(F.col("run_date").isin(*run_dates)))


def api_landing_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the response at each destination after three daily runs with fixed file names.

    A successful response overwrites the file, even if empty. A failure keeps the previous file.
    """
    lake = Sandbox(spark, data_dir)
    ingestion = Ingestion(
        create_recorded_transport(lake), lake.landing_zone(packed=True)
    )
    entries = load_deployed_entries(lake)
    for run_date in RUN_DATES:
        ingestion.run(entries, run_date)
    return ingestion.zone.contents().select(
        "path", "file_name", "run_date", "entry_no", "records"
    )


def api_dated_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files landed by three daily runs, partitioned by year/month/day to keep history."""
    lake = Sandbox(spark, data_dir)
    ingestion = Ingestion(
        create_recorded_transport(lake), lake.landing_zone(dated=True, direct=True)
    )
    ingestion.run(load_deployed_entries(lake), *RUN_DATES)
    landing_path = F.concat_ws("/", "path", date_path(F.col("run_date")), "file_name")
    return ingestion.zone.contents().select(
        "run_date",
        "path",
        "file_name",
        landing_path.alias("landing_path"),
        "entry_no",
        "records",
    )


def api_fetch_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid entry's status per day, allowing two retries for transient failures."""
    lake = Sandbox(spark, data_dir)
    requests = plan_requests(
        load_deployed_entries(lake).where(is_complete()), *RUN_DATES
    )
    statuses = get_request_statuses(
        requests, fetch(requests, create_recorded_transport(lake), retries=2)
    )
    return statuses.select("entry_no", "run_date", "attempts", "status", "records")


def api_failed_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid entry's result after a run and a restart that retries only the failures.

    `holds_destination` is read from the landed files, not inferred from the statuses.
    """
    lake = Sandbox(spark, data_dir)
    zone = lake.landing_zone(packed=True)
    ingestion = Ingestion(create_recorded_transport(lake), zone, lake.status_table())
    ingestion.run(load_deployed_entries(lake), MAY_2)
    ingestion.restart(MAY_2)

    valid_entries = ingestion.status_table.read().where(F.isnotnull("url"))
    landed_entries = ingestion.zone.contents().select(
        "entry_no", F.lit(True).alias("has_landed")
    )
    return valid_entries.join(landed_entries, "entry_no", "left").select(
        "entry_no",
        F.col("attempts").alias("requests"),
        F.when(F.col("status") == OK, F.col("attempts")).alias("succeeded_in"),
        F.isnotnull("has_landed").alias("holds_destination"),
    )


def api_source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successes, failures, record counts and latency per source and day for monitoring."""
    return source_health(_daily_statuses(Sandbox(spark, data_dir)))


def api_stale_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List destinations with a stale or missing response after the last run, with the reason."""
    return stale_destinations(_daily_statuses(Sandbox(spark, data_dir)))


def api_paged_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count, record count and pagination stop reason for each valid entry."""
    lake = Sandbox(spark, data_dir)
    requests = plan_requests(load_deployed_entries(lake), MAY_1).select(
        "entry_no", "url", "run_date"
    )
    pages = fetch_pages(requests, create_recorded_transport(lake, [MAY_1]))
    return summarize_listings(requests, pages).drop("url", "run_date")


def api_paged_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files landed by the 1 May run with pagination enabled.

    A listing with a failed page is not written, so readers never see partial results.
    """
    lake = Sandbox(spark, data_dir)
    zone = lake.landing_zone(packed=True)
    ingestion = Ingestion(
        create_recorded_transport(lake, [MAY_1]), zone, follow_pages=True
    )
    ingestion.run(load_deployed_entries(lake), MAY_1)
    return ingestion.zone.contents().select("path", "file_name", "entry_no", "records")


def manifest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report proposed entries that cannot be fetched, have unsafe paths or share a destination."""
    return validate_manifests(
        Sandbox(spark, data_dir).recorded("manifest_files").read()
    )


def _daily_statuses(lake: Sandbox) -> DataFrame:
    requests = plan_requests(load_deployed_entries(lake), *RUN_DATES)
    return get_request_statuses(
        requests, fetch(requests, create_recorded_transport(lake))
    )
