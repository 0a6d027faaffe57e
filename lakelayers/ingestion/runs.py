"""Ingestion runs: fetch a manifest's entries, land the responses and record their statuses."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.errors import LakeError
from lakelayers.ingestion.fetch import FetchResults, fetch
from lakelayers.ingestion.manifests import is_complete
from lakelayers.ingestion.paging import fetch_listings
from lakelayers.ingestion.transports import INVALID, OK, Transport
from lakelayers.operators.merge import get_latest_per_key
from lakelayers.scratch import materialize, temporary_scratch
from lakelayers.sources.landing import DESTINATION_COLUMNS, LandingZone
from lakelayers.tables.parquet import ParquetTable

_REQUEST_COLUMNS = ("run_date", "entry_no", "source_name", "url", *DESTINATION_COLUMNS)
_STATUS_COLUMNS = (
    *_REQUEST_COLUMNS,
    "attempts",
    "status",
    "records",
    "elapsed_ms",
    "digest",
)


def plan_requests(entries: DataFrame, *run_dates: date) -> DataFrame:
    """Build one request per manifest entry and run date. Incomplete entries get a null `url`."""
    url = F.when(is_complete(), F.concat("base_url", "relative_url"))
    # Keep a single date as a literal so Spark can prune other dates from recorded responses.
    first_date, *other_dates = sorted(set(run_dates))
    run_date = (
        F.explode(F.lit([first_date, *other_dates]))
        if other_dates
        else F.lit(first_date)
    )
    return (
        entries.withColumn("url", url)
        .withColumn("run_date", run_date)
        .select(*_REQUEST_COLUMNS)
    )


def get_request_statuses(requests: DataFrame, results: FetchResults) -> DataFrame:
    """Return each request with its `attempts`, `status`, `records`, `elapsed_ms` and `digest`."""
    return results.attach(requests).select(*_STATUS_COLUMNS)


def has_failed() -> Column:
    """Return whether a request was sent and failed."""
    return ~F.col("status").isin(OK, INVALID)


@dataclass(frozen=True)
class Ingestion:
    """Ingests endpoint responses into a landing zone.

    A failed entry writes nothing, leaves its destination unchanged and does not block other
    entries. If successful entries share a destination, the one with the highest `entry_no` is
    written.

    Attributes:
        status_table: Stores each entry's status. Written only after the files have landed.
        retries: Maximum number of retries per failed request within one run.
        follow_pages: Follow pagination and land a listing only if all of its pages succeed.
    """

    transport: Transport
    zone: LandingZone
    status_table: ParquetTable | None = None
    retries: int = 0
    follow_pages: bool = False

    @temporary_scratch()
    def run(self, entries: DataFrame, run_date: date, *extra_dates: date) -> None:
        """Fetch every complete entry. Rerunning a date overwrites that date's statuses.

        Multiple dates are processed in one pass, with the same result as running them in order.
        """
        requests = plan_requests(entries, run_date, *extra_dates)
        results = self._fetch(requests, first_attempt=1)
        statuses = materialize(get_request_statuses(requests, results))
        self._land(self._holders(statuses), results, [run_date, *extra_dates])
        if self.status_table is not None:
            self._record(statuses)

    @temporary_scratch()
    def restart(self, run_date: date) -> None:
        """Retry only the entries that the status table lists as failed for `run_date`."""
        if self.status_table is None or not self.status_table.exists():
            raise LakeError("a restart needs the status table of the run before it")
        previous = self.status_table.read_partition(run_date)
        failed = previous.where(has_failed())
        unchanged = previous.where(~has_failed())
        (previous_attempts,) = failed.select(F.max("attempts")).first()
        if previous_attempts is None:
            if previous.isEmpty() and not self.status_table.is_empty():
                raise LakeError(f"there was no run on {run_date} to restart")
            return

        requests = failed.select(*_REQUEST_COLUMNS).withColumn(
            "run_date", F.lit(run_date)
        )
        results = self._fetch(requests, previous_attempts + 1)
        statuses = materialize(
            unchanged.unionByName(get_request_statuses(requests, results))
        )
        recovered = self._holders(statuses).where(F.col("attempts") > previous_attempts)
        self._land(recovered, results, [run_date])
        self._record(statuses)

    def _fetch(self, requests: DataFrame, first_attempt: int) -> FetchResults:
        fetch_fn = fetch_listings if self.follow_pages else fetch
        return fetch_fn(requests, self.transport, self.retries, first_attempt)

    def _holders(self, statuses: DataFrame) -> DataFrame:
        """Return the latest successful request for each destination file."""
        successes = statuses.where(F.col("status") == OK)
        return get_latest_per_key(
            successes, self.zone.file_key, ["run_date", "entry_no"]
        )

    def _land(
        self, latest: DataFrame, results: FetchResults, run_dates: list[date]
    ) -> None:
        pending = materialize(self.zone.without_landed(latest, run_dates))
        self.zone.land(results.attach_bodies(pending, "entry_no"))

    def _record(self, statuses: DataFrame) -> None:
        if self.status_table.exists():
            self.status_table.overwrite_partitions(statuses)
        else:
            self.status_table.create(statuses, partition_by="run_date")
