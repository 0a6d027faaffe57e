"""Transports that fetch responses over HTTP or replay them from recorded traffic."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelayers.functions.json import record_count
from lakelayers.ingestion.http import Client, Response, http_get
from lakelayers.scratch import materialize

OK = "ok"
NO_ANSWER = "no_answer"
INVALID = "invalid"

REQUEST_KEY = ("url", "run_date")
DEFAULT_TIMEOUT_SECONDS = 100.0

_RESPONSE_SCHEMA = (
    StructType()
    .add("url", "string")
    .add("run_date", "date")
    .add("status_code", "integer")
    .add("elapsed_ms", "integer")
    .add("body", "string")
    .add("next_url", "string")
)
_PAGE_SCHEMA = (
    StructType(list(_RESPONSE_SCHEMA))
    .add("attempts", "integer")
    .add("listing_url", "string")
    .add("page_no", "integer")
    .add("records_before", "long")
)


def classify_responses(responses: DataFrame, timeout_seconds: float) -> DataFrame:
    """Add a `status` to each response, plus a `records` count and `digest` if it succeeded.

    The status is the first match among "no_answer", "timeout", "http_error", "bad_body" (not
    a well-formed JSON array or object) and "ok".
    """
    status_code = F.col("status_code")
    error = (
        F.when(status_code.isNull(), NO_ANSWER)
        .when(F.col("elapsed_ms") > timeout_seconds * 1000, "timeout")
        .when(~status_code.between(200, 299), "http_error")
    )
    counted = responses.withColumn(
        "records", F.when(error.isNull(), record_count(F.col("body")))
    )
    status = F.coalesce(error, F.when(F.isnull("records"), "bad_body").otherwise(OK))
    digest = F.when(F.isnotnull("records"), F.xxhash64("body"))
    return counted.withColumns({"status": status, "digest": digest}).drop("status_code")


@dataclass(frozen=True)
class RecordedTransport:
    """Replays the classified responses in `answers`, keyed by `url`, `run_date` and `attempt`."""

    answers: DataFrame

    @classmethod
    def of(
        cls, responses: DataFrame, timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    ) -> RecordedTransport:
        """Build a transport from raw responses (`status_code`, `elapsed_ms`, `body`, `next_url`)."""
        return cls(classify_responses(responses, timeout_seconds))

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return all responses for `attempt`; filtering by `requests` would shuffle the bodies."""
        return self.answers.where(F.col("attempt") == attempt).drop("attempt")


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests from the executors, one per distinct URL.

    Attributes:
        timeout_seconds: Timeout for receiving the complete response.
        request_interval_seconds: Delay between requests within a task.
        retry_pause_seconds: Delay before each retry.
        parallel_requests: Number of tasks sending requests. Defaults to one per core.
        send: Function that sends one request, given a URL and the timeout.
    """

    timeout_seconds: float = DEFAULT_TIMEOUT_SECONDS
    request_interval_seconds: float = 0.01
    retry_pause_seconds: float = 30.0
    parallel_requests: int | None = None
    send: Callable[[str, float], Response] = http_get

    def answer(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Fetch and classify the response for each `url` and `run_date` in `requests`."""
        if attempt > 1 and not requests.where(F.isnotnull("url")).isEmpty():
            time.sleep(self.retry_pause_seconds)
        client = self._client()
        return self._send_all(
            requests, _RESPONSE_SCHEMA, lambda url: [client.get(url)._asdict()]
        )

    def follow(self, requests: DataFrame, attempts: range) -> DataFrame:
        """Fetch and classify each request's pages. Each listing is paginated by a single task."""
        if not attempts:
            raise ValueError("retries cannot be negative")
        client = self._client()
        return self._send_all(
            requests, _PAGE_SCHEMA, lambda url: client.pages(url, attempts)
        )

    def _client(self) -> Client:
        delays = self.request_interval_seconds, self.retry_pause_seconds
        return Client(self.send, self.timeout_seconds, *delays)

    def _send_all(
        self, requests: DataFrame, schema: StructType, fetch_rows: Callable
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def send_requests(
            batches: Iterator[pyarrow.RecordBatch],
        ) -> Iterator[pyarrow.RecordBatch]:
            for request in (row for batch in batches for row in batch.to_pylist()):
                # Emit one response per batch so a task never holds more than one body in memory.
                for row in fetch_rows(request["url"]):
                    yield pyarrow.RecordBatch.from_pylist([request | row], arrow_schema)

        distinct_requests = (
            requests.select(*REQUEST_KEY).where(F.isnotnull("url")).distinct()
        )
        num_tasks = (
            self.parallel_requests
            or requests.sparkSession.sparkContext.defaultParallelism
        )
        responses = distinct_requests.repartition(num_tasks, "url").mapInArrow(
            send_requests, schema
        )
        # Materialize so that a later executor loss cannot cause requests to be resent.
        return materialize(classify_responses(responses, self.timeout_seconds))


# Both return at most one response per request, and re-reading the result never resends requests.
Transport = RecordedTransport | HttpTransport
