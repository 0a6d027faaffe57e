"""Fetch URLs in parallel and retry failed requests."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.ingestion.transports import (
    INVALID,
    NO_ANSWER,
    OK,
    REQUEST_KEY,
    Transport,
)
from lakelayers.operators.merge import get_latest_per_key
from lakelayers.operators.skew import (
    SALT_COLUMN,
    get_shuffle_partitions,
    add_salt_columns,
)
from lakelayers.scratch import materialize

_RESULT_COLUMNS = ("status", "records", "digest", "elapsed_ms", "next_url")


@dataclass(frozen=True)
class FetchResults:
    """Response metadata and bodies, kept separate so choosing what to write shuffles no bodies.

    Attributes:
        rows: The final response per `url` and `run_date`, with the number of `attempts` made.
        bodies: Each `body` with the key columns of its response. Paginated responses have one
            row per page, with the record offset in `records_before`.
        last_attempt: The final attempt number, reported for requests with no response in `rows`.
    """

    rows: DataFrame
    bodies: DataFrame
    last_attempt: int

    def stored(self) -> FetchResults:
        """Return a copy with `rows` materialized, so downstream use never re-evaluates bodies."""
        return replace(self, rows=materialize(self.rows))

    def attach(self, requests: DataFrame) -> DataFrame:
        """Join response metadata to the requests, marking those with a null `url` as "invalid"."""
        defaults = {"attempts": self.last_attempt, "status": NO_ANSWER}
        sent_df = requests.where(F.isnotnull("url")).join(
            self.rows, list(REQUEST_KEY), "left"
        )
        # Keep null URLs out of the join to avoid skew: they would all shuffle to one task.
        invalid_df = requests.where(F.isnull("url"))
        invalid_df = invalid_df.withColumns(
            {"attempts": F.lit(0), "status": F.lit(INVALID)}
        )
        return sent_df.fillna(defaults).unionByName(
            invalid_df, allowMissingColumns=True
        )

    def attach_bodies(
        self, responses_df: DataFrame, salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join `body` to the materialized output of `attach`, with one row per page if paginated.

        Many rows may share a response. Spark's skew join handling misses this because the rows
        are small until the body is joined, so the join key is salted using the `salt_by` column.
        """
        join_keys = [
            name
            for name in self.bodies.columns
            if name not in ("records_before", "body")
        ]
        salted_df, bodies_df = add_salt_columns(
            responses_df, self.bodies, join_keys, spread_by=salt_by
        )
        salted_df = salted_df.repartition(
            get_shuffle_partitions(salted_df.sparkSession), *join_keys, SALT_COLUMN
        )
        # Force a sort-merge join: JSON compresses so well that Spark's file-based size estimate
        # would trigger an oversized broadcast.
        return salted_df.join(
            bodies_df.hint("merge"), [*join_keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)


def fetch(
    requests: DataFrame, transport: Transport, retries: int = 0, first_attempt: int = 1
) -> FetchResults:
    """Fetch each `url` for its `run_date`, retrying failed requests up to `retries` times."""
    if retries < 0:
        raise ValueError("retries cannot be negative")
    last_attempt = first_attempt + retries

    attempt_dfs: list[DataFrame] = []
    pending_df = requests
    for attempt in range(first_attempt, last_attempt + 1):
        if attempt_dfs:
            succeeded_df = attempt_dfs[-1].where(F.col("status") == OK)
            pending_df = pending_df.join(succeeded_df, list(REQUEST_KEY), "left_anti")
        attempt_dfs.append(
            transport.answer(pending_df, attempt).withColumn("attempts", F.lit(attempt))
        )

    responses_df = reduce(DataFrame.unionByName, attempt_dfs)
    metadata_df = responses_df.select(*REQUEST_KEY, "attempts", *_RESULT_COLUMNS)
    bodies_df = responses_df.drop(*_RESULT_COLUMNS)
    return FetchResults(
        _select_final_responses(metadata_df, last_attempt) if retries else metadata_df,
        bodies_df,
        last_attempt,
    )


def _select_final_responses(responses_df: DataFrame, last_attempt: int) -> DataFrame:
    """Return each request's first successful response, or else the response to `last_attempt`."""
    succeeded = F.col("status") == OK
    attempts = F.col("attempts")
    priority = F.struct(succeeded, F.when(succeeded, -attempts).otherwise(attempts))
    best_df = get_latest_per_key(
        responses_df.withColumn("preference", priority), REQUEST_KEY, ["preference"]
    )
    final_df = best_df.where(succeeded | (attempts == last_attempt)).drop("preference")
    # As in `join_aggregate`, rebalancing lets Spark split join partitions skewed by a hot URL.
    return final_df.hint("rebalance")
