"""Health and freshness reports for ingestion runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.ingestion.runs import has_failed
from lakelayers.ingestion.transports import INVALID, OK
from lakelayers.sources.landing import DESTINATION_COLUMNS


def source_health(status_df: DataFrame) -> DataFrame:
    """Aggregate entry counts by status, record counts and latency per source and run date."""
    succeeded = F.col("status") == OK
    elapsed_ms = F.when(succeeded, F.col("elapsed_ms"))
    return status_df.groupBy("source_name", "run_date").agg(
        F.count("*").alias("entries"),
        F.count_if(F.col("status") == INVALID).alias("invalid"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(has_failed()).alias("failed"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        F.avg(elapsed_ms).alias("avg_elapsed_ms"),
        F.max(elapsed_ms).alias("max_elapsed_ms"),
    )


def stale_destinations(status_df: DataFrame) -> DataFrame:
    """Return destinations whose latest run did not succeed, leaving their data stale or missing.

    `landed_on` is the date of the last success, if any. `last_status` is the status of the last
    manifest entry that targeted the destination on the `last_run` date.
    """
    requested_df = status_df.where(F.col("status") != INVALID)
    destinations_df = requested_df.groupBy(*DESTINATION_COLUMNS).agg(
        F.max(F.when(F.col("status") == OK, F.col("run_date"))).alias("landed_on"),
        F.max("run_date").alias("last_run"),
        F.max_by("status", F.struct("run_date", "entry_no")).alias("last_status"),
    )
    return destinations_df.where("landed_on IS DISTINCT FROM last_run")
