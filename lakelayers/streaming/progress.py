"""Per-batch progress reports for monitoring and troubleshooting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lakelayers.errors import LakeError
from lakelayers.plans.stages import Stage
from lakelayers.streaming.sinks import ROWS_WRITTEN

# Spark only retains progress for a query's most recent batches, so poll while it runs.
_POLL_SECONDS = 5

_REPORT_SCHEMA = """
    layer STRING, table_name STRING, batch_id BIGINT, started_at TIMESTAMP, rows_read BIGINT,
    rows_written BIGINT, groups_held BIGINT, duration_ms BIGINT, error STRING
"""


class BatchReport(NamedTuple):
    """Metrics for a completed micro-batch, or a failure with an `error` and no metrics.

    `groups_held` is the number of rows in gold's state store, and None for the other layers.
    """

    layer: str
    table_name: str
    batch_id: int | None
    started_at: datetime
    rows_read: int | None = None
    rows_written: int | None = None
    groups_held: int | None = None
    duration_ms: int | None = None
    error: str | None = None


class LayerFailedError(LakeError):
    """A stream failed. `reports` covers the run up to and including the failure."""

    def __init__(self, reports: Sequence[BatchReport]):
        failure = next(report for report in reports if report.error)
        super().__init__(f"{failure.table_name} failed: {failure.error}")
        self.layer = failure.layer
        self.reports = list(reports)


def await_streams(streams: Sequence[tuple[Stage, StreamingQuery]]) -> list[BatchReport]:
    """Wait for all streams to terminate, and return their batch and failure reports."""
    reports: dict[tuple[str, int | None], BatchReport] = {}
    for stage, query in streams:
        stopped = False
        while not stopped:
            failure = None
            try:
                stopped = query.awaitTermination(_POLL_SECONDS)
            except StreamingQueryException as error:
                stopped, failure = True, _build_failure_report(stage, error)
            for report in filter(None, [*_collect_recent_reports(streams), failure]):
                reports[report.table_name, report.batch_id] = report
    return list(reports.values())


def reports_to_dataframe(
    spark: SparkSession, reports: Iterable[BatchReport]
) -> DataFrame:
    """Convert batch reports to a DataFrame for a monitoring table."""
    return spark.createDataFrame([tuple(report) for report in reports], _REPORT_SCHEMA)


def _collect_recent_reports(
    streams: Sequence[tuple[Stage, StreamingQuery]],
) -> list[BatchReport]:
    return [
        _build_batch_report(stage, progress)
        for stage, query in streams
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]


def _build_batch_report(stage: Stage, progress: StreamingQueryProgress) -> BatchReport:
    write_metrics = progress.observedMetrics.get(ROWS_WRITTEN)
    state_operators = progress.stateOperators
    return BatchReport(
        stage.layer,
        stage.table.name,
        progress.batchId,
        datetime.fromisoformat(progress.timestamp),
        rows_read=progress.numInputRows,
        rows_written=write_metrics[0] if write_metrics else 0,
        groups_held=(
            sum(op.numRowsTotal for op in state_operators) if state_operators else None
        ),
        duration_ms=progress.batchDuration,
    )


def _build_failure_report(stage: Stage, error: StreamingQueryException) -> BatchReport:
    return BatchReport(
        stage.layer, stage.table.name, None, datetime.now(UTC), error=str(error)
    )
