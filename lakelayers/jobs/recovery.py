"""Recovery drills that simulate a crash, a lost table or a changed product definition.

Faults are injected in a sandbox and only affect files written by the same drill.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakelayers.errors import LakeError, LostTableError, StaleLayerError
from lakelayers.jobs.sandbox import TRIP_ARCHIVE, TRIP_TOPIC, Sandbox, shipped
from lakelayers.plans.product import LAYERS
from lakelayers.streaming.progress import LayerFailedError
from lakelayers.streaming.refresh import refresh
from lakelayers.tables.parquet import ParquetTable

log = logging.getLogger(__name__)


class InjectedFailure(RuntimeError):
    """A failure deliberately injected by a recovery drill."""


class DrillError(LakeError):
    """Raised when a drill's fault did not occur or went undetected, invalidating the drill."""


class FaultInjectingSandbox(Sandbox):
    """A sandbox where each table in `doomed` fails once between batch write and checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self.doomed: set[str] = set()

    def table(self, name: str) -> ParquetTable:
        table = super().table(name)
        return _FaultInjectingTable(table, self) if name in self.doomed else table


class _FaultInjectingTable(ParquetTable):
    def __init__(self, table: ParquetTable, lake: FaultInjectingSandbox):
        super().__init__(table.name, table.location)
        self._lake = lake

    def start_append(self, writer: DataStreamWriter) -> StreamingQuery:
        # Spark's file sink has no hook between writing and checkpointing. Deleting the last commit
        # log entry leaves the same files as a crash at that point.
        super().start_append(writer).awaitTermination()
        commits_dir = self._lake.checkpoints(self.name) / self.generation() / "commits"
        last_batch_id = max(int(name) for name in commits_dir.names() if name.isdigit())
        self._lake.scratch.remove(commits_dir / str(last_batch_id))
        raise self._crash()

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        super().upsert(rows, keys)
        raise self._crash()

    def _crash(self) -> InjectedFailure:
        self._lake.doomed.discard(self.name)
        return InjectedFailure(
            f"drill: {self.name} crashed before recording its progress"
        )


def taxi_product_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash each layer once, restart the run each time, and return the taxi metrics."""
    lake = FaultInjectingSandbox(spark, data_dir)
    product = shipped("taxi_metrics_counted")
    replay = lake.replay(TRIP_TOPIC, "2024-04-16")
    replay.release()
    refresh(product, lake)

    replay.release()
    lake.doomed = {getattr(product, layer).table for layer in LAYERS}
    for layer in LAYERS:
        expected_message = f"{getattr(product, layer).table} crashed"
        with _expect_failure((InjectedFailure, LayerFailedError), expected_message):
            refresh(product, lake)
    refresh(product, lake)
    return lake.read(product.gold.table)


def gold_lost_table_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the gold table between two runs, rebuild it, and return the archive metrics."""
    lake = Sandbox(spark, data_dir)
    product = shipped("archive_metrics")
    replay = lake.replay(TRIP_ARCHIVE, "2024-03-21")
    replay.release()
    refresh(product, lake)

    lake.scratch.remove(lake.table(product.gold.table).location)
    replay.release()
    with _expect_failure(LostTableError, product.gold.table):
        refresh(product, lake)
    refresh(product, lake, rebuild=True)
    return lake.read(product.gold.table)


def product_redefine_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild hourly taxi metrics from all messages after a mid-month definition change."""
    lake = Sandbox(spark, data_dir)
    original = shipped("taxi_metrics")
    revised = shipped("taxi_metrics_hourly")
    replay = lake.replay(TRIP_TOPIC, "2024-04-16")
    replay.release()
    refresh(original, lake)
    replay.release()
    with _expect_failure(StaleLayerError, revised.silver.table):
        refresh(revised, lake)
    refresh(revised, lake, rebuild=True)
    return lake.read(revised.gold.table)


@contextmanager
def _expect_failure(
    expected: type | tuple[type, ...], mentioning: str
) -> Iterator[None]:
    """Require an `expected` error whose message contains `mentioning`. Other errors propagate."""
    try:
        yield
    except expected as error:
        if mentioning not in str(error):
            raise
        log.info("as planned: %s", error)
    else:
        raise DrillError(f"the run should have failed with: {mentioning}")
