"""Session settings that the library depends on, and helpers for running jobs in a session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import lakelayers
from lakelayers.functions.sql import register_sql_functions

# Pickle the package's functions by value, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(lakelayers)

T = TypeVar("T")
R = TypeVar("R")

# Required for correct results, so these override the caller's values.
_REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if the caller has not set them.
_DEFAULT_SETTINGS = {
    # Gold accepts arbitrarily late data and never evicts state, which rules out an on-heap store.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's state changes instead of a full snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Writing many partitions costs far more per byte than Spark assumes. This lets a small batch
    # use all cores, and has no effect on a large one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Spark estimates table size from compressed file size and would broadcast oversized tables.
    # This defers the broadcast decision to runtime statistics for all but the smallest tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # Unlike Spark's default encoding, this one has statistics for data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Rows sent to Python contain whole documents, and each Arrow batch is held off-heap twice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_MIN_CLUSTER_PARTITIONS = 200


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a configured session for a scheduled run. The master comes from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    # Recording the Python call site of every column takes longer than planning a small batch.
    builder.config("spark.python.sql.dataFrameDebugging.enabled", "false")
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and register its SQL functions. This is idempotent."""
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    cores = spark.sparkContext.defaultParallelism
    env_settings = (
        _get_local_settings(cores) if is_local(spark) else _get_cluster_settings(cores)
    )
    for key, value in (_DEFAULT_SETTINGS | env_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    register_sql_functions(spark)
    return spark


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of a block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a block. An already cached DataFrame stays cached."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    func: Callable[[T], R], items: Iterable[T], max_workers: int | None = None
) -> list[R]:
    """Call `func` on each item concurrently, in the caller's job group and scheduler pool."""
    thread_target = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(thread_target(func), item) for item in items]
    return [future.result() for future in futures]


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_cluster_settings(cores: int) -> dict[str, str]:
    return {
        # Gold's state store partition count is fixed on the first run, so size it for the cluster.
        "spark.sql.shuffle.partitions": str(max(_MIN_CLUSTER_PARTITIONS, 2 * cores)),
        # Opening a remote file takes about as long as parsing this much JSON.
        "spark.sql.files.openCostInBytes": "256k",
    }


def _get_local_settings(cores: int) -> dict[str, str]:
    """Return local-mode overrides for Spark defaults that assume a cluster and remote storage."""
    return {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.minPartitionNum": str(2 * cores),
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
        # On a local disk, the default manager spawns several processes for each rename.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
