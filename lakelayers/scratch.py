"""Write intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lakelayers.errors import LakeError
from lakelayers.filesystem import Location, ScratchFolder
from lakelayers.session import is_local, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """A new folder under `spark.checkpoint.dir`, which every executor can reach."""
    folder = ScratchFolder(Location(spark, _get_checkpoint_dir(spark)), label)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete scratch folders created in this context. Those created outside are kept."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield


def materialize(df: DataFrame, folder: Location | None = None) -> DataFrame:
    """Write `df` to a scratch folder as Parquet and read it back, so it is computed only once.

    Unlike a checkpoint, the result has size statistics and supports column pruning. Upstream
    shuffle files are cleaned up immediately, rather than at a later garbage collection.
    """
    folder = folder or create_scratch_folder(df.sparkSession, "rows")
    with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local(spark):
        raise LakeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakelayers-"))
    return sc.getCheckpointDir()
