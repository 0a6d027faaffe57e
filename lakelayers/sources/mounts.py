"""Read and write many small text partitions on a file system mounted on every executor.

Spark's driver renames each partition that a job writes and tracks each file that it reads. These
helpers bypass the driver by creating, listing and reading the folders in executor tasks.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import groupby
from urllib.parse import quote

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelayers.filesystem import HIDDEN_PREFIXES, Location
from lakelayers.operators.skew import get_shuffle_partitions

_BATCH_BYTES = 1 << 20


def write_new_partitions(df: DataFrame, root: Location) -> DataFrame:
    """Return rows whose partitions already exist. Evaluating the result writes the new partitions.

    The first column is a line of text. The rest are partition columns, with values limited to
    letters, digits and "._-~/". Each partition write is atomic and idempotent across task retries.
    """
    line_col, *partition_cols = df.columns
    mount_path = root.mount_path()
    file_name = f"part-{uuid.uuid4().hex}.txt"

    def write_partitions(sorted_rows: Iterator[tuple]) -> Iterator[tuple]:
        for values, partition_rows in groupby(sorted_rows, key=lambda row: row[1:]):
            segments = (
                f"{name}={quote(value, safe='')}"
                for name, value in zip(partition_cols, values)
            )
            folder = os.path.join(mount_path, *segments)
            if not os.path.exists(folder):
                _write_folder_atomically(
                    folder, file_name, (row[0] for row in partition_rows)
                )
            elif not os.path.exists(os.path.join(folder, file_name)):
                yield from partition_rows

    sorted_df = df.repartition(
        get_shuffle_partitions(root.spark), *partition_cols
    ).sortWithinPartitions(*partition_cols)
    sorted_df = sorted_df.withColumn(line_col, F.col(line_col).cast("binary"))
    return _map_rows(sorted_df, write_partitions, sorted_df.schema).withColumn(
        line_col, F.col(line_col).cast("string")
    )


def read_partitions(root: Location, patterns: Sequence[str]) -> DataFrame:
    """Read lines as `value` from the folders below `root` that match the glob `patterns`.

    All patterns must have the same depth. The folders at each level are repartitioned across tasks
    before they are listed or read.
    """
    spark = root.spark
    search_roots = {"folder": [root.mount_path()] * len(patterns), "pattern": patterns}
    folders_df = spark.createDataFrame(pyarrow.table(search_roots))
    parent_task_counts = [spark.sparkContext.defaultParallelism] * patterns[0].count(
        "/"
    )
    for num_tasks in (*parent_task_counts, get_shuffle_partitions(spark)):
        folders_df = _map_rows(
            folders_df, _list_matching_folders, folders_df.schema
        ).repartition(num_tasks)
    lines_df = _map_rows(folders_df, _read_folders, StructType().add("value", "binary"))
    return lines_df.select(F.col("value").cast("string"))


def _write_folder_atomically(
    folder: str, file_name: str, lines: Iterable[bytes]
) -> None:
    """Write a hidden staging folder and rename it. The rename fails rather than overwrite files."""
    staging_folder = os.path.join(os.path.dirname(folder), f".{uuid.uuid4().hex}.tmp")
    os.makedirs(staging_folder)
    try:
        with open(os.path.join(staging_folder, file_name), "wb") as file:
            file.writelines(line + b"\n" for line in lines)
        os.rename(staging_folder, folder)
    except OSError:
        # A speculative task attempt may have committed the file first.
        if not os.path.exists(os.path.join(folder, file_name)):
            raise


def _list_matching_folders(folders: Iterator[tuple]) -> Iterator[tuple]:
    for folder, pattern in folders:
        glob, _, rest = pattern.partition("/")
        with os.scandir(folder) as entries:
            yield from (
                (entry.path, rest) for entry in entries if fnmatchcase(entry.name, glob)
            )


def _read_folders(folders: Iterator[tuple]) -> Iterator[tuple]:
    for folder, _ in folders:
        for name in os.listdir(folder):
            if not name.startswith(HIDDEN_PREFIXES):
                with open(os.path.join(folder, name), "rb") as file:
                    yield from ((line.removesuffix(b"\n"),) for line in file)


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: StructType,
) -> DataFrame:
    """Transform each partition's string or binary rows, emitting size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(schema)

    def map_batches(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        input_rows = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for chunk in _batch_rows(transform(input_rows)):
            yield pyarrow.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(map(len, row))
        if size >= _BATCH_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
