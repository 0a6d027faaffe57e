"""Tables as plain Parquet directories, for clusters without a table format or a metastore.

    <location>/table.json             table metadata (schema and properties)
    <location>/<generation>/          data files, readable with `spark.read.parquet`
    <location>/<generation>.staging/  merges in progress
    <location>/<generation>.retired/  partitions replaced by merges

Earlier generations and retired partitions are never read again; the table owner is responsible for
expiring them. Upserts are crash-safe if the storage renames directories atomically, but are not
atomic for concurrent readers. Use a catalog table if either limitation matters.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakelayers.filesystem import Location, ScratchFolder
from lakelayers.functions.schemas import as_nullable
from lakelayers.operators.merge import get_unmatched_rows
from lakelayers.scratch import materialize
from lakelayers.tables.base import (
    GENERATION_PROPERTY,
    PARTITION_BY_PROPERTY,
    PARTITION_COLUMN,
    Table,
)


class ParquetTable(Table):
    """A table stored as Parquet files in a dedicated directory."""

    def __init__(
        self,
        name: str,
        location: Location,
        stream_options: Mapping[str, str] | None = None,
    ):
        self.name = name
        self.location = location
        self._spark = location.spark
        self._stream_options = dict(stream_options or {})
        self._description = location / "table.json"

    @property
    def folder(self) -> Location:
        """The data directory of the current generation."""
        return self.location / self.properties()[GENERATION_PROPERTY]

    def exists(self) -> bool:
        return self._description.exists() and self.folder.exists()

    def is_empty(self) -> bool:
        return not self.folder.has_data()

    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._description.read_text())["schema"])

    def properties(self) -> dict[str, str]:
        return json.loads(self._description.read_text())["properties"]

    def read(self) -> DataFrame:
        return self._read([self.folder]).drop(PARTITION_COLUMN)

    def read_partition(self, value: object) -> DataFrame:
        return self._read_partitions([str(value)])

    def alter(self, schema: StructType, properties: Mapping[str, str]) -> None:
        self._describe(schema, self.properties() | dict(properties))

    def start_append(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.format("parquet").start(self.folder.path)

    def overwrite_partitions(self, source: DataFrame | Location) -> None:
        """Overwrite the partitions present in `source`, a DataFrame or a staging directory."""
        data_dir = self.folder
        if isinstance(source, DataFrame):
            _write(source, data_dir, self._partition_by(), overwrite=True)
            return
        retired_dir = self.location / f"{data_dir.name}.retired" / source.name
        retired_dir.make_folder()
        existing_names = set(data_dir.names())
        for name in filter(
            lambda name: name.startswith(PARTITION_COLUMN), source.names()
        ):
            if name in existing_names:
                (data_dir / name).move_to(retired_dir / name)
            (source / name).move_to(data_dir / name)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `df` by rewriting only the affected partitions.

        `df` is evaluated once, so it can be a micro-batch of a stateful stream.
        """
        self.finish_upsert()
        if not keys or self.is_empty():
            self.overwrite_partitions(df)
            return
        staging_dir = ScratchFolder(self._staging, "changes")
        changes_df = materialize(df, staging_dir)
        if affected_partitions := self._partitions_of(changes_df):
            unmatched_df = get_unmatched_rows(
                self._read_partitions(affected_partitions), changes_df, keys
            )
            self.rewrite_partitions(unmatched_df.unionByName(changes_df), keys)
        staging_dir.remove()

    def upsert_partitions(self, df: DataFrame, keys: Sequence[str]) -> None:
        self.overwrite_partitions(df)

    def rewrite_partitions(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Write the new partitions once to a staging directory, then commit them by renaming.

        If a crash interrupts the commit, the next upsert completes it.
        """
        staging_dir = ScratchFolder(self._staging, "merge")
        _write(df, staging_dir, self._partition_by())
        (self._staging / "pending").write_text(staging_dir.name)
        self.finish_upsert()
        staging_dir.remove()

    def finish_upsert(self) -> None:
        pending_marker = self._staging / "pending"
        if pending_marker.exists() and (staging_dir_name := pending_marker.read_text()):
            self.overwrite_partitions(self._staging / staging_dir_name)
            pending_marker.write_text("")

    def _read_partitions(self, partitions: Sequence[str]) -> DataFrame:
        data_dir = self.folder
        partition_names = {
            f"{PARTITION_COLUMN}={partition}" for partition in partitions
        }
        return self._read(
            [data_dir / name for name in data_dir.names() if name in partition_names]
        )

    def _read_stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self.schema()).options(
            **self._stream_options
        )
        return reader.parquet(self.folder.path)

    def _create(
        self, schema: StructType, properties: Mapping[str, str], df: DataFrame | None
    ) -> None:
        data_dir = self.location / properties[GENERATION_PROPERTY]
        data_dir.make_folder()
        if df is not None:
            _write(df, data_dir, properties.get(PARTITION_BY_PROPERTY))
        self._describe(schema, properties)

    def _describe(self, schema: StructType, properties: Mapping[str, str]) -> None:
        metadata = {
            "properties": dict(properties),
            "schema": as_nullable(schema).jsonValue(),
        }
        self._description.write_text(json.dumps(metadata, indent=2))

    def _read(self, directories: Sequence[Location]) -> DataFrame:
        return self._spark.read.schema(self.schema()).parquet(*map(str, directories))

    @property
    def _staging(self) -> Location:
        return self.location / f"{self.folder.name}.staging"


def _write(
    df: DataFrame,
    output_dir: Location,
    partition_by: str | None,
    overwrite: bool = False,
) -> None:
    if partition_by is None:
        df.write.mode("append").parquet(output_dir.path)
        return
    # Rebalance to write one file per small partition and split large partitions across tasks.
    output_df = df.withColumn(PARTITION_COLUMN, F.expr(partition_by))
    writer = output_df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
        PARTITION_COLUMN
    )
    writer.option("partitionOverwriteMode", "dynamic")
    writer.mode("overwrite" if overwrite else "append").parquet(output_dir.path)
