"""The common source interface, and an implementation for externally written Parquet data."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakelayers.filesystem import Location

# By default, a file stream stops tracking files a week older than its newest one. It would then
# skip a file moved in with an old modification time, and reprocess a file that is rewritten.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


class Feed(Protocol):
    """An append-only source that supports batch and streaming reads."""

    def identity(self) -> str:
        """Return an identifier that changes whenever this feed's checkpoints become invalid."""

    def exists(self) -> bool: ...

    def schema(self) -> StructType: ...

    def read(self) -> DataFrame: ...

    def read_stream(self) -> DataFrame: ...


def create_empty_stream(folder: Location, schema: StructType) -> DataFrame:
    """Create a file stream that matches no files. The folder need not exist."""
    return folder.spark.readStream.schema(schema).parquet(
        str(folder / "{no-such-file}")
    )


class ParquetFeed:
    """A feed backed by a single Parquet file or an append-only folder of Parquet files."""

    def __init__(
        self, location: Location, stream_options: Mapping[str, str] | None = None
    ):
        self.location = location
        self._spark = location.spark
        self._stream_options = MAX_FILE_AGE_OPTIONS | dict(stream_options or {})
        self._stored_schema: StructType | None = None

    def identity(self) -> str:
        return f"files {self.location.qualified()}"

    def exists(self) -> bool:
        return self.location.exists()

    def schema(self) -> StructType:
        if self._stored_schema is None:
            self._stored_schema = self._spark.read.parquet(self.location.path).schema
        return self._stored_schema

    def read(self) -> DataFrame:
        return self._spark.read.schema(self.schema()).parquet(self.location.path)

    def read_stream(self) -> DataFrame:
        location = self.location
        if location.is_file():
            # A file stream requires a folder or a glob, so wrap the file name in a glob.
            location = location.parent / f"{{{location.name}}}"
        reader = self._spark.readStream.schema(self.schema()).options(
            **self._stream_options
        )
        return reader.parquet(location.path)

    def append(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.location.path)
