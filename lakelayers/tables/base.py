"""The storage-independent table interface used by the layers."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakelayers.errors import LakeError
from lakelayers.tables.partitioning import SINGLE_PARTITION_EXPR

# Table property keys.
GENERATION_PROPERTY = "lakelayers.generation"
PARTITION_BY_PROPERTY = "lakelayers.partition_by"

# Stores the value of a table's partition expression. Hidden from readers of the table.
PARTITION_COLUMN = "lake_partition"


def new_generation_id() -> str:
    return uuid.uuid4().hex[:12]


class Table(ABC):
    """A named, single-writer table.

    Each call to `create` starts a new generation. Checkpoints are named after the generation, so
    a table and its checkpoint can only be reset together.
    """

    name: str

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def is_empty(self) -> bool: ...

    @abstractmethod
    def schema(self) -> StructType: ...

    @abstractmethod
    def properties(self) -> dict[str, str]: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def alter(self, schema: StructType, properties: Mapping[str, str]) -> None:
        """Evolve the table to a wider schema and set properties, without rewriting data."""

    @abstractmethod
    def start_append(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query that appends each micro-batch exactly once."""

    @abstractmethod
    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Update rows with matching keys and insert the rest; never delete.

        `df` must be unique on `keys`. If `keys` is empty, `df` overwrites the table.
        """

    @abstractmethod
    def _read_stream(self) -> DataFrame: ...

    @abstractmethod
    def _read_partitions(self, partitions: Sequence[str]) -> DataFrame: ...

    @abstractmethod
    def _create(
        self, schema: StructType, properties: Mapping[str, str], df: DataFrame | None
    ) -> None: ...

    def read_stream(self) -> DataFrame:
        """Return a stream of the existing rows, followed only by later appends."""
        if PARTITION_BY_PROPERTY in self.properties():
            raise LakeError(
                f"{self.name} is upserted, so a stream would count its rows again"
            )
        return self._read_stream()

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions that the rows of `df` belong to."""
        return self._read_partitions(self._partitions_of(df))

    def create(
        self,
        df_or_schema: DataFrame | StructType,
        partition_by: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create a new generation from a DataFrame, or an empty one from a schema.

        A table without a `partition_by` expression is append-only.
        """
        properties = {GENERATION_PROPERTY: new_generation_id(), **(properties or {})}
        if partition_by:
            properties[PARTITION_BY_PROPERTY] = partition_by
        if isinstance(df_or_schema, DataFrame):
            self._create(df_or_schema.schema, properties, df_or_schema)
        else:
            self._create(df_or_schema, properties, None)

    def upsert_partitions(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert whole partitions. `df` must contain every key of the affected partitions."""
        self.upsert(df, keys)

    def rewrite_partitions(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Like `upsert_partitions`, for a `df` that reads from the partitions it replaces."""
        self.upsert(df, keys)

    def finish_upsert(self) -> None:
        """Complete an upsert interrupted by a crash, for formats without atomic commits."""

    def create_or_upsert(
        self, df: DataFrame, keys: Sequence[str], partition_by: str
    ) -> None:
        """Upsert `df` if the table exists; otherwise create the table from it."""
        if self.exists():
            self.upsert(df, keys)
        else:
            self.create(df, partition_by)

    def generation(self) -> str | None:
        return self.properties().get(GENERATION_PROPERTY) if self.exists() else None

    def identity(self) -> str:
        return f"table {self.name}, generation {self.generation()}"

    def _partition_by(self) -> str:
        if partition_by := self.properties().get(PARTITION_BY_PROPERTY):
            return partition_by
        raise LakeError(f"{self.name} has no partitions, and can only be appended to")

    def _partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`: one per day or bucket, not per row."""
        partition_by = self._partition_by()
        if partition_by == SINGLE_PARTITION_EXPR:
            return [SINGLE_PARTITION_EXPR]
        partitions_df = df.selectExpr(f"string({partition_by})").distinct()
        return [partition for (partition,) in partitions_df.collect()]
