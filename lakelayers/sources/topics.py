"""Topic and broker interfaces, and a Parquet-backed implementation."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.filesystem import Location
from lakelayers.functions.json import encode_object
from lakelayers.sources.feeds import Feed, ParquetFeed

MESSAGE_SCHEMA = (
    StructType()
    .add("msg_offset", "long")
    .add("msg_partition", "integer")
    .add("topic", "string")
    .add("msg_key", "binary")
    .add("msg_value", "binary")
    .add("arrived_at", "timestamp")
    .add("time_type", "integer")
)

_LOG_APPEND_TIME = 1

# The low bits of `monotonically_increasing_id` hold the row index within a Spark partition.
_ROW_INDEX_MASK = (1 << 33) - 1


class Topic(Feed, Protocol):
    """A feed of messages in `MESSAGE_SCHEMA`, read from the earliest offset."""

    def publish(self, df: DataFrame) -> None:
        """Synchronously publish each row as a JSON message without a key."""


class Broker(Protocol):
    def topic(self, spark: SparkSession, name: str) -> Topic: ...


@dataclass(frozen=True)
class FileBroker:
    """A broker that stores each topic in `<folder>/<name>.parquet`, for recorded traffic and tests.

    `stream_options` are passed to Spark's file source; `maxBytesPerTrigger` limits the batch size.
    """

    folder: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def topic(self, spark: SparkSession, name: str) -> FileTopic:
        location = Location(spark, self.folder) / f"{name}.parquet"
        return FileTopic(name, location, self.stream_options)


class FileTopic(ParquetFeed):
    """A topic on a `FileBroker`."""

    def __init__(
        self,
        name: str,
        location: Location,
        stream_options: Mapping[str, str] | None = None,
    ):
        super().__init__(location, stream_options)
        self.name = name

    def identity(self) -> str:
        return f"topic {self.name} in {self.location.qualified()}"

    def exists(self) -> bool:
        """Return whether the location is an empty folder or holds messages, not another table."""
        if not self.location.has_data():
            return self.location.exists()
        return "msg_value" in super().schema().names

    def schema(self) -> StructType:
        return MESSAGE_SCHEMA

    def publish(self, df: DataFrame) -> None:
        """Append each Spark partition to a topic partition, after the topic's highest offset."""
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        self.append(
            df.select(
                (row_index + self._next_offset()).alias("msg_offset"),
                F.spark_partition_id().alias("msg_partition"),
                F.lit(self.name).alias("topic"),
                F.lit(None).cast("binary").alias("msg_key"),
                encode_object("*").alias("msg_value"),
                F.current_timestamp().alias("arrived_at"),
                F.lit(_LOG_APPEND_TIME).alias("time_type"),
            )
        )

    def _next_offset(self) -> int:
        if not self.location.has_data():
            return 0
        (max_offset,) = self.read().select(F.max("msg_offset")).first()
        return 0 if max_offset is None else max_offset + 1
