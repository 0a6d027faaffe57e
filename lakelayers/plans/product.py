"""A data product: one source, refined through bronze, silver and gold."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import StructType

from lakelayers.errors import DefinitionError
from lakelayers.functions.schemas import as_nullable
from lakelayers.operators.aggregate import Aggregation
from lakelayers.tables.partitioning import (
    DEFAULT_BUCKETS,
    DEFAULT_PERIOD,
    PERIODS,
    by_key_hash,
    by_window_start,
)

LAYERS = ("bronze", "silver", "gold")

_TOPIC_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]+")


@dataclass(frozen=True)
class Source:
    """A product's input. Exactly one of `topic`, `landing` and `table` must be set.

    Attributes:
        topic: A topic of JSON messages.
        landing: A landing zone path. REST records at or below it are read.
        table: A table of decoded rows, or of raw messages if the product has a bronze layer.
        archive: A table of decoded rows that bronze unions with the topic or landing data.
        snapshot: Whether each run overwrites the landing data instead of retaining it by date.
    """

    topic: str | None = None
    landing: str | None = None
    table: str | None = None
    archive: str | None = None
    snapshot: bool = False

    def __post_init__(self) -> None:
        if sum(map(bool, (self.topic, self.landing, self.table))) != 1:
            raise DefinitionError(
                "source needs exactly one of topic, landing and table"
            )
        if self.topic and not _TOPIC_NAME_PATTERN.fullmatch(self.topic):
            raise DefinitionError(f"{self.topic!r} is not a topic name")
        if self.snapshot and not self.landing:
            raise DefinitionError("only a landing can be a snapshot")


@dataclass(frozen=True, kw_only=True)
class Layer:
    """Base layer config. Without a `table`, a layer is not materialized and runs within the next."""

    table: str | None
    checkpoint_path: str | None = None


@dataclass(frozen=True, kw_only=True)
class Bronze(Layer):
    """The bronze layer, with one decoded row per message or landed record.

    Attributes:
        schema_string: The fields to decode, as DDL.
        keep_envelope: Whether to keep each row's source metadata and each message's raw bytes.
        quarantine_table: A table for copies of messages that cannot be decoded without data loss.
    """

    schema_string: str
    keep_envelope: bool = False
    quarantine_table: str | None = None

    def schema(self) -> StructType:
        """Parse `schema_string` into a nullable schema. Requires an active Spark session."""
        parsed_schema = StructType.fromDDL(self.schema_string)
        if not isinstance(parsed_schema, StructType):
            raise DefinitionError("schema_string must list fields with their types")
        return as_nullable(parsed_schema)


@dataclass(frozen=True)
class Rejects:
    """The table for rows that fail silver's filters, and expressions that add rejection reasons."""

    table: str
    enrichments: tuple[str, ...] = ()


@dataclass(frozen=True, kw_only=True)
class Silver(Layer):
    """The silver layer, which applies transformations, enrichments and then filters to bronze."""

    transformations: tuple[str, ...] = ()
    enrichments: tuple[str, ...] = ()
    filters: tuple[str, ...] = ()
    rejects: Rejects | None = None

    @property
    def expressions(self) -> tuple[str, ...]:
        return self.transformations + self.enrichments


@dataclass(frozen=True)
class Rollup:
    """A second-level aggregation over the gold table."""

    table: str
    aggregation: Aggregation


@dataclass(frozen=True)
class TopList:
    """The top `limit` gold rows, in descending order of the SQL expression `by`."""

    table: str
    by: str
    limit: int


@dataclass(frozen=True, kw_only=True)
class Gold(Layer):
    """The gold layer, a running aggregate of silver maintained by upserts.

    Attributes:
        partition_period: The calendar period per partition, for windowed aggregations.
        buckets: The number of hash partitions, for non-windowed aggregations.
        change_log_table: A table that logs the groups changed in each batch.
    """

    table: str
    aggregation: Aggregation
    partition_period: str = DEFAULT_PERIOD
    buckets: int = DEFAULT_BUCKETS
    change_log_table: str | None = None
    rollup: Rollup | None = None
    top: TopList | None = None

    def __post_init__(self) -> None:
        if self.partition_period not in PERIODS:
            raise DefinitionError(
                f"partition_period must be one of {', '.join(PERIODS)}"
            )

    def partition_by(self, keys: Sequence[str]) -> str:
        """Return the partition expression for a gold or rollup table with these key columns."""
        if self.aggregation.window and "window" in keys:
            return by_window_start(self.partition_period)
        return by_key_hash(keys, self.buckets)


@dataclass(frozen=True)
class Product:
    """A parsed product definition. `bronze` is None if the source is already decoded."""

    name: str
    source: Source
    bronze: Bronze | None
    silver: Silver
    gold: Gold | None
