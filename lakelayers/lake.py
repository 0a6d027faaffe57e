"""Resolve the names in a product definition to tables, topics and storage locations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from lakelayers.errors import LakeError
from lakelayers.filesystem import Location
from lakelayers.session import configure, is_local
from lakelayers.sources.feeds import Feed, ParquetFeed
from lakelayers.sources.files import safe_name
from lakelayers.sources.landing import LandingZone
from lakelayers.sources.topics import Broker, FileBroker, Topic
from lakelayers.tables.base import Table
from lakelayers.tables.catalog import CatalogTable
from lakelayers.tables.parquet import ParquetTable

_GLOB_CHARACTERS = set("*?[]{}\\")


@dataclass
class Lake:
    """Storage and connections for one deployment. Product definitions run unchanged on any lake.

    Attributes:
        root: Shared directory for tables, checkpoints and landed files.
        broker: Message broker for topics. Defaults to a file broker under `<root>/topics`.
        catalog_format: If set, store tables in the catalog in this format instead of under `root`.
        external_tables: Paths of externally managed Parquet data, keyed by name in definitions.
        stream_options: Options for every table or file stream, such as `maxBytesPerTrigger`.
    """

    spark: SparkSession
    root: str
    broker: Broker | None = None
    catalog_format: str | None = None
    external_tables: Mapping[str, str] = field(default_factory=dict)
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if _GLOB_CHARACTERS & set(self.location.qualified()):
            raise LakeError(
                f"Spark would read {self.root} as a pattern; choose another folder"
            )
        shared_prefixes = "file:", self.spark.conf.get("spark.checkpoint.dir", "file:")
        is_local_fs = self.location.qualified().startswith("file:")
        if (
            is_local_fs
            and not self.root.startswith(shared_prefixes)
            and not is_local(self.spark)
        ):
            raise LakeError(
                f"{self.root} is local to each machine; spell a shared mount as file:"
            )
        configure(self.spark)

    @property
    def location(self) -> Location:
        return Location(self.spark, self.root)

    def table(self, name: str) -> Table:
        """Return a managed table; by default "gold.fares" maps to `<root>/tables/gold/fares`."""
        if self.catalog_format:
            return CatalogTable(
                self.spark, name, self.catalog_format, self.stream_options
            )
        relative_path = "/".join(map(safe_name, name.split(".")))
        return ParquetTable(
            name, self.location / "tables" / relative_path, self.stream_options
        )

    def input_table(self, name: str) -> Feed:
        """Return the external table with this name, falling back to the managed table."""
        if name in self.external_tables:
            location = Location(self.spark, self.external_tables[name])
            return ParquetFeed(location, self.stream_options)
        return self.table(name)

    def topic(self, name: str) -> Topic:
        broker = self.broker or FileBroker(
            str(self.location / "topics"), self.stream_options
        )
        return broker.topic(self.spark, name)

    def landing_zone(
        self, dated: bool = False, packed: bool = False, direct: bool = False
    ) -> LandingZone:
        """Return the landing zone for dated history or current snapshots.

        The two use separate directories so that no reader picks up both.
        """
        directory = self.location / "landing" / ("dated" if dated else "current")
        return LandingZone(directory, dated, packed, direct)

    def status_table(self, manifest_name: str = "manifest") -> ParquetTable:
        """Return the table of ingestion run statuses for a manifest."""
        return ParquetTable(
            manifest_name, self.location / "statuses" / safe_name(manifest_name)
        )

    def checkpoints(
        self, table_name: str, checkpoint_path: str | None = None
    ) -> Location:
        """Return the directory containing a table's checkpoints, one per generation.

        A relative `checkpoint_path` is resolved against the lake root.
        """
        path = checkpoint_path or "checkpoints"
        is_absolute = path.startswith("/") or urlparse(path).scheme
        directory = Location(self.spark, path) if is_absolute else self.location / path
        return directory / safe_name(table_name)
