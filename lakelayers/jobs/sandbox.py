"""An isolated, per-job lake that reads recorded inputs in place."""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from functools import cache, reduce
from itertools import pairwise
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.filesystem import Location
from lakelayers.lake import Lake
from lakelayers.plans.definitions import Definitions
from lakelayers.plans.product import Product
from lakelayers.scratch import create_scratch_folder
from lakelayers.sources.feeds import Feed, ParquetFeed, create_empty_stream
from lakelayers.streaming.refresh import refresh

DEFINITION_FOLDER = Path(__file__).parent / "definitions"

TRIP_TOPIC = "trip_messages"
RIDE_TOPIC = "ride_messages"
TRIP_ARCHIVE = "trip_records"

# Maps each recorded stream to its arrival timestamp column.
_ARRIVAL_COLUMNS = {
    TRIP_TOPIC: "arrived_at",
    RIDE_TOPIC: "arrived_at",
    TRIP_ARCHIVE: "loaded_at",
}


@cache
def shipped(name: str) -> Product:
    """Load a bundled product definition from `DEFINITION_FOLDER`."""
    return Definitions.from_folder(DEFINITION_FOLDER).product(name)


def with_window_bounds(df: DataFrame) -> DataFrame:
    """Replace the `window` column, if present, with `window_start` and `window_end`."""
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    column_groups = (bounds if name == "window" else [name] for name in df.columns)
    return df.select(*(column for group in column_groups for column in group))


class StreamReplay:
    """Replays a recorded stream in arrival-time batches to simulate scheduled runs.

    Each batch is a filtered stream over the same files and stays empty until it is released.
    No data is copied, and a checkpointed query still processes every row exactly once.
    """

    def __init__(
        self, recording: ParquetFeed, arrival_column: str, cutoffs: Sequence[str]
    ):
        self._recording = recording
        bounds = pairwise([None, *cutoffs, None])
        self._waves = [
            _in_time_range(F.col(arrival_column), start, end) for start, end in bounds
        ]
        self._released = 0

    def release(self) -> None:
        """Make the next batch available to readers."""
        self._released += 1

    def __iter__(self) -> Iterator[int]:
        """Release the remaining batches one at a time, yielding each 1-based batch number."""
        while self._released < len(self._waves):
            self.release()
            yield self._released

    def identity(self) -> str:
        return f"replay of {self._recording.identity()}"

    def exists(self) -> bool:
        return self._recording.exists()

    def schema(self) -> StructType:
        return self._recording.schema()

    def read(self) -> DataFrame:
        is_released = reduce(operator.or_, self._waves[: self._released], F.lit(False))
        return self._recording.read().where(is_released)

    def read_stream(self) -> DataFrame:
        streams = [
            (
                self._recording.read_stream().where(batch_filter)
                if index < self._released
                else create_empty_stream(self._recording.location.parent, self.schema())
            )
            for index, batch_filter in enumerate(self._waves)
        ]
        return reduce(DataFrame.union, streams)


class Sandbox(Lake):
    """A lake that writes only to a new scratch folder, ignoring configured checkpoint paths."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.scratch = create_scratch_folder(spark, "lake")
        self._data = Location(spark, data_dir)
        self._replays: dict[str, StreamReplay] = {}
        super().__init__(spark, self.scratch.path)

    def recorded(self, name: str) -> ParquetFeed:
        return ParquetFeed(self._data / f"{name}.parquet")

    def replay(self, name: str, *cutoffs: str) -> StreamReplay:
        """Register a replay of a recorded stream, split into batches at the given UTC dates."""
        self._replays[name] = StreamReplay(
            self.recorded(name), _ARRIVAL_COLUMNS[name], cutoffs
        )
        return self._replays[name]

    def topic(self, name: str) -> Feed:
        return (
            self._stream(name)
            if name in (TRIP_TOPIC, RIDE_TOPIC)
            else super().topic(name)
        )

    def input_table(self, name: str) -> Feed:
        return self._stream(name) if name == TRIP_ARCHIVE else super().input_table(name)

    def checkpoints(
        self, table_name: str, checkpoint_path: str | None = None
    ) -> Location:
        return super().checkpoints(table_name)

    def read(self, table_name: str) -> DataFrame:
        """Read a table, flattening any `window` struct into start and end columns."""
        return with_window_bounds(self.table(table_name).read())

    def _stream(self, name: str) -> Feed:
        return self._replays.get(name) or self.recorded(name)


def refresh_and_read_gold(
    spark: SparkSession, data_dir: str, product_name: str
) -> DataFrame:
    """Stream all recorded input through a bundled product and return its gold table."""
    lake = Sandbox(spark, data_dir)
    product = shipped(product_name)
    refresh(product, lake)
    return lake.read(product.gold.table)


def _in_time_range(timestamp: Column, start: str | None, end: str | None) -> Column:
    start_filter = timestamp >= F.lit(start).cast("timestamp") if start else F.lit(True)
    return (
        start_filter & (timestamp < F.lit(end).cast("timestamp"))
        if end
        else start_filter
    )
