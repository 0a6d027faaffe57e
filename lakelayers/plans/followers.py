"""Tables derived from a gold table and updated after each of its batches.

They provide what a single streaming aggregation cannot: exact distinct counts, rankings and history.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.functions.schemas import column
from lakelayers.operators.aggregate import aggregate
from lakelayers.plans.product import Gold
from lakelayers.tables.base import Table
from lakelayers.tables.partitioning import (
    SINGLE_PARTITION_EXPR,
    is_partitioned_by_window,
)


class DerivedTable(ABC):
    """A table that is derived from gold. It is created and reset together with gold."""

    table: Table
    schema: StructType
    partition_by: str = SINGLE_PARTITION_EXPR

    @abstractmethod
    def update(self, gold: Table, changes_df: DataFrame, batch_id: int) -> None:
        """Update this table after `changes_df` is upserted into `gold`. Must be idempotent."""


class ChangeLog(DerivedTable):
    """A log of the groups changed in each batch and their cumulative values, by `batch_id`."""

    partition_by = "batch_id"

    def __init__(self, table: Table, gold_sample: DataFrame, gold_keys: Sequence[str]):
        self.table = table
        self.schema = self._entries(gold_sample, 0).schema
        self._keys = ("batch_id", *gold_keys)

    def update(self, gold: Table, changes_df: DataFrame, batch_id: int) -> None:
        self.table.upsert_partitions(self._entries(changes_df, batch_id), self._keys)

    @staticmethod
    def _entries(changes_df: DataFrame, batch_id: int) -> DataFrame:
        return changes_df.select(F.lit(batch_id).cast("long").alias("batch_id"), "*")


class RollupTable(DerivedTable):
    """The gold table re-aggregated at a coarser grain.

    Grouping gold by one extra key and counting that key here gives an exact distinct count,
    without collecting all of a group's values into a single set.
    """

    def __init__(self, table: Table, gold_sample: DataFrame, gold: Gold):
        self._aggregation = gold.rollup.aggregation
        # Allow grouping by gold keys only: measures change, which would leave stale groups behind.
        keys_df = gold_sample.select(
            *map(column, gold.aggregation.key_columns(gold_sample))
        )
        keys_df.selectExpr(*self._aggregation.group_by)

        sample = aggregate(gold_sample, self._aggregation)
        self._keys = self._aggregation.key_columns(sample)
        self.table = table
        self.schema = sample.schema
        self.partition_by = gold.partition_by(self._keys)

    def update(self, gold: Table, changes_df: DataFrame, batch_id: int) -> None:
        # Groups that keep gold's window never span partitions, so only changed partitions are read.
        keeps_window = (
            is_partitioned_by_window(self.partition_by)
            and self._aggregation.window is None
        )
        gold_df = gold.read_partitions_of(changes_df) if keeps_window else gold.read()
        self.table.upsert_partitions(aggregate(gold_df, self._aggregation), self._keys)


class TopNTable(DerivedTable):
    """The top N gold rows, with ties broken by ascending key."""

    def __init__(
        self,
        table: Table,
        gold_sample: DataFrame,
        gold_keys: Sequence[str],
        by: str,
        limit: int,
    ):
        self.table = table
        self._order = [F.expr(by).desc(), *map(column, gold_keys)]
        self._limit = limit
        self.schema = self._top(gold_sample).schema

    def update(self, gold: Table, changes_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(self._top(gold.read()), keys=())

    def _top(self, df: DataFrame) -> DataFrame:
        return df.orderBy(*self._order).limit(self._limit)
