"""Gold layer: grouped SQL aggregations, optionally over tumbling time windows."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.schemas import find_duplicate_names


@dataclass(frozen=True)
class TimeWindow:
    """Half-open tumbling windows of a duration such as "10 minutes", aligned to 1970-01-01 UTC."""

    time_column: str
    duration: str


@dataclass(frozen=True)
class Aggregation:
    """SQL aggregate `expressions` and SQL grouping keys. Global if there are no keys or window."""

    expressions: tuple[str, ...]
    group_by: tuple[str, ...] = ()
    window: TimeWindow | None = None

    def __str__(self) -> str:
        keys = list(self.group_by)
        if self.window:
            keys.insert(
                0, f"window({self.window.time_column}, '{self.window.duration}')"
            )
        return f"{', '.join(self.expressions)} GROUP BY ({', '.join(keys)})"

    def key_columns(self, aggregated_df: DataFrame) -> tuple[str, ...]:
        """Return the names of the grouping columns in this aggregation's result."""
        return tuple(aggregated_df.columns[: -len(self.expressions)])


def aggregate(df: DataFrame, aggregation: Aggregation) -> DataFrame:
    """Aggregate to one row per group: `window` (if any), then the keys, then the measures.

    Null keys form their own group, but rows with a null window timestamp are dropped.
    """
    keys = [F.expr(sql) for sql in aggregation.group_by]
    source_exprs = [*aggregation.group_by, *aggregation.expressions]
    if window := aggregation.window:
        keys.insert(0, F.window(F.expr(window.time_column), window.duration))
        source_exprs.insert(0, "window")
    aggregated_df = df.groupBy(*keys).agg(*map(F.expr, aggregation.expressions))

    # Spark names both origin.id and finish.id "id", so rename duplicates after their SQL.
    duplicate_names = find_duplicate_names(aggregated_df.columns)
    if not duplicate_names:
        return aggregated_df
    output_names = [
        re.sub(r"\W+", "_", sql).strip("_") if name.lower() in duplicate_names else name
        for name, sql in zip(aggregated_df.columns, source_exprs)
    ]
    return aggregated_df.toDF(*output_names)
