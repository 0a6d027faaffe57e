"""Skew-safe window functions that stay parallel when one group contains most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.scratch import materialize


def with_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the running sum of `value` within each group, excluding the current row."""
    sliced = _range_partition(df, order_by, within)
    preceding = (Window.unboundedPreceding, -1)
    totals = sliced.groupBy("_slice").agg(F.sum(value).alias("_total"))
    slice_offset = F.sum("_total").over(
        _cross_slice_window(within).rowsBetween(*preceding)
    )
    local_sum = F.sum(value).over(
        Window.partitionBy("_slice").orderBy(*order_by).rowsBetween(*preceding)
    )
    return (
        sliced.withColumn("_inside", local_sum)
        .join(totals.select("_slice", slice_offset.alias("_carried")), "_slice")
        .select(
            *df.columns,
            (F.zeroifnull("_carried") + F.zeroifnull("_inside")).alias(output_col),
        )
    )


def with_neighbours(
    df: DataFrame, value: Column, order_by: str, within: Sequence[str]
) -> DataFrame:
    """Add the lag (`previous`) and lead (`next`) of `value` in each group, or null at its ends."""
    sliced = _range_partition(df, [F.col(order_by)], within)
    group_window = _cross_slice_window(within)
    slice_window = Window.partitionBy("_slice").orderBy(order_by)
    boundaries = sliced.groupBy("_slice").agg(
        F.min_by(value, order_by).alias("_first"),
        F.max_by(value, order_by).alias("_last"),
    )
    adjacent_boundaries = boundaries.select(
        "_slice",
        F.lag("_last").over(group_window).alias("_before"),
        F.lead("_first").over(group_window).alias("_after"),
    )
    local_neighbours = {
        "previous": F.lag(value).over(slice_window),
        "next": F.lead(value).over(slice_window),
    }
    return (
        sliced.withColumns(local_neighbours)
        .join(adjacent_boundaries, "_slice")
        .select(
            *df.columns,
            F.coalesce("previous", "_before").alias("previous"),
            F.coalesce("next", "_after").alias("next"),
        )
    )


def _range_partition(
    df: DataFrame, order_by: Sequence[Column], within: Sequence[str]
) -> DataFrame:
    """Range-partition each group into numbered slices, materialized to keep their bounds stable."""
    partitioned = df.repartitionByRange(*within, *order_by)
    partition_id = F.spark_partition_id().alias("_number")
    return materialize(
        partitioned.withColumn("_slice", F.struct(partition_id, *within))
    )


def _cross_slice_window(within: Sequence[str]):
    return Window.partitionBy(*(f"_slice.{name}" for name in within)).orderBy(
        "_slice._number"
    )
