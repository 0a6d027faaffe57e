"""Join helpers for upserts. All join keys are compared with null-safe equality."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from lakelayers.functions.schemas import column, quoted

_ROUNDING_TOLERANCE = 1e-9


def get_unmatched_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows with no matching source key, which an upsert leaves unchanged."""
    return target.alias("target").join(
        source.alias("source"), _build_join_condition(keys), "left_anti"
    )


def preview_merge(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Preview an upsert, returning the `merge_action` and the `old` and `new` row for each key.

    The action is "updated", "inserted" (`old` is null) or "kept" (`new` equals `old`).
    """
    action = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "kept")
        .otherwise("updated")
    )
    new_row = F.coalesce("new", "old").alias("new")
    joined_df = _full_outer_join(target, source, keys)
    return joined_df.select(
        *map(column, keys), action.alias("merge_action"), "old", new_row
    )


def compare_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, with the `change` type and the `old` and `new` row.

    The change is "added", "removed" or "changed". Only common columns are compared. Doubles are
    compared with a tolerance for rounding errors caused by summation order.
    """
    old_row, new_row = F.col("old"), F.col("new")
    common_fields = (
        field for field in after_df.schema if field.name in before_df.columns
    )
    rows_match = reduce(
        operator.and_,
        (
            _values_match(old_row[f.name], new_row[f.name], f.dataType)
            for f in common_fields
        ),
    )
    change = (
        F.when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(~rows_match, "changed")
    )
    changes = _full_outer_join(before_df, after_df, keys).withColumn("change", change)
    return changes.where(F.isnotnull("change")).select(
        *map(column, keys), "change", "old", "new"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values.

    Uses an aggregate rather than a ranking window, so hot keys are reduced before the shuffle.
    """
    value_cols = [column(name) for name in df.columns if name not in keys]
    latest_row = F.max_by(
        F.struct(*value_cols), F.struct(*map(column, order_by))
    ).alias("latest")
    latest_df = df.groupBy(*map(column, keys)).agg(latest_row)
    return latest_df.select(*map(column, keys), "latest.*").select(
        *map(column, df.columns)
    )


def join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join `df` to `aggregated_df`, which has one row per key, adding its non-key columns.

    Spark splits a skewed key across tasks only if both sides are shuffled for the join, but an
    aggregate is already partitioned by key. The rebalance hint discards that partitioning.
    """
    aggregate_cols = [
        F.col(f"source.{quoted(name)}")
        for name in aggregated_df.columns
        if name not in keys
    ]
    source = aggregated_df.hint("rebalance").alias("source")
    return (
        df.alias("target")
        .join(source, _build_join_condition(keys), "left")
        .select("target.*", *aggregate_cols)
    )


def _full_outer_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on `keys`, with the target row as `old` and the source row as `new`."""

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return df.select(*map(column, keys), F.struct("*").alias("whole_row")).alias(
            alias
        )

    joined_df = pack_rows(target, "target").join(
        pack_rows(source, "source"), _build_join_condition(keys), "full"
    )
    coalesced_keys = (
        f"coalesce(source.{key}, target.{key}) AS {key}" for key in map(quoted, keys)
    )
    return joined_df.selectExpr(
        *coalesced_keys, "target.whole_row AS old", "source.whole_row AS new"
    )


def _values_match(left: Column, right: Column, data_type: DataType) -> Column:
    is_equal = left.eqNullSafe(right)
    if not isinstance(data_type, DoubleType):
        return is_equal
    tolerance = _ROUNDING_TOLERANCE * F.greatest(
        F.least(F.abs(left), F.abs(right)), F.lit(1)
    )
    return is_equal | (F.abs(left - right) <= tolerance).eqNullSafe(True)


def _build_join_condition(keys: Sequence[str]) -> Column:
    """Build a null-safe join condition. With no keys, each side is one row and they always match."""
    conditions = (f"target.{key} <=> source.{key}" for key in map(quoted, keys))
    return F.expr(" AND ".join(conditions) or "true")
