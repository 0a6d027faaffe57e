"""Audit reports on the records that each layer accepts, drops or double-counts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.functions.json import object_fields, decode_utf8
from lakelayers.operators.aggregate import TimeWindow
from lakelayers.operators.merge import join_aggregate
from lakelayers.scratch import materialize

# Exclusive upper bound of each lateness band, in hours.
_LATENESS_BAND_HOURS = {"open": 0, "hour": 1, "day": 24, "week": 7 * 24}


def summarize_partition_progress(messages: DataFrame) -> DataFrame:
    """Summarize consumed offsets, offset gaps and data volume for each topic partition."""
    message_count = F.count("*")
    first_offset = F.min("msg_offset")
    next_offset = F.max("msg_offset") + 1
    return messages.groupBy("topic", "msg_partition").agg(
        message_count.alias("messages"),
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        (next_offset - first_offset - message_count).alias("skipped_offsets"),
        F.sum(F.coalesce(F.octet_length("msg_value"), F.lit(0))).alias("value_bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )


def find_undeclared_fields(
    messages: DataFrame, declared_fields: Sequence[str]
) -> DataFrame:
    """Find top-level fields that appear in messages but are missing from the schema.

    `declared_as` names a declared field that differs only in ASCII case, if there is one.
    """
    declared_names = F.lit(list(declared_fields))
    payload_names = F.map_keys(object_fields(decode_utf8(F.col("msg_value"))))
    undeclared_df = messages.withColumn(
        "field_name", F.explode(F.array_except(payload_names, declared_names))
    )
    lowercase_name = _ascii_lower(F.col("field_name"))
    case_variants = F.filter(
        declared_names, lambda candidate: _ascii_lower(candidate) == lowercase_name
    )
    field_stats = undeclared_df.groupBy("field_name").agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    return field_stats.withColumn("declared_as", F.get(case_variants, 0))


def measure_field_adoption(df: DataFrame, key_col: str, field_name: str) -> DataFrame:
    """Report field adoption per key: `messages`, `with_field`, `first_at` and `before_first`.

    `df` must have an `arrived_at` column. `before_first` counts the messages that arrived before
    the field first appeared, or all of a key's messages if it never did.
    """
    # Counting depends on the first arrival time, so materialize a narrow projection for two passes.
    presence_df = materialize(
        df.select(key_col, "arrived_at", F.col(field_name).isNotNull().alias("present"))
    )
    first_seen_df = (
        presence_df.where("present")
        .groupBy(key_col)
        .agg(F.min("arrived_at").alias("first_at"))
    )
    is_before_first = F.col("first_at").isNull() | (
        F.col("arrived_at") < F.col("first_at")
    )
    grouped = join_aggregate(presence_df, first_seen_df, [key_col]).groupBy(key_col)
    return grouped.agg(
        F.count("*").alias("messages"),
        F.count_if("present").alias("with_field"),
        F.min("first_at").alias("first_at"),
        F.count_if(is_before_first).alias("before_first"),
    )


def measure_duplicate_impact(df: DataFrame, key_col: str, amount_col: str) -> DataFrame:
    """Report `messages` and `total` per key, with `resends` and `resent_total` for duplicates.

    Among messages with the same `msg_value`, all but one count as resends. Values are compared by
    SHA-256 digest, so only 32 bytes per value are shuffled.
    """
    digest = F.unhex(F.sha2("msg_value", 256))
    payload_counts = df.groupBy(digest, key_col, amount_col).agg(
        F.count("*").alias("copies")
    )
    copies = F.col("copies")
    return payload_counts.groupBy(key_col).agg(
        F.sum(copies).alias("messages"),
        F.sum(copies * F.col(amount_col)).alias("total"),
        F.sum(copies - 1).alias("resends"),
        F.sum(F.when(copies > 1, (copies - 1) * F.col(amount_col)).otherwise(0)).alias(
            "resent_total"
        ),
    )


def profile_lateness(df: DataFrame, window: TimeWindow, amount_col: str) -> DataFrame:
    """Count `messages` and sum their `total` by `arrival_date` and lateness `band`.

    Lateness is the time from the end of a row's window to its `arrived_at`.
    """
    windowed_df = df.select(
        F.window(window.time_column, window.duration), "arrived_at", amount_col
    )
    lateness = F.col("arrived_at") - F.col("window.end")
    bands = [
        F.when(lateness < F.make_dt_interval(hours=F.lit(hours)), band)
        for band, hours in _LATENESS_BAND_HOURS.items()
    ]
    grouped = windowed_df.groupBy(
        F.to_date("arrived_at").alias("arrival_date"),
        F.coalesce(*bands, F.lit("longer")).alias("band"),
    )
    return grouped.agg(F.count("*").alias("messages"), F.sum(amount_col).alias("total"))


def measure_filter_impact(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Count the rows `checked`, `failed` (false) and `unknown` (null) for each SQL `predicate`.

    `only_reason` counts the rows rejected by that predicate alone, which would pass without it.
    """
    conditions = [F.expr(sql).cast("boolean") for sql in predicates]
    violation_count = sum(F.when(condition, 0).otherwise(1) for condition in conditions)
    metrics = [
        F.struct(
            F.lit(sql).alias("predicate"),
            F.count("*").alias("checked"),
            F.count_if(~condition).alias("failed"),
            F.count_if(condition.isNull()).alias("unknown"),
            F.count_if(~condition.eqNullSafe(True) & (violation_count == 1)).alias(
                "only_reason"
            ),
        )
        for sql, condition in zip(predicates, conditions)
    ]
    return df.agg(F.array(*metrics).alias("figures")).select(F.inline("figures"))


def reconcile(key_col: str, *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of all inputs into one row per key, treating missing values as 0.

    The inputs are unioned rather than joined, so any number of them needs only one shuffle.
    """
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    metric_cols = [name for name in unioned_df.columns if name != key_col]
    totals = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols)
    return unioned_df.groupBy(key_col).agg(*totals)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
