"""Ingestion for directory endpoints, which return a full snapshot on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.operators.merge import get_latest_per_key, preview_merge
from lakelayers.session import cached
from lakelayers.tables.base import Table
from lakelayers.tables.partitioning import DEFAULT_BUCKETS, by_key_hash


def get_latest_records(landed_df: DataFrame, key: str) -> DataFrame:
    """Return the most recently ingested `record` and its `run_date` for each `key` field value.

    Records with a null key are skipped.
    """
    order_cols = ["run_date", "entry_no", "position"]
    keyed_df = landed_df.select(
        F.col("record")[key].alias("key"), "record", *order_cols
    )
    latest_df = get_latest_per_key(
        keyed_df.where(F.isnotnull("key")), ["key"], order_cols
    )
    return latest_df.select("record", "run_date")


def merge_snapshot(
    table: Table, landed_df: DataFrame, key: str, num_buckets: int = DEFAULT_BUCKETS
) -> None:
    """Upsert one run date's snapshot by `key`, creating the table if it does not exist.

    The table contains the record fields plus `first_seen` and `last_seen`. Snapshots can be
    replayed or applied out of order: an older snapshot never overwrites a newer row.
    """
    snapshot_df = get_latest_records(landed_df, key).select(
        "record.*",
        F.col("run_date").alias("first_seen"),
        F.col("run_date").alias("last_seen"),
    )
    if table.exists():
        table.finish_upsert()
        with cached(snapshot_df):
            merged_df = _merge_with_stored(
                snapshot_df, table.read_partitions_of(snapshot_df), key
            )
            table.rewrite_partitions(merged_df, [key])
    else:
        table.create(snapshot_df, by_key_hash([key], num_buckets))


def _merge_with_stored(
    snapshot_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Return the most recently seen row per key across both inputs, with the earliest `first_seen`."""
    old, new = F.col("old"), F.col("new")
    latest = F.when(old["last_seen"] > new["last_seen"], old).otherwise(new)
    merged = latest.withField(
        "first_seen", F.least(old["first_seen"], new["first_seen"])
    )
    return preview_merge(existing_df, snapshot_df, [key]).select(
        F.inline(F.array(merged))
    )
