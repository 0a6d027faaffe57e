"""Partition expressions for tables that are upserted.

An upsert rewrites the affected partitions, so their size bounds its cost. Each expression is SQL
over the table's key columns that evaluates to a non-null integer or date.
"""

from __future__ import annotations

from collections.abc import Sequence

from lakelayers.functions.schemas import quoted

SINGLE_PARTITION_EXPR = "0"

PERIODS = ("day", "week", "month", "year")
DEFAULT_PERIOD = "day"

DEFAULT_BUCKETS = 16
_TARGET_BUCKET_BYTES = 1 << 30


def by_window_start(period: str) -> str:
    """Partition by the window start truncated to `period`, so old periods are not rewritten."""
    return f"to_date(date_trunc('{period}', `window`.start))"


def is_partitioned_by_window(partition_by: str) -> bool:
    return partition_by in map(by_window_start, PERIODS)


def by_key_hash(keys: Sequence[str], num_buckets: int) -> str:
    """Hash-partition keys evenly across a fixed number of buckets."""
    if not keys or num_buckets == 1:
        return SINGLE_PARTITION_EXPR
    return f"pmod(xxhash64({', '.join(map(quoted, keys))}), {num_buckets})"


def estimate_bucket_count(table_bytes: int) -> int:
    """Return a bucket count that limits a single-row update to rewriting one typical-size file."""
    return max(DEFAULT_BUCKETS, table_bytes // _TARGET_BUCKET_BYTES)
