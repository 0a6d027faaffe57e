"""Salted joins that distribute skewed keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT_COLUMN = "_salt"

# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 100


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    census: DataFrame | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` on a possibly skewed key, using null-safe equality."""
    df, lookup_df = add_salt_columns(df, lookup_df, [join_key], census, counts)
    lookup_df = lookup_df.withColumnsRenamed({join_key: "_key", SALT_COLUMN: "_copy"})
    condition = F.col(join_key).eqNullSafe(F.col("_key")) & (
        F.col(SALT_COLUMN) == F.col("_copy")
    )
    return df.join(lookup_df, condition, how).drop("_key", SALT_COLUMN, "_copy")


def add_salt_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    census: DataFrame | None = None,
    counts: DataFrame | None = None,
    spread_by: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add `SALT_COLUMN` to both sides of a lookup join, for use alongside `join_keys`.

    A hot key has more than one task's share of the rows, and gets one salt per share. Only the hot
    keys' rows in `lookup_df` are replicated. There are fewer hot keys than tasks, which bounds the
    broadcast size. The salt is derived from the `spread_by` column, or else from the partition ID:
    unlike a random salt, both are stable across task retries.

    Counting rows per key requires a shuffle. If `df` is expensive to compute, pass a cheaper
    DataFrame with the same keys as `census`. To reuse precomputed counts, pass `counts` instead:
    one row per key, with its row count in the last column. Keys known to be rare may be omitted.
    """
    if counts is None:
        hot_keys = _find_hot_keys_from_rows(df if census is None else census, join_keys)
    else:
        hot_keys = _find_hot_keys_from_counts(counts)
    if hot_keys is None:
        return df.withColumn(SALT_COLUMN, F.lit(0)), lookup_df.withColumn(
            SALT_COLUMN, F.lit(0)
        )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            hot_keys, F.xxhash64(*join_keys) == F.col("_hash"), "left"
        )
        return joined_df.select("*", salt.alias(SALT_COLUMN)).drop("_hash", "_salts")

    num_salts = F.coalesce("_salts", F.lit(1))
    salt_source = F.xxhash64(spread_by) if spread_by else F.spark_partition_id()
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return add_salt(df, F.pmod(salt_source, num_salts)), add_salt(lookup_df, all_salts)


def _find_hot_keys_from_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    total = df.count()
    return _find_hot_keys(
        df.groupBy(F.xxhash64(*keys).alias("_hash")).count(), total, most=total
    )


def _find_hot_keys_from_counts(counts: DataFrame) -> DataFrame | None:
    *keys, count_column = counts.columns
    hashed_df = counts.select(F.xxhash64(*keys), count_column).toDF("_hash", "count")
    total, max_count = hashed_df.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    return _find_hot_keys(hashed_df, total, max_count)


def _find_hot_keys(counts: DataFrame, total: int, most: int) -> DataFrame | None:
    """Return each hot key's `_hash` and salt count (`_salts`), or None if no key is hot.

    `total` is the sum of the `count` column, and `most` is an upper bound on any single count.
    """
    spark = counts.sparkSession
    rows_per_task = max(total // get_shuffle_partitions(spark) + 1, _MIN_ROWS_PER_TASK)
    if most <= rows_per_task:
        return None
    num_salts = F.ceil(F.col("count") / rows_per_task).alias("_salts")
    hot_keys = counts.select("_hash", num_salts).where("_salts > 1").toArrow()
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None
