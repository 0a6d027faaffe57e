"""Helpers for keying, deduplicating and filtering the rows of a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "STRUCT<doc_id: BIGINT, hash: BIGINT>"


def document_key(*extra_columns: str) -> Column:
    """Build a composite `key` from `doc_id` and a hash of `text` and any `extra_columns`.

    Operator results are joined back on this key, so they match the right rows even when IDs are
    null or duplicated. Keys sort by ID, nulls first.
    """
    # Match the key's exact type when read back from storage, or a join would cast and reshuffle.
    return (
        F.struct("doc_id", F.xxhash64("text", *extra_columns))
        .cast(KEY_TYPE)
        .alias("key")
    )


def to_keyed_rows(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Pack each document into a `row` struct alongside its `key` to avoid column name conflicts."""
    return docs.select(document_key(*extra_columns), F.struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate `to_keyed_rows` by key, keeping the row whose non-text columns sort first."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        to_keyed_rows(docs, *extra_columns)
        .groupBy("key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each matching `key` in `keys`."""
    distinct_keys = keys.select("key").distinct()
    return (
        deduplicate_by_key(docs).join(distinct_keys, "key", "left_semi").select("row.*")
    )
