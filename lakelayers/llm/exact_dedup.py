"""Exact deduplication with skew-safe salted aggregation, using only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.documents import document_key, filter_documents_by_key
from lakelayers.operators.skew import salted_join, get_shuffle_partitions
from lakelayers.scratch import materialize

_WHITESPACE = " \t\n\x0b\x0c\r"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group documents whose texts are identical after removing ASCII whitespace.

    Each group keeps the document with the longest text, breaking ties by lowest id. Returns one
    row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, the `digest` of the text without
    whitespace, and the row's `key`. Grouping compares the full content, so the result is correct
    even if `digest` has hash collisions.

    Null, empty and blank texts form one group. Null ids sort first. Duplicate rows are all counted
    and get the same result. Other columns are ignored, and empty input returns an empty result.
    """
    hashed = _normalize_and_hash(docs, digest)
    canonical = materialize(_select_canonical_documents(hashed))
    if canonical.groupBy("digest").count().where("count > 1").isEmpty():
        # There are no hash collisions, so join on the digest to avoid shuffling the text again.
        joined = salted_join(
            materialize(hashed.select("key", "digest")), canonical, "digest"
        )
    else:
        contents = hashed.select(F.col("key").alias("winner"), "content").distinct()
        joined = salted_join(
            hashed, canonical.drop("digest").join(contents, "winner"), "content"
        )
    return joined.select(
        "key.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("key") == F.col("winner")).alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the one row per group that `find_exact_duplicates` keeps, with all its columns."""
    canonical_keys = _select_canonical_documents(
        _normalize_and_hash(docs, sha256)
    ).select(F.col("winner").alias("key"))
    return filter_documents_by_key(docs, materialize(canonical_keys))


def _normalize_and_hash(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Return each row's `key`, whitespace-free `content`, `digest` and `rank` among duplicates."""
    text = F.coalesce("text", F.lit(""))
    content = text
    for character in _WHITESPACE:
        content = F.replace(content, F.lit(character))
    rank = F.struct(-F.length(text), document_key())
    normalized = docs.select(rank.alias("rank"), content.alias("content"))
    return normalized.select("*", "rank.key", digest(F.col("content")).alias("digest"))


def _select_canonical_documents(hashed: DataFrame) -> DataFrame:
    """Return the `digest`, canonical key (`winner`) and `group_size` of each distinct content.

    All three stages group by digest and full content. Rows in a partition share a salt, so the
    partial aggregation before the first shuffle leaves one row per content and partition. That
    shuffle aggregates within each salt, and the second aggregates across salts. Using the square
    root of the shuffle partition count as the number of salts balances the two stages, so both
    see few rows even for the largest group.
    """
    num_salts = max(2, round(get_shuffle_partitions(hashed.sparkSession) ** 0.5))
    best_per_salt = (
        hashed.withColumn("salt", F.spark_partition_id() % num_salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min("rank").alias("rank"), F.count("*").alias("group_size"))
    )
    return (
        best_per_salt.groupBy("digest", "content")
        .agg(
            F.min("rank")["key"].alias("winner"),
            F.sum("group_size").alias("group_size"),
        )
        .drop("content")
    )
