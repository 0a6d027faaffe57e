"""Shared test helpers for building small synthetic corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeiou"]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "score",
        "label",
        "digest",
        "content",
        "rank",
        "salt",
        "_salt",
        "_key",
    ),
    *("kept", "size", "copies", "weight", "host", "path", "place", "lines", "odd.name"),
)


def generate_text(seed: object, num_words: int = 100) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng = Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + ("." if rng.random() < 0.1 else "") for word in words)


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Return `text` with the words at the given positions replaced by `word`."""
    return " ".join(
        word if i in positions else original for i, original in enumerate(text.split())
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one document per text and sequential IDs starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING")


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id BIGINT, label INT")


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "page_id BIGINT, url STRING, html STRING")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, typed as maps so they cannot be compared or hashed."""
    return df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("a"), F.lit(1)))
    )
