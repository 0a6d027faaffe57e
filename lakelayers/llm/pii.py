"""Detect PII by bootstrapping: use the contexts of known identifiers to discover new ones.

Identifiers and their context patterns form a bipartite graph over the whole corpus. Starting from
the seeds, each iteration scores patterns by the identifiers they match, then scores identifiers
by the trusted patterns that match them (based on Agichtein and Gravano, 2000).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.llm.documents import KEY_TYPE, document_key
from lakelayers.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    find_candidate_spans,
    extract_context_patterns,
)
from lakelayers.llm.tasks import split_text_batches
from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize

_MENTION_COLUMNS = (
    f"key {KEY_TYPE}, base_kind STRING, start BIGINT, end BIGINT, instance BINARY, "
    "patterns ARRAY<STRING>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings that control how confidence propagates from the seeds.

    A pattern's confidence for a kind is the fraction of its distinct identifiers that are of that
    kind. `doubt` is a smoothing term added to the denominator, so a pattern needs support from
    several identifiers. Patterns scoring at least `min_confidence` are trusted. Each of the
    `iterations` expands one more hop from the seeds, which also increases semantic drift.
    """

    min_confidence: float = 0.6
    doubt: float = 2.0
    iterations: int = 3


def detect_pii(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    method: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per PII span, with code point offsets `start` and `end` (exclusive).

    The other columns are `doc_id`, `kind`, `confidence`, `is_base` and the document `key`. Base
    spans are valid email addresses, IP addresses, card numbers and phone numbers. They are always
    reported and serve as seeds, along with optional `seeds` (`value`, `kind`) for custom kinds.
    Once an identifier is discovered, all its occurrences are reported. Ties between kinds go to
    the alphabetically last. Intermediate tables store only hashes of identifiers and contexts.

    Null and empty texts produce no spans, and null ids are preserved. Duplicate rows produce
    duplicate spans but do not increase a pattern's support. Other input columns are ignored, and
    empty input returns an empty DataFrame.
    """
    texts = docs.where(F.col("text").rlike(PII_PREFILTER_PATTERN)).select(
        document_key(), "text"
    )
    mentions = texts.mapInArrow(_extract_mentions, _MENTION_COLUMNS)
    hashed_patterns = F.transform("patterns", lambda pattern: F.xxhash64(pattern))
    mentions = materialize(mentions.withColumn("patterns", hashed_patterns))

    is_base = F.col("base_kind").isNotNull()
    base_spans = mentions.where(is_base).withColumn("kind", F.col("base_kind"))
    base_spans = base_spans.withColumn("confidence", F.lit(1.0))
    all_seeds = base_spans.select("instance", "kind")
    if seeds is not None:
        custom_seeds = seeds.select(F.unhex(F.md5(F.lower("value"))), "kind").dropna()
        all_seeds = all_seeds.union(custom_seeds)
    known_pii = _bootstrap(mentions, all_seeds, method)

    spans = base_spans.unionByName(
        salted_join(mentions.where(~is_base), known_pii, "instance")
    )
    return spans.select(
        "key.doc_id",
        "kind",
        "start",
        "end",
        "confidence",
        is_base.alias("is_base"),
        "key",
    )


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, method: BootstrapConfig
) -> DataFrame:
    """Return the `kind` and `confidence` of each seed or discovered `instance`."""
    edges = mentions.select("instance", F.explode("patterns").alias("pattern"))
    edges = materialize(edges.distinct())
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("instances"))
    seeds = known_pii = _select_most_likely_kinds(
        seeds.withColumn("confidence", F.lit(1.0))
    )
    for _ in range(method.iterations):
        trusted_patterns = (
            salted_join(edges, known_pii, "instance")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"))
            .join(instance_counts, "pattern")
            .withColumn(
                "trust",
                F.round(F.col("support") / (F.col("instances") + method.doubt), 9),
            )
            .where(F.col("trust") >= method.min_confidence)
        )
        candidates = (
            salted_join(edges, trusted_patterns, "pattern")
            .groupBy("instance", "kind")
            .agg(F.round(1 - F.product(1 - F.col("trust")), 9).alias("confidence"))
        )
        prev_pii = known_pii
        known_pii = _select_most_likely_kinds(seeds.unionByName(candidates))
        if known_pii.count() == prev_pii.count():
            break
    return known_pii


def _select_most_likely_kinds(instances: DataFrame) -> DataFrame:
    best = instances.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return materialize(best.select("instance", "best.*"))


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        mentions = [
            (
                row_idx,
                kind,
                start,
                end,
                text[start:end],
                extract_context_patterns(text, start, end),
            )
            for row_idx, text in enumerate(chunk["text"].to_pylist())
            for kind, start, end in find_candidate_spans(text)
        ]
        if mentions:
            row_indices, kinds, starts, ends, values, patterns = map(
                list, zip(*mentions)
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row_indices),
                    "base_kind": pa.array(kinds, pa.string()),
                    "start": starts,
                    "end": ends,
                    "instance": [_hash_identifier(value) for value in values],
                    "patterns": pa.array(patterns, pa.list_(pa.string())),
                }
            )


def _hash_identifier(value: str) -> bytes:
    return hashlib.md5(value.lower().encode(), usedforsecurity=False).digest()
