"""Detect benchmark items in training documents using BM25 retrieval and overlap verification.

Terms are word bigrams, ignoring case and punctuation. Items are indexed as overlapping chunks of
32 terms, and documents are queried as overlapping passages of 64 terms, so any copy of a chunk is
fully contained in at least one passage.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelayers.llm.bm25 import Bm25Index
from lakelayers.llm.documents import KEY_TYPE, document_key, to_keyed_rows
from lakelayers.llm.tasks import BroadcastObject, split_text_batches
from lakelayers.llm.words import (
    RaggedArray,
    hash_words,
    letters_and_digits,
    hash_ngrams,
    compute_rolling_hashes,
)
from lakelayers.operators.skew import salted_join
from lakelayers.scratch import materialize

_TERM_WORDS = 2
_PIECE_STRIDE = 16
_PASSAGE_STRIDE = 2 * _PIECE_STRIDE

# Leaks are usually rare, so their keys can be broadcast to avoid shuffling the corpus.
_MOST_BROADCAST_KEYS = 500_000

_LEAK_COLUMNS = f"key {KEY_TYPE}, item_id BIGINT, score DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    An item is retrieved if a passage has a normalized BM25 score of at least `min_score` against
    one of its chunks. Question and answer overlap are the fractions of their words covered by
    `run_words`-grams that also occur around the retrieved passages. The item has leaked if both
    overlaps reach `min_overlap`, or if `verbatim_words` consecutive words match, as when only the
    question is quoted. Items shorter than `min_words` never match, because a match would be
    indistinguishable from chance.
    """

    min_score: float = 0.25
    run_words: int = 2
    min_overlap: float = 0.5
    verbatim_words: int = 13
    min_words: int = 5


def find_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    shard_bytes: int = 4_000_000,
) -> DataFrame:
    """Return a row per document and benchmark item (`item_id`, `question`, `answer`) found in it.

    Output columns are `doc_id`, the document `key`, `item_id`, the best passage `score`,
    `question_overlap` and `answer_overlap`. The item index is broadcast to avoid shuffling text.
    If the item text exceeds `shard_bytes`, the index is sharded, with one corpus scan per shard.

    A null text, question or answer is treated as empty. An empty question or answer has a null
    overlap and is exempt from the overlap threshold. Null IDs are preserved. Duplicate documents
    are each reported, while items are deduplicated. Other columns are ignored. The result is empty
    if either input is empty.
    """
    spark = docs.sparkSession
    schema = StructType.fromDDL(_LEAK_COLUMNS)
    text_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("bigint"), *text_columns).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length(F.concat("question", "answer")))
    ).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1

    texts = docs.select(document_key(), "text")
    shard_results = []
    for shard in range(num_shards):
        shard_items = items.where(
            F.pmod(F.xxhash64("*"), F.lit(num_shards)) == shard
        ).toArrow()
        if (benchmark := _BenchmarkIndex(shard_items, rule)).index:
            search = partial(
                _find_leaks_in_batches,
                BroadcastObject(spark, benchmark),
                to_arrow_schema(schema),
            )
            shard_results.append(materialize(texts.mapInArrow(search, schema)))
    leaks = (
        reduce(DataFrame.union, shard_results)
        if shard_results
        else spark.createDataFrame([], schema)
    )
    return leaks.select("key.doc_id", "*")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the documents flagged by `find_benchmark_leaks`, preserving all columns."""
    leak_keys = find_benchmark_leaks(docs, items, rule).select("key").distinct()
    if leak_keys.count() <= _MOST_BROADCAST_KEYS:
        return (
            to_keyed_rows(docs)
            .join(F.broadcast(leak_keys), "key", "left_anti")
            .select("row.*")
        )
    return salted_join(to_keyed_rows(docs), leak_keys, "key", "left_anti").select(
        "row.*"
    )


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's `text` into a `question` and an `answer`.

    The question ends at the last question mark. Text without one is treated as a completion task
    and split at the last whitespace character in its first two thirds.
    """
    text = F.col("text")
    prompt = F.left(text, (F.length(text) * 2 / 3).cast("int"))
    question_length = F.length(F.regexp_substr(text, F.lit(r"(?s)^.*\?")))
    split_pos = F.coalesce(
        question_length, F.length(F.regexp_extract(prompt, r"(?s)^.*\s", 0))
    )
    return benchmark.select(
        "item_id",
        F.left(text, split_pos).alias("question"),
        F.substr(text, split_pos + 1).alias("answer"),
    )


class _SlidingWindows:
    """Windows of `2 * stride` terms with 50% overlap, indexed consecutively across all texts."""

    def __init__(self, terms: RaggedArray, stride: int):
        self._bounds, self._stride = terms.bounds, stride
        stride_counts = -(-terms.lengths() // stride)
        self._counts = np.maximum(stride_counts - 1, np.minimum(stride_counts, 1))
        self._firsts = np.cumsum(self._counts) - self._counts
        self.texts = np.repeat(np.arange(len(terms)), self._counts)
        self.starts = (np.arange(len(self.texts)) - self._firsts[self.texts]) * stride

    def around(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each position with every window that contains it."""
        text_idx = np.searchsorted(self._bounds, positions, "right") - 1
        window_idx = (positions - self._bounds[text_idx]) // self._stride - np.array(
            [[0], [1]]
        )
        in_bounds = (window_idx >= 0) & (window_idx < self._counts[text_idx])
        return (
            np.tile(positions, (2, 1))[in_bounds],
            (self._firsts[text_idx] + window_idx)[in_bounds],
        )


class _BenchmarkIndex:
    """Benchmark items and their BM25 index. `index` is None if the items contain no words."""

    def __init__(self, items: pa.Table, rule: ContaminationRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        questions, answers = (
            items[name].combine_chunks() for name in ("question", "answer")
        )
        item_texts = pc.binary_join_element_wise(
            questions, answers, pa.scalar(" ", questions.type)
        )
        self._question_words = hash_words(questions, letters_and_digits).lengths()
        self._words = hash_words(item_texts, letters_and_digits)

        terms = hash_ngrams(self._words, _TERM_WORDS)
        chunks = _SlidingWindows(terms, _PIECE_STRIDE)
        positions, chunk_ids = chunks.around(np.arange(len(terms.values)))
        self._item_of_piece = chunks.texts
        self.index = (
            Bm25Index(terms.values[positions], chunk_ids) if len(chunk_ids) else None
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (text index, item ID, score, question overlap, answer overlap) for each leak."""
        words = hash_words(texts, letters_and_digits)
        terms = hash_ngrams(words, _TERM_WORDS)
        term_ids = self.index.term_numbers(terms.values)
        passages = _SlidingWindows(terms, _PASSAGE_STRIDE)
        positions, query_ids = passages.around(np.flatnonzero(term_ids >= 0))

        candidates = defaultdict(list)
        hits = self.index.search(query_ids, term_ids[positions], self._rule.min_score)
        for passage_id, chunk_id, score in hits:
            pair = passages.texts[passage_id], self._item_of_piece[chunk_id]
            candidates[pair].append((passages.starts[passage_id], score))
        for (text_idx, item_idx), passage_hits in candidates.items():
            starts, scores = zip(*passage_hits)
            margin = len(self._words[item_idx])
            context_span = slice(
                max(min(starts) - margin, 0), max(starts) + 2 * _PASSAGE_STRIDE + margin
            )
            if overlaps := self._verified_overlaps(
                item_idx, words[text_idx][context_span]
            ):
                yield text_idx, self._ids[item_idx], round(max(scores), 9), *overlaps

    def _verified_overlaps(
        self, item_idx: int, context: np.ndarray
    ) -> list[float | None] | None:
        """Return an item's question and answer overlaps with `context`, or None if not a leak."""
        rule, words = self._rule, self._words[item_idx]
        if len(words) < max(rule.min_words, rule.run_words):
            return None

        def match_ngrams(n: int) -> np.ndarray:
            return np.isin(
                compute_rolling_hashes(words, n), compute_rolling_hashes(context, n)
            )

        is_covered = (
            np.convolve(match_ngrams(rule.run_words), np.ones(rule.run_words)) > 0
        )
        coverage_masks = np.split(is_covered, [self._question_words[item_idx]])
        overlaps = [
            float(mask.mean()) if len(mask) else None for mask in coverage_masks
        ]
        meets_min_overlap = all(
            overlap is None or overlap >= rule.min_overlap for overlap in overlaps
        )
        return (
            overlaps
            if meets_min_overlap or match_ngrams(rule.verbatim_words).any()
            else None
        )


def _find_leaks_in_batches(
    shared: BroadcastObject[_BenchmarkIndex],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    benchmark = shared.load()
    for batch in split_text_batches(batches):
        if leaks := list(benchmark.leaks(batch["text"])):
            row_indices, *columns = map(list, zip(*leaks))
            yield pa.record_batch(
                [batch["key"].take(row_indices).to_pylist(), *columns], schema=schema
            )
