"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from lakelayers.llm import decontamination
from lakelayers.llm.bm25 import Bm25Index
from lakelayers.llm.decontamination import (
    find_benchmark_leaks,
    drop_contaminated,
    split_items,
)
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

QUESTION = generate_text("question", 10)
ANSWER = generate_text("answer", 10)


def items(spark, *rows):
    return spark.createDataFrame(
        list(rows), "item_id BIGINT, question STRING, answer STRING"
    )


def collect_leaked_pairs(docs_df, benchmark_df, **options):
    return collect_sorted_rows(
        find_benchmark_leaks(docs_df, benchmark_df, **options).select(
            "doc_id", "item_id"
        )
    )


def brute_force_bm25_scores(entries, queries):
    doc_freqs = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        term_scores = {
            term: math.log((len(entries) + 1) / (doc_freqs[term] + 0.5))
            * count
            / (count + length_norm)
            for term, count in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries):
            score = sum(term_scores.get(term, 0) for term in set(terms)) / sum(
                term_scores.values()
            )
            yield (query_id, entry_id), score


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.1, 0.45, 1.0])
def test_block_max_wand_matches_brute_force(block_size, threshold):
    rng = Random(5)
    frequencies = [1 / rank for rank in range(1, 301)]
    entries = [
        rng.choices(range(300), frequencies, k=rng.randint(1, 25)) for _ in range(250)
    ]
    queries = entries[:20] + [
        rng.choices(range(300), frequencies, k=size) for size in range(60)
    ]

    def flatten_terms(texts):
        text_ids = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        return np.array(sum(texts, []), np.uint64), text_ids

    index = Bm25Index(*flatten_terms(entries), block_size)
    terms, query_ids = flatten_terms(queries)
    term_ids = index.term_numbers(terms)
    hits = list(
        index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], threshold)
    )
    scores = brute_force_bm25_scores(entries, queries)
    expected = {pair: score for pair, score in scores if score >= threshold - 1e-9}
    assert len(hits) == len(expected) >= 20
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


def test_detects_leak_at_any_offset_and_at_end_of_long_text(spark):
    leaked_text = f"{QUESTION} {ANSWER}"
    texts = [
        f"{generate_text(n, n)} {leaked_text} {generate_text('after', n % 5)}"
        for n in range(100)
    ]
    docs_df = make_documents(
        spark, [*texts, f"{generate_text('long', 300_000)} {leaked_text}"]
    )
    leaks_df = find_benchmark_leaks(docs_df, items(spark, (7, QUESTION, ANSWER))).drop(
        "key"
    )
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, 7, 1.0, 1.0, 1.0) for doc_id in range(101)
    ]


def test_leak_requires_question_and_answer_or_long_verbatim_match(spark):
    long_question = generate_text("long question", 200)
    benchmark_df = items(spark, (0, QUESTION, ANSWER), (1, long_question, "forty two"))
    cases = {
        f"Q: {QUESTION.upper()}?\nA: {ANSWER.replace(' ', ', ')}": True,
        replace_words(f"{QUESTION} {ANSWER}", 4, 15): True,
        " ".join(long_question.split()[90:103]): True,
        " ".join(long_question.split()[90:102]): False,
        QUESTION: False,
        ANSWER: False,
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())): False,
    }
    docs_df = make_documents(
        spark, [f"{generate_text(1)} {text} {generate_text(2)}" for text in cases]
    )
    contaminated_ids = {
        doc_id for doc_id, _ in collect_leaked_pairs(docs_df, benchmark_df)
    }
    assert [doc_id in contaminated_ids for doc_id in range(len(cases))] == list(
        cases.values()
    )


def test_large_benchmark_is_searched_in_shards(spark):
    rows = [
        (n, generate_text(("q", n), 20), generate_text(("a", n), 5)) for n in range(30)
    ]
    texts = [
        f"{generate_text(n)} {question} {answer}" if n % 2 else generate_text(n)
        for n, question, answer in rows
    ]
    leaked_pairs = collect_leaked_pairs(
        make_documents(spark, texts), items(spark, *rows), shard_bytes=1500
    )
    assert leaked_pairs == [(n, n) for n in range(1, 30, 2)]


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_handles_null_empty_short_and_duplicate_inputs(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(decontamination, "_MOST_BROADCAST_KEYS", broadcast_keys)
    leaked_text = f"{QUESTION} {ANSWER}"
    rows = [
        (None, leaked_text),
        (None, generate_text(1)),
        (1, leaked_text),
        (1, leaked_text),
        (1, None),
        (2, ""),
        (2, ""),
    ]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [*rows, (3, "too short to tell")])
    )
    degenerate_items = [(1, None, None), (2, "", "?"), (3, "too short", "to tell")]
    benchmark_df = with_conflicting_columns(
        items(spark, *[(None, leaked_text, None)] * 2, *degenerate_items)
    )
    leaks_df = find_benchmark_leaks(docs_df, benchmark_df).drop("key", "score")
    assert collect_sorted_rows(leaks_df) == [
        (doc_id, None, 1.0, None) for doc_id in (None, 1, 1)
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (None,),
        (1,),
        (2,),
        (2,),
        (3,),
    ]


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert (
        collect_leaked_pairs(
            make_documents(spark, []), items(spark, (0, QUESTION, ANSWER))
        )
        == []
    )
    assert (
        collect_leaked_pairs(
            make_documents(spark, [None]), items(spark, (0, QUESTION, ANSWER))
        )
        == []
    )
    assert (
        drop_contaminated(make_documents(spark, [QUESTION]), items(spark)).count() == 1
    )


def test_splits_items_after_question_or_at_two_thirds(spark):
    texts = ["Who?\nAnd why? Because.", "one two three four five six", "word", None]
    benchmark_df = spark.createDataFrame(
        list(enumerate(texts)), "item_id BIGINT, text STRING"
    )
    assert collect_sorted_rows(split_items(benchmark_df)) == [
        (0, "Who?\nAnd why?", " Because."),
        (1, "one two three ", "four five six"),
        (2, "", "word"),
        (3, None, None),
    ]
