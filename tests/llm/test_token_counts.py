"""Tests for token statistics, validated against per-document counts from a reference tokenizer."""

import math
import os

import pytest
from tokenizers import Tokenizer

from lakelayers.llm import token_counts
from lakelayers.llm.queries import VOCABULARY_FILE
from lakelayers.llm.token_counts import (
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_stats,
)
from tests.llm.corpora import make_documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

TEXTS = [
    *(generate_text(seed, seed % 7 * 9) for seed in range(40)),
    *[generate_text("repeated")] * 4,
    *(None, "", " \n\n ", "<|endoftext|>", "it's 12,5 °C  in 東京 \N{GRINNING FACE}  "),
    generate_text("long", 60_000),
]


@pytest.fixture(scope="module")
def ranks_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def encoded_length():
    """Return a reference token counter that uses a different library with the same vocabulary."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def lengths(encoded_length):
    return sorted(map(encoded_length, TEXTS))


@pytest.fixture(scope="module")
def histogram(spark, ranks_file):
    return compute_length_histogram(
        with_conflicting_columns(make_documents(spark, TEXTS)), ranks_file
    )


def test_histogram_has_suffix_sums_for_each_length(histogram, lengths):
    expected = [
        (
            n,
            lengths.count(n),
            sum(length >= n for length in lengths),
            sum(length for length in lengths if length >= n),
            len(lengths),
            sum(lengths),
            sum(length <= n for length in lengths) / len(lengths),
            sum(min(length, n) for length in lengths),
        )
        for n in set(lengths)
    ]
    assert_same_rows(histogram, expected)


def test_quantiles_use_nearest_rank(histogram, lengths):
    percents = (0, 14, 28, 50, 99, 100)
    assert collect_sorted_rows(
        compute_length_quantiles(histogram, [percent / 100 for percent in percents])
    ) == [
        (percent / 100, lengths[max(math.ceil(percent * len(lengths) / 100) - 1, 0)])
        for percent in percents
    ]


def test_computes_truncation_stats_for_any_context_limit(histogram, lengths):
    limits = sorted({0, 1, 17, lengths[25], lengths[25] + 1, 2048, 10**7})
    assert collect_sorted_rows(compute_truncation_stats(histogram, limits)) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_splitting_at_long_whitespace_preserves_token_count(encoded_length):
    text = "a" + "\n" * 100_001 + "b " + "\t" * 100_000 + " c" + "\n" * 100_000
    chunks = token_counts._split_at_long_whitespace(text)
    assert len(chunks) == 3 and sum(map(encoded_length, chunks)) == encoded_length(text)


def test_counts_tokens_in_very_long_whitespace_runs(spark, ranks_file):
    docs = make_documents(spark, [" " * 2_000_000 + "a", " " * 2_000_000])
    counts_df = compute_length_histogram(docs, ranks_file).select(
        "n_tokens", "documents"
    )
    assert collect_sorted_rows(counts_df) == [(2_000_000, 2)]


def test_token_statistics_handle_empty_input(spark, ranks_file):
    histogram = compute_length_histogram(make_documents(spark, []), ranks_file)
    assert collect_sorted_rows(histogram) == []
    assert collect_sorted_rows(compute_length_quantiles(histogram, [0.5])) == [
        (0.5, None)
    ]
    assert collect_sorted_rows(compute_truncation_stats(histogram, [8])) == [(8, 0, 0)]
