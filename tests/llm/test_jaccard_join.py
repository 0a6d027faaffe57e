"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelayers.llm import jaccard_join, minhash, tiles
from lakelayers.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from lakelayers.llm.minhash import MinHashSimilarity, intersection_sizes
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def collect_clusters(docs_df, **options):
    return collect_sorted_rows(
        find_near_duplicates(docs_df, **options).select("doc_id", "class_id", "n_links")
    )


def brute_force_clusters(texts):
    def build_shingles(words):
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    shingle_sets = [build_shingles((text or "").lower().split()) for text in texts]
    adjacency = [
        [
            doc_id
            for doc_id, right in enumerate(shingle_sets)
            if 5 * len(left & right) >= 4 * len(left | right)
        ]
        for left in shingle_sets
    ]
    cluster_ids = list(range(len(texts)))
    while cluster_ids != (
        updated_ids := [
            min(cluster_ids[i] for i in neighbours) for neighbours in adjacency
        ]
    ):
        cluster_ids = updated_ids
    return [
        (doc_id, cluster_ids[doc_id], len(adjacency[doc_id]) - 1)
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("block_size", [1000, 16])
def test_clusters_and_link_counts_match_brute_force_for_any_block_size(
    spark, block_size
):
    rng = Random(3)
    template = generate_text("popular", 150)
    boilerplate = generate_text("notice", 60)
    texts = [
        replace_words(template, *rng.sample(range(150), rng.randint(0, 4)))
        for _ in range(150)
    ]
    texts += [f"{boilerplate} {generate_text(seed, seed % 20)}" for seed in range(60)]
    texts += [
        replace_words(generate_text("chain", 200), *range(0, 10 * step, 5))
        for step in range(15)
    ]
    texts += [generate_text(seed) for seed in range(50)]
    texts += [
        template.upper(),
        template.replace(" ", "\n "),
        None,
        "",
        " ",
        "a b",
        "A  b",
        "a b c",
    ]
    rng.shuffle(texts)
    docs_df = make_documents(spark, texts)
    expected = brute_force_clusters(texts)
    assert collect_clusters(docs_df, block_size=block_size) == expected
    deduplicated_df = drop_near_duplicates(docs_df, block_size=block_size).select(
        "doc_id"
    )
    assert collect_sorted_rows(deduplicated_df) == sorted(
        {(cluster_id,) for _, cluster_id, _ in expected}
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    template = generate_text("template", 200)
    tile_assignments = []

    def capture_tile_assignments(*args):
        tile_assignments.append(tiles.assign_seats(*args))
        return tile_assignments[0]

    monkeypatch.setattr(jaccard_join, "assign_seats", capture_tile_assignments)
    docs_df = make_documents(
        spark, (f"{template} serial {doc_id}" for doc_id in range(5000))
    )
    assert collect_clusters(docs_df) == [(doc_id, 0, 4999) for doc_id in range(5000)]
    assert tile_assignments[0].count() == 0


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for seed, prefix_length in enumerate([84] * 30 + [83] * 30):
        words = [f"w{seed}x{position}" for position in range(104)]
        texts += [" ".join(words), " ".join(words[:prefix_length])]
    assert [
        n_links for *_, n_links in collect_clusters(make_documents(spark, texts))
    ] == [1] * 60 + [0] * 60


def test_long_texts_are_compared_in_full(spark):
    prefix = generate_text("opening", 100_000)
    long_text = f"{prefix} {generate_text('ending', 100_000)}"
    texts = [
        long_text,
        replace_words(long_text, 5, 199_990),
        f"{prefix} {generate_text('other', 100_000)}",
    ]
    assert collect_clusters(make_documents(spark, texts)) == [
        (0, 0, 1),
        (1, 0, 1),
        (2, 2, 0),
    ]


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    rows = [
        (None, text_a),
        (1, replace_words(text_a, 0)),
        (2, text_b),
        (2, text_b),
        (2, text_c),
    ]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, [*rows, (3, replace_words(text_b, 0))])
    )
    assert collect_clusters(docs_df) == [
        (None, None, 1),
        (1, None, 1),
        (2, 2, 0),
        *[(2, 2, 2)] * 2,
        (3, 2, 2),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df.select("text")) == sorted(
        [(text_a,), (text_b,), (text_c,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0


def test_sketch_match_counts_have_binomial_mean_and_variance():
    similarity, texts = MinHashSimilarity(), []
    for seed in range(1500):
        words = [f"w{seed}x{position}" for position in range(54)]
        texts += [" ".join(words), " ".join(words[:44])]
    sketches = similarity.sketches(similarity.shingles(pa.array(texts)))
    match_counts = (sketches[::2] == sketches[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(160 * 0.8, abs=0.5)
    assert match_counts.var() == pytest.approx(160 * 0.8 * 0.2, rel=0.15)


@pytest.mark.parametrize("compared", [20, 80, 160])
def test_prunes_when_posterior_falls_below_tolerance(compared):
    similarity = MinHashSimilarity()
    grid = np.linspace(0, 1, 200_001)

    def compute_posterior(matches):
        likelihood = grid**matches * (1 - grid) ** (compared - matches)
        return likelihood[grid >= similarity.threshold].sum() / likelihood.sum()

    min_matches = similarity.fewest_matches(compared)
    assert (
        compute_posterior(min_matches - 1)
        < similarity.tolerance
        <= compute_posterior(min_matches)
    )


def test_prunes_dissimilar_pairs_and_pairs_matched_in_earlier_band():
    similarity = MinHashSimilarity()
    text = generate_text(1, 300)
    texts = [text, text, replace_words(text, *range(0, 300, 10))]
    sketches = similarity.sketches(similarity.shingles(pa.array(texts)))
    candidate_pairs = np.array([0, 0]), np.array([1, 2])
    for band, expected_right in ((0, [1]), (1, [])):
        _, right = similarity.surviving_pairs(
            sketches, np.full(3, band), *candidate_pairs
        )
        assert right.tolist() == expected_right


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.integers(0, 300), min_size=1, max_size=250), min_size=1, max_size=6
    )
)
def test_intersection_sizes_are_exact_with_small_memory_budget(sets):
    left, right = np.triu_indices(len(sets), 1)
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(minhash, "_WORKING_BYTES", 130)
        sizes = intersection_sizes(
            [np.array(list(values), np.uint64) for values in sets], left, right
        )
    assert sizes.tolist() == [len(sets[i] & sets[j]) for i, j in zip(left, right)]
