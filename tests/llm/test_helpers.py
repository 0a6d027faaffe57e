"""Tests for the helpers shared by several operators."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelayers.llm import components
from lakelayers.llm.components import connected_components
from lakelayers.llm.labels import sample_labelled_documents
from lakelayers.llm.ordering import with_neighbours, with_running_sum
from lakelayers.llm.tasks import slice_by_budget, rebatch_by_group
from lakelayers.llm.words import hash_words, letters_and_digits, lower_case, hash_ngrams
from lakelayers.session import session_setting
from tests.llm.corpora import make_documents, labels
from tests.support import collect_sorted_rows


@pytest.fixture
def many_tasks(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé \n\N{NO-BREAK SPACE}", max_size=20)),
    st.integers(1, 5),
)
def test_ngram_hashes_match_iff_words_match(texts, n):
    ngram_hashes = hash_ngrams(hash_words(pa.array(texts, pa.string()), lower_case), n)
    pairs = set()
    for text, hashes in zip(texts, ngram_hashes, strict=True):
        words = (text or "").lower().split()
        ngrams = list(zip(*(words[offset:] for offset in range(n)))) or [
            tuple(words)
        ] * bool(words)
        pairs.update(zip(ngrams, hashes.tolist(), strict=True))
    assert (
        len(pairs) == len(dict(pairs)) == len({hash_value for _, hash_value in pairs})
    )


def test_letters_and_digits_drops_punctuation_only_tokens():
    noisy_hashes, clean_hashes = hash_words(
        pa.array(["- It's | HERE!", "its here"]), letters_and_digits
    )
    assert noisy_hashes.tolist() == clean_hashes.tolist()


@given(st.lists(st.integers(0, 30)))
def test_slices_cover_input_within_budget(costs):
    chunks = [
        costs[chunk_slice] for chunk_slice in slice_by_budget(np.array(costs, int), 10)
    ]
    assert sum(chunks, []) == costs and all(sum(chunk[:-1]) < 10 for chunk in chunks)


@given(st.lists(st.integers(0, 5), min_size=1).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    batches = pa.table({"key": keys}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(keys_per_batch, []) == keys
    assert all(
        previous[-1] != current[0] for previous, current in pairwise(keys_per_batch)
    )


def test_running_sums_and_neighbours_span_partitions(spark, many_tasks):
    groups = {None: range(300), "small": range(3)}
    df = spark.createDataFrame(
        [(name, n) for name, values in groups.items() for n in values],
        "name STRING, n BIGINT",
    )
    running_sum_df = with_running_sum(
        df, "before", F.col("n"), [F.col("n")], within=["name"]
    )
    assert collect_sorted_rows(running_sum_df) == [
        (name, n, prefix_sum)
        for name, values in groups.items()
        for n, prefix_sum in zip(values, accumulate(values, initial=0))
    ]
    assert collect_sorted_rows(
        with_neighbours(df, F.col("n"), "n", within=["name"])
    ) == [
        (
            name,
            n,
            *(
                neighbour if neighbour in values else None
                for neighbour in (n - 1, n + 1)
            ),
        )
        for name, values in groups.items()
        for n in values
    ]


def test_connected_components_converges_quickly_on_chains_and_stars(spark, monkeypatch):
    chain = list(range(600))
    star = list(range(1000, 1600))
    shuffled_chain = Random(1).sample(range(2000, 2100), 100)
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(shuffled_chain),
    ]
    edges += [(7000, 7001), (7001, 7000), (8000, 8000), (9000, None)]

    seeds = []
    original_step = components._lowest_neighbours
    monkeypatch.setattr(
        components,
        "_lowest_neighbours",
        lambda df, seed: seeds.append(seed) or original_step(df, seed),
    )
    components_df = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT")
    )
    nodes_by_component = dict(
        components_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes_by_component.values()) == [
        chain,
        star,
        sorted(shuffled_chain),
        [7000, 7001],
    ]
    assert (
        all(label in nodes for label, nodes in nodes_by_component.items())
        and len(seeds) <= 12
    )


def test_empty_graph_has_no_components(spark):
    components_df = connected_components(
        spark.createDataFrame([], "a STRING, b STRING")
    )
    assert (components_df.columns, components_df.count()) == (["node", "component"], 0)


def test_labelled_sample_is_bounded_and_deterministic(spark):
    docs_df = make_documents(spark, ["text"] * 300)
    labels_df = labels(
        spark, [*((n, n % 2) for n in range(200)), (0, 1), (None, 1), (250, None)]
    )
    full_sample = collect_sorted_rows(
        sample_labelled_documents(docs_df, labels_df, 200)
    )
    assert len(full_sample) == 200 and full_sample[0] == (0, "text", 0.5)
    sample = collect_sorted_rows(sample_labelled_documents(docs_df, labels_df, 20))
    assert len(sample) == 20 and sample == collect_sorted_rows(
        sample_labelled_documents(docs_df, labels_df.repartition(3), 20)
    )
