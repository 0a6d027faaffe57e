"""Tests for k-nearest-neighbour quality scoring. The low-quality texts are synthetic."""

import numpy as np
import pytest

from lakelayers.llm import quality
from lakelayers.llm.quality import QualityModel, fit_quality_model, score_quality
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def text_of(number):
    """Return clean text for even numbers and all-caps, repetitive or keyword spam for odd ones."""
    words = generate_text(number, 40 + number % 90).split()
    low_quality_texts = [
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:8] for _ in range(10)),
        " | ".join(words),
    ]
    return low_quality_texts[number % 3] if number % 2 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_with_ids(
        spark, [*((n, text_of(n)) for n in range(150)), (150, None)] * 2
    )
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(151)])
    return fit_quality_model(with_conflicting_columns(docs), labels_df)


def collect_scores(docs, model):
    return [
        score
        for _, score in collect_sorted_rows(
            score_quality(docs, model).select("doc_id", "score")
        )
    ]


def test_classifies_unseen_texts_correctly(spark, model):
    unseen_docs = make_documents(spark, map(text_of, range(1000, 1100)))
    assert [round(score) for score in collect_scores(unseen_docs, model)] == [1, 0] * 50
    assert len(model.labels) == 150 and "Exchange" not in get_physical_plan(
        score_quality(unseen_docs, model)
    )


def test_model_size_is_bounded_by_max_examples_and_dimensions(spark):
    docs = make_documents(spark, map(text_of, range(99)))
    label_rows = [(n, n % 2) for n in range(99)]
    fitted_model = fit_quality_model(
        docs, labels(spark, label_rows), max_examples=30, dimensions=8
    )
    assert fitted_model.examples.shape == (30, 8)


def test_batched_voting_matches_brute_force_knn(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(130, 6))
    examples, queries = np.split(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [80]
    )
    model = QualityModel(None, None, examples, rng.integers(0, 2, 80))
    expected = []
    for query in queries:
        nearest = np.argsort(-examples @ query)[:7]
        expected.append(
            np.average(model.labels[nearest], weights=(examples[nearest] @ query) ** 2)
        )
    monkeypatch.setattr(quality, "_COSINES_AT_ONCE", 700)
    assert model.vote(queries, neighbours=7, sharpness=2) == pytest.approx(expected)


def test_vote_includes_tied_neighbours_and_ignores_negative_similarity():
    model = QualityModel(None, None, np.array([[1.0]] * 4), np.array([1, 1, 1, 0]))
    votes = model.vote(np.array([[1.0], [-1.0]]), neighbours=1, sharpness=1)
    assert votes == pytest.approx([3 / 4, 3.5 / 5])


def test_scores_long_texts_without_truncation(spark, model):
    clean_prefix = generate_text(1, 5000)
    spam_text = " ".join([text_of(3)] * 3000)
    clean_score, spam_score = collect_scores(
        make_documents(
            spark, [generate_text(1, 300_000), f"{clean_prefix} {spam_text}"]
        ),
        model,
    )
    assert clean_score > 0.9 and spam_score < 0.1


def test_edge_case_rows_preserve_columns_and_blank_texts_score_zero(spark, model):
    rows = [
        (None, generate_text(1)),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(1)),
        (4, generate_text(1)),
    ]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    assert collect_scores(docs, model) == [1, 0, 0, 0, 1, 1]
    assert score_quality(docs, model).columns == docs.columns


def test_empty_training_set_gives_neutral_score(spark, model):
    untrained_model = fit_quality_model(make_documents(spark, []), labels(spark, []))
    assert collect_scores(make_documents(spark, ["some words"]), untrained_model) == [
        0.5
    ]
    assert collect_scores(make_documents(spark, []), model) == []
