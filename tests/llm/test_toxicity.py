"""Tests for toxicity scoring. The insults and their obfuscated variants are synthetic."""

import re
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakelayers.llm.folding import normalize_words
from lakelayers.llm.toxicity import (
    ENGLISH_ABUSE_LEXICON,
    Lexicon,
    LexiconMatcher,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    replace_words,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def collect_scores(docs, *lexicon):
    return [
        score
        for _, score in collect_sorted_rows(
            score_toxicity(docs, *lexicon).select("doc_id", "score")
        )
    ]


@pytest.mark.parametrize(
    "disguised",
    [
        "USELESS, Idiot!",
        "u53l355 1d10t",
        "u$e1e$$ id!ot",
        "useless$$$ idiot!!!",
        "us\N{CYRILLIC SMALL LETTER IE}less idi\N{GREEK CAPITAL LETTER OMICRON}t",
        "use\N{ZERO WIDTH SPACE}less\N{EM DASH}\N{FULLWIDTH LATIN SMALL LETTER I}diot",
        "\N{MATHEMATICAL BOLD SMALL U}seless id\N{COMBINING LONG STROKE OVERLAY}iot",
    ],
)
def test_normalizes_obfuscated_spellings(disguised):
    assert normalize_words(disguised) == normalize_words("useless idiot")


@pytest.mark.parametrize(
    ("text", "weight"),
    [
        ("you 1diots, shut   up", 2),
        ("trash trash trash", 1.5),
        ("an oxymoron about a dumbbell", 0),
        ("the trash can and the trash bags are idiot-proof", 0),
        ("the trash can is for trash like you", 0.5),
    ],
)
def test_lexicon_matches_whole_words_and_skips_exceptions(text, weight):
    expected = weight / (len(normalize_words(text)) + ENGLISH_ABUSE_LEXICON.padding)
    assert LexiconMatcher(ENGLISH_ABUSE_LEXICON).density(text) == pytest.approx(
        expected
    )


@given(st.text("ab ", max_size=40))
def test_automaton_matches_brute_force_regex_search(text):
    weights = {"a": 1.0, "ab*": 2.0, "abb": 4.0, "a b": 8.0}
    normalized_text = " ".join(text.split())
    expected = 0
    for word in re.finditer(r"\w+", normalized_text):
        suffix = normalized_text[word.start() :]
        matches = (
            entry
            for entry in weights
            if re.match(entry.replace("*", r"\w*") + r"\b", suffix)
        )
        expected += max(map(weights.get, matches), default=0)
    density = LexiconMatcher(Lexicon(weights, padding=1)).density(text)
    assert density == pytest.approx(expected / (len(text.split()) + 1))


def test_fitted_lexicon_generalizes_to_unseen_variants_and_ignores_duplicates(spark):
    rng = Random(2)

    def inject_insults(text, suffixes):
        for position in rng.sample(range(100), 3):
            text = replace_words(text, position, word=f"xorq{rng.choice(suffixes)}")
        return text

    duplicated_text = generate_text("copied")
    texts = [
        inject_insults(generate_text(n), "abcdef") if n % 5 == 0 else generate_text(n)
        for n in range(300)
    ]
    texts += [inject_insults(duplicated_text, "a")] * 100
    label_rows = [(n, int("xorq" in text)) for n, text in enumerate(texts)] + [
        (400, 1),
        (None, 1),
    ]
    docs = with_conflicting_columns(make_documents(spark, [*texts, None]))
    lexicon = fit_lexicon(docs, labels(spark, label_rows))

    unseen_texts = [
        generate_text(n) if n % 2 else inject_insults(generate_text(n), "uvw")
        for n in range(1000, 1040)
    ]
    unseen_texts += [unseen_texts[0].replace("xorq", "X0RQ"), duplicated_text]
    assert (
        list(map(round, collect_scores(make_documents(spark, unseen_texts), lexicon)))
        == [1, 0] * 21
    )


def test_single_toxic_word_does_not_generalize_to_its_prefix(spark):
    texts = [replace_words(generate_text(n), 9, word="xorqen") for n in range(60)]
    texts += [
        replace_words(generate_text(n), 9, word=f"xorq{suffix}")
        for n, suffix in enumerate("abcdef")
    ]
    texts += [generate_text(n) for n in range(100, 400)]
    labels_df = labels(spark, [(n, int(n < 63)) for n in range(len(texts))])
    assert list(
        fit_lexicon(make_documents(spark, texts), labels_df, Lexicon({})).weights
    ) == ["xorqen"]


def test_score_is_length_normalized_and_covers_full_text(spark):
    long_text = generate_text(1, 200_000)
    insults = "you stupid idiot "
    scores = collect_scores(
        make_documents(
            spark, [insults, insults + long_text, f"{long_text} {insults * 2000}"]
        )
    )
    assert [score >= 0.5 for score in scores] == [True, False, True] and max(scores) < 1


def test_edge_case_rows_preserve_columns_and_empty_texts_score_zero(spark):
    rows = [(None, "moron"), (1, None), (2, ""), (3, "moron"), (3, "moron")]
    docs = with_conflicting_columns(make_documents_with_ids(spark, rows))
    toxic_score, *other_scores = collect_scores(docs)
    assert toxic_score > 0 and other_scores == [0, 0, toxic_score, toxic_score]
    assert score_toxicity(docs).columns == docs.columns
    assert collect_scores(docs, Lexicon({})) == [0] * 5


@pytest.mark.parametrize("known", [[], [(0, 1)], [(0, 0)]])
def test_returns_seed_lexicon_without_examples_of_both_classes(spark, known):
    docs = make_documents(spark, ["some words"] * len(known))
    assert fit_lexicon(docs, labels(spark, known)) == ENGLISH_ABUSE_LEXICON
    assert len(collect_scores(docs)) == len(known)
