"""Tests for PII detection. All addresses, numbers and handles are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakelayers.llm.identifiers import (
    PII_PREFILTER_PATTERN,
    find_base_spans,
    find_candidate_spans,
)
from lakelayers.llm.pii import BootstrapConfig, detect_pii
from tests.llm.corpora import (
    make_documents,
    make_documents_with_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_patterns import find_reference_spans
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"ab@._-+ ()019é",
    "255",
    "256",
    "x@y.z",
    "1.2.3.4",
    "4111 1111 1111 1111",
    "+15550100",
]


def collect_detected_pii(docs, texts, **options):
    spans = detect_pii(docs, **options).where("NOT is_base").collect()
    return {
        (row.doc_id, row.kind, texts[row.doc_id][row.start : row.end]) for row in spans
    }


@settings(max_examples=2000, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert list(find_base_spans(text)) == find_reference_spans(text)
    assert re.search(PII_PREFILTER_PATTERN, text) or not list(
        find_candidate_spans(text)
    )


@pytest.mark.parametrize(
    "filler", ["a", "1", "1 ", "a.", "1.", "+1", "a@", "(1", "a [at] "]
)
def test_scans_long_repetitive_text_in_linear_time(filler):
    text = f"{filler * 200_000}; x@example.org"
    assert ("email", len(text) - 13, len(text)) in find_candidate_spans(text)


def test_uses_code_point_offsets_and_handles_edge_case_rows(spark):
    text = "\N{GRINNING FACE} 192.0.2.1, 192.0.2.256, 4111-1111-1111-1112"
    rows = [
        (None, text),
        (1, None),
        (2, ""),
        (3, text),
        (3, text),
        (3, generate_text(1)),
    ]
    spans_df = detect_pii(
        with_conflicting_columns(make_documents_with_ids(spark, rows))
    ).drop("key")
    assert collect_sorted_rows(spans_df) == [
        (doc_id, "ip", 2, 11, 1.0, True) for doc_id in (None, 3, 3)
    ]
    assert detect_pii(make_documents(spark, [])).count() == 0


def test_bootstrapping_iteratively_discovers_identifiers_and_contexts(spark):
    national_numbers = [f"(212) 555-011{n}" for n in range(6)]
    texts = [
        "write to ada [at] example [dot] org",
        "hotline 555.0199",
        f"{generate_text(1, 5)} {national_numbers[0]} {generate_text(2, 5)}",
        "order number 20240501 has shipped",
        *(f"please call {number}" for number in national_numbers),
        *(f"hotline {number}" for number in national_numbers),
        *(f"please call +1 212 555 01{n}" for n in range(20, 50)),
        *(f"write to user{n}@example.org" for n in range(8)),
    ]
    docs = make_documents(spark, texts)
    detections = collect_detected_pii(docs, texts)
    assert {detection for detection in detections if detection[0] < 4} == {
        (0, "email", "ada [at] example [dot] org"),
        (1, "phone", "555.0199"),
        (2, "phone", national_numbers[0]),
    }
    first_iteration_detections = collect_detected_pii(
        docs, texts, method=BootstrapConfig(iterations=1)
    )
    assert detections - first_iteration_detections == {(1, "phone", "555.0199")}


def test_duplicates_and_ambiguous_contexts_do_not_produce_trusted_patterns(spark):
    texts = ["ping 192.0.2.1"] * 50 + ["ping build_2024"]
    texts += [f"see 192.0.2.{n}" for n in range(10)] + [
        f"see figure_{n}" for n in range(10)
    ]
    assert collect_detected_pii(make_documents(spark, texts), texts) == set()


def test_custom_seeds_bootstrap_new_pii_type(spark):
    texts = [f"badge: EMP-{1000 + n}" for n in range(8)]
    seeds_df = spark.createDataFrame(
        [*((f"emp-{1000 + n}", "staff") for n in range(7)), (None, "staff")],
        ["value", "kind"],
    )
    detections = collect_detected_pii(
        make_documents(spark, texts), texts, seeds=seeds_df
    )
    assert detections == {(n, "staff", f"EMP-{1000 + n}") for n in range(8)}
