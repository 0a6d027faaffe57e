"""Tests for silver layer expressions and filters."""

import pytest

from lakelayers import DefinitionError
from lakelayers.operators.refine import (
    apply_expressions,
    filter_failing_rows,
    filter_passing_rows,
)
from tests.support import collect_sorted_rows


@pytest.fixture
def trips(spark):
    rows = [("1", 2.0), ("2", 0.0), ("3", None), (None, 5.0)]
    return spark.createDataFrame(rows, "id STRING, miles DOUBLE")


def test_expressions_apply_sequentially_and_replace_columns_in_place(trips):
    refined_df = apply_expressions(
        trips,
        [
            "CAST(id AS INT) as id",
            "miles * 2 AS twice",
            "cast(twice + id as INT) As miles",
        ],
    )
    assert refined_df.schema.simpleString() == "struct<id:int,miles:int,twice:double>"
    assert collect_sorted_rows(refined_df) == [
        (None, None, 10.0),
        (1, 5, 4.0),
        (2, 2, 0.0),
        (3, None, None),
    ]


def test_expression_supports_quoted_alias_and_as_keyword_in_literal(trips):
    refined_df = apply_expressions(trips, ["'known as x' AS `a.b c`"])
    assert refined_df.first()["a.b c"] == "known as x"


def test_expression_must_produce_exactly_one_column(trips):
    with pytest.raises(DefinitionError, match="exactly one column"):
        apply_expressions(trips, ["*"])


def test_each_row_either_passes_or_fails(trips):
    predicates = ["miles > 0", "id != '2'"]
    assert collect_sorted_rows(filter_passing_rows(trips, predicates)) == [("1", 2.0)]
    assert collect_sorted_rows(filter_failing_rows(trips, predicates)) == [
        (None, 5.0),
        ("2", 0.0),
        ("3", None),
    ]


def test_all_rows_pass_without_filters(trips):
    assert (
        filter_passing_rows(trips, []).count(),
        filter_failing_rows(trips, []).count(),
    ) == (4, 0)
