"""Tests for the join operators used by upserts."""

import pytest

from lakelayers.operators.merge import (
    compare_rows,
    get_latest_per_key,
    join_aggregate,
    preview_merge,
    get_unmatched_rows,
)
from tests.support import collect_sorted_rows

SCHEMA = "key STRING, value DOUBLE"


@pytest.fixture
def target(spark):
    return spark.createDataFrame([(None, 1.0), ("kept", 2.0), ("updated", 3.0)], SCHEMA)


@pytest.fixture
def source(spark):
    return spark.createDataFrame(
        [(None, 4.0), ("inserted", 5.0), ("updated", None)], SCHEMA
    )


def test_merge_prefers_source_rows_and_matches_null_keys(target, source):
    merged_df = get_unmatched_rows(target, source, ["key"]).union(source)
    assert collect_sorted_rows(merged_df) == [
        (None, 4.0),
        ("inserted", 5.0),
        ("kept", 2.0),
        ("updated", None),
    ]


def test_preview_merge_reports_action_per_key(target, source):
    actions_df = preview_merge(target, source, ["key"])
    assert collect_sorted_rows(
        actions_df.select("key", "merge_action", "old.value", "new.value")
    ) == [
        (None, "updated", 1.0, 4.0),
        ("inserted", "inserted", None, 5.0),
        ("kept", "kept", 2.0, 2.0),
        ("updated", "updated", 3.0, None),
    ]


def test_compare_rows_reports_only_changes_beyond_float_tolerance(spark, target):
    rows = [(None, 1.0 + 1e-13), ("added", 5.0), ("updated", None)]
    changes_df = compare_rows(target, spark.createDataFrame(rows, SCHEMA), ["key"])
    assert collect_sorted_rows(changes_df.select("key", "change")) == [
        ("added", "added"),
        ("kept", "removed"),
        ("updated", "changed"),
    ]


def test_compare_rows_supports_single_rows_without_keys(spark):
    before_df = spark.sql("SELECT 1 AS total")
    after_df = spark.sql("SELECT 2 AS total")
    assert collect_sorted_rows(compare_rows(before_df, after_df, [])) == [
        ("changed", (1,), (2,))
    ]
    assert compare_rows(before_df, before_df, []).isEmpty()


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [("old", 1, 1, 9), (None, 1, 2, 2), ("tied", 1, 2, 1), ("only", None, 1, 1)]
    versions_df = spark.createDataFrame(
        rows * 2, "value STRING, key INT, day INT, serial INT"
    )
    latest_df = get_latest_per_key(versions_df, ["key"], ["day", "serial"])
    assert collect_sorted_rows(latest_df) == [(None, 1, 2, 2), ("only", None, 1, 1)]


def test_join_aggregate_preserves_all_left_rows(target, source):
    joined_df = join_aggregate(
        target, source.withColumnRenamed("value", "found"), ["key"]
    )
    assert collect_sorted_rows(joined_df) == [
        (None, 1.0, 4.0),
        ("kept", 2.0, None),
        ("updated", 3.0, None),
    ]
