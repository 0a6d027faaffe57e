"""Tests for windowed, grouped and global aggregations in the gold layer."""

from datetime import datetime

import pytest

from lakelayers.operators.aggregate import Aggregation, TimeWindow, aggregate
from tests.samples import at
from tests.support import collect_sorted_rows

TOTAL_FARE_EXPRESSIONS = ("sum(fare) AS total",)
BEFORE_1970 = datetime(1969, 12, 31, 23, 55)


@pytest.fixture
def trips(spark):
    rows = [
        ("a", at("10:00"), 1),
        ("a", at("10:09:59.9"), 2),
        ("a", at("10:10"), 4),
        (None, at("10:05"), 8),
        ("b", None, 16),
        ("c", BEFORE_1970, None),
    ]
    return spark.createDataFrame(rows, "vendor STRING, picked_up TIMESTAMP, fare INT")


def test_windows_are_half_open_and_drop_null_timestamps(trips):
    aggregation = Aggregation(
        TOTAL_FARE_EXPRESSIONS, ("vendor",), TimeWindow("picked_up", "10 minutes")
    )
    gold_df = aggregate(trips, aggregation)
    assert aggregation.key_columns(gold_df) == ("window", "vendor")
    assert collect_sorted_rows(gold_df) == [
        ((datetime(1969, 12, 31, 23, 50), datetime(1970, 1, 1)), "c", None),
        ((at("10:00"), at("10:10")), None, 8),
        ((at("10:00"), at("10:10")), "a", 3),
        ((at("10:10"), at("10:20")), "a", 4),
    ]


def test_weekly_windows_align_to_unix_epoch_and_start_on_thursday(trips):
    weekly_df = aggregate(
        trips,
        Aggregation(TOTAL_FARE_EXPRESSIONS, window=TimeWindow("picked_up", "7 days")),
    )
    assert collect_sorted_rows(
        weekly_df.selectExpr("dayname(window.start)", "total")
    ) == [
        ("Thu", None),
        ("Thu", 15),
    ]


def test_global_aggregation_returns_one_row_even_for_empty_input(trips):
    global_aggregation = Aggregation(("count(*) AS trips", *TOTAL_FARE_EXPRESSIONS))
    assert collect_sorted_rows(aggregate(trips, global_aggregation)) == [(6, 31)]
    assert collect_sorted_rows(aggregate(trips.limit(0), global_aggregation)) == [
        (0, None)
    ]


def test_grouping_key_can_be_an_expression(trips):
    hourly_df = aggregate(
        trips, Aggregation(TOTAL_FARE_EXPRESSIONS, ("hour(picked_up)",))
    )
    assert collect_sorted_rows(hourly_df) == [(None, 16), (10, 15), (23, None)]


def test_nested_keys_with_same_field_name_get_distinct_aliases(spark):
    rides_df = spark.sql(
        "SELECT named_struct('id', 1) AS origin, named_struct('id', 2) AS finish"
    )
    route_counts_df = aggregate(
        rides_df, Aggregation(("count(*) AS rides",), ("origin.id", "finish.id"))
    )
    assert route_counts_df.first().asDict() == {
        "origin_id": 1,
        "finish_id": 2,
        "rides": 1,
    }
