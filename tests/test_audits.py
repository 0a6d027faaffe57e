"""Tests for audit reports on records that the layers retain, drop or double-count."""

from datetime import timedelta

from lakelayers.operators.aggregate import TimeWindow
from lakelayers.operators.audits import (
    measure_field_adoption,
    measure_filter_impact,
    profile_lateness,
    summarize_partition_progress,
    reconcile,
    measure_duplicate_impact,
    find_undeclared_fields,
)
from tests.samples import at, make_messages
from tests.support import collect_sorted_rows


def test_partition_progress_counts_offset_gaps_and_bytes(spark):
    messages_df = make_messages(spark, "lost", "é", "lost", None).where(
        "msg_offset IN (1, 3)"
    )
    assert collect_sorted_rows(summarize_partition_progress(messages_df)) == [
        ("trips", 0, 2, 1, 4, 1, 2, at("12:00"))
    ]


def test_counts_only_top_level_undeclared_fields_once_per_message(spark):
    # The last two payloads are deliberately malformed.
    payloads = [
        '{"toll": 1, "toll": 2}',
        {"toll": None, "Fare": {"x": 1}},
        '{"cut": 1',
        '[{"y": 1}]',
    ]
    undeclared_df = find_undeclared_fields(make_messages(spark, *payloads), ["fare"])
    assert collect_sorted_rows(
        undeclared_df.select("field_name", "messages", "declared_as")
    ) == [
        ("Fare", 1, "fare"),
        ("toll", 2, None),
    ]


def test_field_adoption_counts_messages_strictly_before_first_non_null_value(spark):
    rows = [
        (None, at("09:00"), None),
        (None, at("10:00"), None),
        (None, at("10:00"), 0),
        (None, at("11:00"), None),
        ("never", at("11:00"), None),
    ]
    messages_df = spark.createDataFrame(
        rows, "vendor STRING, arrived_at TIMESTAMP, tip INT"
    )
    assert collect_sorted_rows(
        measure_field_adoption(messages_df, "vendor", "tip")
    ) == [
        (None, 4, 1, at("10:00"), 1),
        ("never", 1, 0, None, 1),
    ]


def test_only_byte_identical_messages_count_as_duplicates(spark):
    rows = [(b"{}", "a", 5.0)] * 3 + [(b"{ }", "a", 5.0), (b"{  }", None, 2.0)]
    messages_df = spark.createDataFrame(
        rows, "msg_value BINARY, vendor STRING, fare DOUBLE"
    )
    assert collect_sorted_rows(
        measure_duplicate_impact(messages_df, "vendor", "fare")
    ) == [
        (None, 1, 2.0, 0, 0.0),
        ("a", 4, 20.0, 2, 10.0),
    ]


def test_lateness_band_lower_bound_is_inclusive(spark):
    hours_late_by_fare = {1: -0.001, 2: 0, 4: 1, 8: 24, 16: 7 * 24}
    rows = [
        (at("10:03"), at("10:10") + timedelta(hours=hours), fare)
        for fare, hours in hours_late_by_fare.items()
    ]
    trips_df = spark.createDataFrame(
        rows, "picked_up TIMESTAMP, arrived_at TIMESTAMP, fare INT"
    )
    profile_df = profile_lateness(
        trips_df, TimeWindow("picked_up", "10 minutes"), "fare"
    )
    totals = dict(profile_df.select("band", "total").collect())
    assert totals == {"open": 1, "hour": 2, "day": 4, "week": 8, "longer": 16}


def test_filter_impact_counts_rows_dropped_by_each_filter_alone(spark):
    trips_df = spark.createDataFrame(
        [(1, 1), (0, 1), (None, 1), (0, 0)], "fare INT, miles INT"
    )
    assert collect_sorted_rows(
        measure_filter_impact(trips_df, ["fare > 0", "miles > 0"])
    ) == [
        ("fare > 0", 4, 2, 1, 2),
        ("miles > 0", 4, 1, 0, 0),
    ]


def test_reconcile_counts_missing_keys_as_zero(spark):
    received_df = spark.createDataFrame(
        [(None, 1), (None, 1), ("a", 1)], "key STRING, received INT"
    )
    retained_df = spark.createDataFrame([(None, 1)], "key STRING, kept INT")
    assert collect_sorted_rows(reconcile("key", received_df, retained_df)) == [
        (None, 2, 1),
        ("a", 1, 0),
    ]
