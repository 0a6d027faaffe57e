"""Tests for the SQL functions available to product definitions."""

from datetime import datetime
from decimal import Decimal

from tests.support import collect_sorted_rows

QUARTER_PAST_EIGHT = datetime(2024, 4, 3, 8, 15)


def parse_timestamps(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "text STRING")
    return dict(df.selectExpr("text", "iso_timestamp(text)").collect())


def test_iso_timestamp_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2024-04-03T08:15:00": QUARTER_PAST_EIGHT,
        " 2024-04-03 08:15:00Z\n": QUARTER_PAST_EIGHT,
        "2024-04-03T10:15:00+02:00": QUARTER_PAST_EIGHT,
        "2024-04-03T03:15:00-0500": QUARTER_PAST_EIGHT,
        "2024-04-03T09:15+01": QUARTER_PAST_EIGHT,
        "2024-04-03T08:15": QUARTER_PAST_EIGHT,
        "2024-04-03T08:15:00.25": QUARTER_PAST_EIGHT.replace(microsecond=250_000),
        "2024-04-03": datetime(2024, 4, 3),
        "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    }
    assert parse_timestamps(spark, cases) == cases


def test_iso_timestamp_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "n/a",
        "now",
        "2024",
        "10:15",
        "2024-02-30T08:15:00",
        "04/03/2024 08:15",
    ]
    assert parse_timestamps(spark, invalid_values) == dict.fromkeys(invalid_values)


def test_timestamps_are_truncated_to_seconds_before_subtraction(spark):
    pairs = [
        ("2024-04-03 10:09:59.9", "2024-04-03 10:10:00.1"),
        ("1969-12-31 23:59:59.9", "1970-01-01 00:00:00.1"),
        ("2024-04-03 10:10:00", "2024-04-03 10:05:00"),
        ("2024-04-03 10:10:00", None),
    ]
    timestamps_df = spark.createDataFrame(pairs, "a STRING, b STRING").selectExpr(
        "timestamp(a) AS a", "timestamp(b) AS b"
    )
    durations_df = timestamps_df.selectExpr(
        "seconds_between(a, b)", "minutes_between(a, b)"
    )
    assert collect_sorted_rows(durations_df) == [
        (None, None),
        (-300, -5.0),
        (1, 0.02),
        (1, 0.02),
    ]


def test_minutes_between_matches_decimal_rounding_exactly(spark):
    durations_df = spark.range(-100_000, 100_000).selectExpr(
        "explode(array(id, id * 22699)) AS seconds"
    )
    minutes_expr = "minutes_between(timestamp_seconds(0), timestamp_seconds(seconds))"
    assert durations_df.where(f"{minutes_expr} != round(seconds / 60, 2)").isEmpty()


def test_money_total_is_exact_and_defaults_to_zero(spark):
    amounts = [
        [Decimal("0.10"), None, Decimal("0.20"), Decimal("-1.00")],
        [None],
        [],
        None,
    ]
    amounts_df = spark.createDataFrame(
        [(array,) for array in amounts], "amounts ARRAY<DECIMAL(8, 2)>"
    )
    totals_df = amounts_df.selectExpr("money_total(amounts)")
    assert collect_sorted_rows(totals_df) == [(Decimal("-0.70"),), (0,), (0,), (0,)]


def test_date_path_uses_utc_date(spark):
    path_df = spark.sql("SELECT date_path(iso_timestamp('2024-04-30T23:30:00-04:00'))")
    assert collect_sorted_rows(path_df) == [("2024/05/01",)]
