"""Check jobs that have no single reference query, using exact baselines or round trips."""

import os
from bisect import bisect_left, bisect_right

import pandas
import pytest
from pyspark.sql.types import DoubleType, LongType, StructType

from lakelayers import Lake, refresh
from lakelayers.jobs import audits, landed, products, recovery, ride_gold, trip_gold
from lakelayers.jobs.common_sql import ARCHIVED_TRIPS, TRIP_FIELDS
from lakelayers.jobs.landed_sql import FIELD_TYPES_PER_FEED
from lakelayers.jobs.products_sql import TABLE_SIZES_PER_RUN
from lakelayers.jobs.ride_gold_sql import (
    EXACT_RIDERS_PER_PERIOD,
    EXACT_RIDERS_PER_STATION_AND_WEEK,
)
from lakelayers.jobs.sandbox import Sandbox, shipped
from lakelayers.operators.decode import decode_messages
from lakelayers.operators.profiles import schema_string
from tests.samples import FARES_YAML, make_messages, make_trip
from tests.support import connect_duckdb, collect_sorted_rows


@pytest.fixture
def exact(data_dir):
    connection = connect_duckdb(data_dir)
    return lambda sql: connection.sql(sql).fetchall()


def assert_riders_within(rel_tol, estimated_df, expected_rows):
    """Check the last two columns: rides must match exactly, and riders within `rel_tol` or 2."""
    actual = {
        tuple(key): (rides, riders) for *key, rides, riders in estimated_df.collect()
    }
    assert actual == {
        tuple(key): (rides, pytest.approx(riders, rel=rel_tol, abs=2 if riders else 0))
        for *key, rides, riders in expected_rows
    }


def test_riders_per_station_and_week_are_within_ten_percent(spark, data_dir, exact):
    expected_rows = exact(EXACT_RIDERS_PER_STATION_AND_WEEK)
    assert_riders_within(
        0.1, ride_gold.gold_distinct_riders_approx(spark, data_dir), expected_rows
    )


def test_riders_from_merged_sketches_are_within_five_percent(spark, data_dir, exact):
    expected_rows = exact(EXACT_RIDERS_PER_PERIOD)
    assert_riders_within(
        0.05, ride_gold.gold_rider_sketch_rollup(spark, data_dir), expected_rows
    )


def test_fare_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, exact
):
    fares_sql = f"SELECT vendor_id, list_sort(list(fare_amount)) FROM {ARCHIVED_TRIPS} GROUP BY 1"
    sorted_fares = dict(exact(fares_sql))
    quantiles_df = trip_gold.gold_fare_quantiles_approx(spark, data_dir)
    for vendor, trip_count, *estimates in quantiles_df.collect():
        fares = sorted_fares.pop(vendor)
        assert trip_count == len(fares) and estimates == sorted(estimates)
        for quantile, fare in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert fare in fares
            assert bisect_right(fares, fare) >= (quantile - 0.002) * trip_count
            assert bisect_left(fares, fare) <= (quantile + 0.002) * trip_count
    assert not sorted_fares


@pytest.mark.parametrize(
    ("name", "estimate"),
    [
        ("station_riders", "riders"),
        ("rider_sketches", "hll_sketch_estimate(rider_sketch)"),
    ],
)
def test_large_group_rider_count_deduplicates_across_batches(
    spark, lake, name, estimate
):
    product = shipped(name)
    for start_id in (0, 30_000, 60_000):
        rides_df = spark.range(start_id, start_id + 60_000).selectExpr(
            "id AS rider_id",
            "'2024-04-03T08:00:00' AS started_at",
            "struct(1 AS station_id) AS origin",
        )
        lake.topic(product.source.topic).publish(rides_df)
        refresh(product, lake)
    gold_df = lake.table(product.gold.table).read().selectExpr("rides", estimate)
    assert collect_sorted_rows(gold_df) == [(180_000, pytest.approx(120_000, rel=0.05))]


def test_large_group_quantiles_track_distribution_drift_across_batches(
    spark, data_dir, tmp_path
):
    archive_path = str(tmp_path / "archive")
    product = shipped("fare_quantiles")
    lake = Lake(
        spark, str(tmp_path / "lake"), external_tables={"trip_records": archive_path}
    )
    empty_df = spark.read.parquet(os.path.join(data_dir, "trip_records.parquet")).limit(
        0
    )
    for start_id in (100_001, 1, 200_001):
        trips_df = spark.range(start_id, start_id + 100_000).selectExpr(
            "'1' AS vendor_id",
            "double(id) AS fare_amount",
            "double(1) AS trip_distance",
        )
        empty_df.unionByName(trips_df, allowMissingColumns=True).write.mode(
            "append"
        ).parquet(archive_path)
        refresh(product, lake)
    expected_quantiles = [
        pytest.approx(quantile * 300_000, abs=0.002 * 300_000)
        for quantile in (0.5, 0.9, 0.99)
    ]
    assert collect_sorted_rows(lake.table(product.gold.table).read()) == [
        ("1", 300_000, *expected_quantiles)
    ]


def test_crash_recovery_drill_fails_if_no_fault_is_injected(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(recovery.FaultInjectingSandbox, "table", Sandbox.table)
    with pytest.raises(recovery.DrillError, match="bronze.taxi_trips crashed"):
        recovery.taxi_product_crash_recovery(spark, data_dir)


@pytest.mark.parametrize(
    "drill", [recovery.gold_lost_table_recovery, recovery.product_redefine_rebuild]
)
def test_recovery_drill_fails_if_refresh_accepts_invalid_state(
    spark, data_dir, monkeypatch, drill
):
    monkeypatch.setattr(recovery, "refresh", lambda *_, **__: [])
    with pytest.raises(recovery.DrillError):
        drill(spark, data_dir)


@pytest.mark.parametrize(
    "job", [trip_gold.trip_corrections_upsert, ride_gold.gold_rider_totals]
)
def test_upsert_job_result_matches_plain_parquet_read(spark, data_dir, job):
    result_df = job(spark, data_dir)
    (table_path,) = {
        path.rpartition("/lake_partition=")[0] for path in result_df.inputFiles()
    }
    assert collect_sorted_rows(
        spark.read.parquet(table_path).select(*result_df.columns)
    ) == collect_sorted_rows(result_df)


def test_run_report_matches_table_row_counts(spark, data_dir, exact):
    ((_, bronze_count, silver_count, gold_count, _),) = exact(
        f"FROM ({TABLE_SIZES_PER_RUN}) WHERE run_no = 3"
    )
    report_df = products.product_run_report(spark, data_dir).where("duration_ms > 0")
    assert collect_sorted_rows(
        report_df.select("layer", "rows_read", "rows_written", "groups_held", "error")
    ) == [
        ("bronze", bronze_count, bronze_count, None, None),
        ("gold", silver_count, gold_count, gold_count, None),
        ("silver", bronze_count, silver_count, None, None),
    ]


def test_inferred_rest_feed_schemas_cover_every_field(spark, data_dir, exact):
    expected_fields = exact(
        f"SELECT DISTINCT feed, lower(field_name) FROM ({FIELD_TYPES_PER_FEED})"
    )
    proposal_df = landed.api_schema_proposal(spark, data_dir)
    feeds = [feed for (feed,) in proposal_df.select("feed").distinct().collect()]
    schemas = {
        feed: StructType.fromDDL(schema_string(proposal_df, feed)) for feed in feeds
    }
    assert {
        (feed, name.lower()) for feed in schemas for name in schemas[feed].names
    } == set(expected_fields)
    assert schemas["trips"]["trip_distance"].dataType == DoubleType()
    assert schemas["breweries"]["barrels"].dataType == LongType()


def test_inferred_taxi_topic_schema_yields_no_all_null_columns(spark, data_dir):
    proposal_df = audits.bronze_schema_proposal(spark, data_dir)
    schema = StructType.fromDDL(schema_string(proposal_df, "trip_messages"))
    assert {*TRIP_FIELDS, "toll_amount", "meter", "zones"} <= set(schema.names)
    assert schema["fare_amount"].dataType == DoubleType()
    messages_df = spark.read.parquet(os.path.join(data_dir, "trip_messages.parquet"))
    non_null_counts_df = decode_messages(messages_df, schema).selectExpr(
        *(f"count({name})" for name in schema.names)
    )
    assert all(non_null_counts_df.first())


def test_reports_status_and_row_counts_for_each_declared_product(spark, tmp_path):
    def make_definition_file(name, old="", new=""):
        text = FARES_YAML.replace("topic: trips", "topic: trip_messages")
        return f"{name}.yml", text.replace("name: fares", f"name: {name}").replace(
            old, new
        )

    files = [
        make_definition_file("fares"),
        make_definition_file("generous", "fare > 0", "fare >= 0"),
        make_definition_file(
            "unmeasured", "[count(*) AS trips, sum(fare) AS total]", "[]"
        ),
        make_definition_file("unknown_topic", "trip_messages", "product_files"),
        make_definition_file(
            "without_topic", "topic: trip_messages", "landing: nowhere"
        ),
        # Deliberately invalid YAML.
        ("unreadable.yml", "data_products: ["),
    ]
    files_pdf = pandas.DataFrame(files, columns=["file_name", "content"])
    files_pdf.to_parquet(tmp_path / "product_files.parquet")
    trips = [
        *[make_trip(None, "10:00", 1)] * 2,
        make_trip("a", "?", 1),
        make_trip("a", "10:00", 0),
    ]
    make_messages(spark, *trips, None).write.parquet(
        str(tmp_path / "trip_messages.parquet")
    )
    assert collect_sorted_rows(
        products.declared_products_refresh(spark, str(tmp_path))
    ) == [
        ("fares.yml", "ok", 5, 3, 1),
        ("generous.yml", "ok", 5, 4, 2),
        ("unknown_topic.yml", "invalid", None, None, None),
        ("unmeasured.yml", "invalid", None, None, None),
        ("unreadable.yml", "not_found", None, None, None),
        ("without_topic.yml", "invalid", None, None, None),
    ]
