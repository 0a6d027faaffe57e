"""Gold aggregations and incremental upserts for taxi trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.jobs.sandbox import (
    TRIP_ARCHIVE,
    TRIP_TOPIC,
    Sandbox,
    refresh_and_read_gold,
    shipped,
    with_window_bounds,
)
from lakelayers.operators.aggregate import Aggregation, TimeWindow, aggregate
from lakelayers.operators.merge import get_latest_per_key, preview_merge
from lakelayers.plans.batch import evaluate
from lakelayers.streaming.refresh import refresh, refresh_together
from lakelayers.tables.partitioning import estimate_bucket_count, by_key_hash


def taxi_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert vendor metrics per 10-minute window as the silver table grows over two runs."""
    lake = Sandbox(spark, data_dir)
    product = shipped("archive_metrics")
    for _ in lake.replay(TRIP_ARCHIVE, "2024-03-16"):
        refresh(product, lake)
    return lake.read(product.gold.table)


def gold_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a single row of grand totals over two runs; the second run overwrites the row."""
    lake = Sandbox(spark, data_dir)
    product = shipped("grand_total")
    for _ in lake.replay(TRIP_ARCHIVE, "2024-03-16"):
        refresh(product, lake)
    return lake.read(product.gold.table)


def gold_vendor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all-time trips, fares, tips and distance per vendor."""
    return refresh_and_read_gold(spark, data_dir, "vendor_totals")


def gold_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares, tips and distance across all vendors per 10-minute window."""
    return refresh_and_read_gold(spark, data_dir, "window_totals")


def gold_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares by one-mile distance band and whether a tip was given."""
    return refresh_and_read_gold(spark, data_dir, "distance_bands")


def gold_weekly_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's weekly card payment share and card tip rate."""
    return refresh_and_read_gold(spark, data_dir, "weekly_payment_mix")


def gold_fare_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and standard deviation of fares per rate code and payment type."""
    return refresh_and_read_gold(spark, data_dir, "fare_statistics")


def gold_fare_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's approximate p50, p90 and p99 fares, with at most 0.05% rank error."""
    return refresh_and_read_gold(spark, data_dir, "fare_quantiles")


def gold_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each rate code's base fare and price per mile by streaming linear regression."""
    return refresh_and_read_gold(spark, data_dir, "fare_model")


def gold_update_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups changed by each of three runs, with their cumulative values."""
    lake = Sandbox(spark, data_dir)
    product = shipped("logged_metrics")
    for _ in lake.replay(TRIP_ARCHIVE, "2024-03-11", "2024-03-21"):
        refresh(product, lake)
    # The sandbox has no batch size limit, so each run is exactly one micro-batch.
    run_no = (F.col("batch_id") + 1).cast("int").alias("run_no")
    return lake.read(product.gold.change_log_table).select(run_no, "*").drop("batch_id")


def gold_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows that had ended by the mid-month run but were revised by late-arriving data."""
    lake = Sandbox(spark, data_dir)
    product = shipped("fare_revisions")
    cutoff = "2024-04-16"
    for _ in lake.replay(TRIP_TOPIC, cutoff):
        refresh(product, lake)

    change_log = lake.table(product.gold.change_log_table).read()
    ended_windows = change_log.where(
        F.col("window.end") <= F.lit(cutoff).cast("timestamp")
    )
    first_run = ended_windows.where("batch_id = 0")
    second_run = ended_windows.where("batch_id = 1")
    changes = preview_merge(first_run, second_run, ["window", "vendor_id"])
    revisions = changes.where(F.col("merge_action") != "kept").select(
        "window",
        "vendor_id",
        (F.col("new.trips") - F.coalesce("old.trips", F.lit(0))).alias("late_trips"),
        F.col("old.total_fare").alias("fare_before"),
        F.col("new.total_fare").alias("fare_after"),
    )
    return with_window_bounds(revisions)


def gold_merge_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-row actions of merging the second half of the month into the fares table."""
    trips = evaluate(shipped("archived_trips"), Sandbox(spark, data_dir))
    trips = trips.withColumn(
        "is_new", F.col("loaded_at") >= F.lit("2024-03-16").cast("timestamp")
    )
    fare_aggregation = Aggregation(
        expressions=(
            """CASE WHEN every(is_new) THEN 'inserted' WHEN any(is_new) THEN 'updated' ELSE 'kept'
            END AS merge_action""",
            "sum(fare_amount) FILTER (WHERE NOT is_new) AS old_total_fare",
            "sum(fare_amount) AS total_fare",
        ),
        group_by=("vendor_id",),
        window=TimeWindow("pickup_datetime", "10 minutes"),
    )
    return with_window_bounds(aggregate(trips, fare_aggregation))


def gold_shared_silver_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one silver table to three gold tables. The last is added later and backfilled."""
    lake = Sandbox(spark, data_dir)
    first_runs = {"by_vendor": 1, "by_payment": 1, "by_passengers": 2}
    products = {label: shipped(f"fares_{label}") for label in first_runs}
    for run_no in lake.replay(TRIP_ARCHIVE, "2024-03-16"):
        refresh(shipped("refined_trips"), lake)
        active = [
            products[label]
            for label, first_run in first_runs.items()
            if first_run <= run_no
        ]
        refresh_together(active, lake)

    def read_labelled_gold(label: str) -> DataFrame:
        gold = products[label].gold
        (key,) = gold.aggregation.group_by
        group_columns = F.lit(label).alias("gold_table"), F.col(key).cast(
            "string"
        ).alias("group_value")
        return lake.read(gold.table).select(*group_columns, "trips", "total_fare")

    return reduce(DataFrame.union, map(read_labelled_gold, products))


def trip_corrections_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived trips after upserting two batches of full-row corrections."""
    lake = Sandbox(spark, data_dir)
    merge_keys = ["record_id"]
    columns = [
        *merge_keys,
        "correction_id",
        *shipped("taxi_metrics").bronze.schema().names,
    ]
    archive = lake.recorded(TRIP_ARCHIVE)
    corrections = lake.recorded("trip_corrections").read()
    is_early = F.col("issued_at") < F.lit("2024-04-16").cast("timestamp")
    batches = (
        archive.read().withColumn("correction_id", F.lit(None).cast("long")),
        get_latest_per_key(
            corrections.where(is_early), merge_keys, ["issued_at", "correction_id"]
        ),
        get_latest_per_key(
            corrections.where(~is_early), merge_keys, ["issued_at", "correction_id"]
        ),
    )
    table = lake.table("silver.corrected_trips")
    partition_by = by_key_hash(
        merge_keys, estimate_bucket_count(archive.location.size())
    )
    for batch in batches:
        table.create_or_upsert(batch.select(*columns), merge_keys, partition_by)
    return table.read()
