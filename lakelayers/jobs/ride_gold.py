"""Jobs that build gold tables from bike rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.jobs.sandbox import RIDE_TOPIC, Sandbox, refresh_and_read_gold, shipped
from lakelayers.streaming.refresh import refresh


def gold_station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride counts and durations for each pair of stations."""
    return refresh_and_read_gold(spark, data_dir, "station_flows")


def gold_rider_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime rides and spend per rider after an initial load and an incremental run."""
    lake = Sandbox(spark, data_dir)
    product = shipped("rider_totals")
    for _ in lake.replay(RIDE_TOPIC, "2024-04-30"):
        refresh(product, lake)
    return lake.read(product.gold.table)


def gold_bike_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bike's latest drop-off location and time, by event time, not arrival time."""
    bikes = refresh_and_read_gold(spark, data_dir, "bike_last_seen")
    return bikes.select(
        "bike_id", "last_ride.ended_at", "last_ride.ride_id", "last_ride.finish.*"
    )


def gold_station_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact ride and distinct bike counts per origin station and day."""
    lake = Sandbox(spark, data_dir)
    product = shipped("station_bikes")
    refresh(product, lake)
    return lake.read(product.gold.rollup.table)


def gold_distinct_riders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and approximate distinct rider count per station and week."""
    return refresh_and_read_gold(spark, data_dir, "station_riders")


def gold_rider_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per day, per month and overall from stored daily HLL sketches."""
    day = F.to_date("window_start")
    period_starts = {
        "day": day,
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    sketches = refresh_and_read_gold(spark, data_dir, "rider_sketches")
    per_period = sketches.select("*", F.inline(F.array(*periods))).groupBy(
        "grain", "period_start"
    )
    return per_period.agg(
        F.sum("rides").alias("rides"),
        F.hll_sketch_estimate(F.hll_union_agg("rider_sketch")).alias("riders"),
    )


def gold_top_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent station-to-station routes."""
    lake = Sandbox(spark, data_dir)
    product = shipped("top_routes")
    refresh(product, lake)
    return lake.read(product.gold.top.table)
