"""Row-level silver jobs for trips and rides. Transformation rules are in the product definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayers.jobs.sandbox import TRIP_TOPIC, Sandbox, shipped
from lakelayers.plans.batch import evaluate
from lakelayers.streaming.refresh import refresh

_MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def taxi_silver_refine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived trips with a positive fare and distance, parsed timestamps and a duration."""
    lake = Sandbox(spark, data_dir)
    product = shipped("refined_trips")
    refresh(product, lake)
    return lake.read(product.silver.table)


def silver_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived trips that fail fare or distance validation, with the rejection reasons."""
    lake = Sandbox(spark, data_dir)
    product = shipped("refined_trips_with_rejects")
    refresh(product, lake)
    return lake.read(product.silver.rejects.table).select(
        "record_id",
        "vendor_id",
        "fare_amount",
        "trip_distance",
        "fare_problem",
        "distance_problem",
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add toll and total columns to a silver table mid-month; both are null for earlier rows."""
    lake = Sandbox(spark, data_dir)
    messages = lake.replay(TRIP_TOPIC, "2024-04-16")
    original = shipped("taxi_metrics")
    revised = shipped("taxi_metrics_with_tolls")
    for product in (original, revised):
        messages.release()
        refresh(product, lake, ["bronze", "silver"])
    return lake.read(revised.silver.table)


def silver_ordered_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert distances to kilometres and derive the price per kilometre using chained rules."""
    return _evaluate(spark, data_dir, "metric_trips").select(
        "record_id",
        "vendor_id",
        "trip_distance",
        "tip_amount",
        "total_amount",
        "amount_per_km",
    )


def silver_local_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's local date, hour and weekday, accounting for daylight saving."""
    local_columns = ("local_date", "local_hour", "local_weekday", "utc_offset_minutes")
    trips = _evaluate(spark, data_dir, "local_calendar")
    return trips.select("record_id", "pickup_datetime", *local_columns, "date_path")


def silver_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count silver trips with missing, unparseable or implausible timestamps per vendor."""
    return _evaluate(spark, data_dir, "time_quality")


def bike_silver_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each ride's plan name and note, and extract fault codes from the note."""
    rides = _evaluate(spark, data_dir, "ride_text")
    return rides.select(
        *_MESSAGE_POSITION_COLUMNS, "plan_name", "note", "note_chars", "fault_codes"
    )


def bike_silver_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ride's nested charges and tags as top-level columns."""
    charge_columns = ("charge_count", "charge_total", "charge_kinds")
    rides = _evaluate(spark, data_dir, "ride_billing")
    return rides.select(
        *_MESSAGE_POSITION_COLUMNS, *charge_columns, "tag_count", "channel", "has_promo"
    )


def bike_silver_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the great-circle distance and implied speed of rides with start and end positions."""
    rides = _evaluate(spark, data_dir, "ride_distances")
    return rides.select(
        *_MESSAGE_POSITION_COLUMNS, "distance_km", "ride_seconds", "speed_kmh"
    )


def _evaluate(spark: SparkSession, data_dir: str, product_name: str) -> DataFrame:
    return evaluate(shipped(product_name), Sandbox(spark, data_dir))
