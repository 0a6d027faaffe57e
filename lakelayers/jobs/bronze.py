"""Jobs that decode topic messages into bronze tables and publish rows to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.functions.json import decode_utf8
from lakelayers.jobs.sandbox import TRIP_ARCHIVE, TRIP_TOPIC, Sandbox, shipped
from lakelayers.operators.decode import decode_messages
from lakelayers.streaming.refresh import refresh


def taxi_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the taxi topic into a bronze table with the nine trip fields, one row per message."""
    return _run_bronze(Sandbox(spark, data_dir), "taxi_metrics")


def bike_bronze_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the bike topic with nested types, returning the `tags` map as sorted entries."""
    rides = _run_bronze(Sandbox(spark, data_dir), "bike_revenue")
    return rides.withColumn("tags", F.sort_array(F.map_entries("tags")))


def bronze_raw_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode trips, retaining each message's partition, offset, arrival time and raw payload."""
    return _run_bronze(Sandbox(spark, data_dir), "taxi_metrics_with_raw")


def bronze_raw_redecode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover tolls and cab IDs from retained raw payloads without re-reading the topic."""
    lake = Sandbox(spark, data_dir)
    _run_bronze(lake, "taxi_metrics_with_raw")
    return _run_bronze(lake, "redecoded_trips").drop("topic", "arrived_at", "msg_value")


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the bronze schema by adding the tip column mid-month; it is null for earlier rows."""
    lake = Sandbox(spark, data_dir)
    replay = lake.replay(TRIP_TOPIC, "2024-04-16")
    replay.release()
    _run_bronze(lake, "taxi_metrics_before_tips")
    replay.release()
    return _run_bronze(lake, "taxi_metrics")


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the taxi messages that fully or partially fail to decode, with the reason."""
    lake = Sandbox(spark, data_dir)
    product = shipped("taxi_metrics_with_quarantine")
    refresh(product, lake, ["bronze"])
    quarantined = lake.read(product.bronze.quarantine_table)
    return quarantined.select("msg_partition", "msg_offset", "reason", "bad_fields")


def trip_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archived trips, then return each decoded message with its JSON field names."""
    lake = Sandbox(spark, data_dir)
    schema = shipped("taxi_metrics").bronze.schema()
    topic = lake.topic("published_trips")
    topic.publish(lake.recorded(TRIP_ARCHIVE).read().select(*schema.names))
    json_keys = F.sort_array(F.json_object_keys(decode_utf8(F.col("msg_value"))))
    return decode_messages(
        topic.read(), schema, [F.array_join(json_keys, ",").alias("field_names")]
    )


def _run_bronze(lake: Sandbox, product_name: str) -> DataFrame:
    product = shipped(product_name)
    refresh(product, lake, ["bronze"])
    return lake.read(product.bronze.table)
