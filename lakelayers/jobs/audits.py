"""Topic audit jobs: consumer progress, schema drift, filter impact, duplicates and late data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from lakelayers.functions.json import parse_strict, decode_utf8
from lakelayers.jobs.sandbox import RIDE_TOPIC, TRIP_TOPIC, Sandbox, shipped
from lakelayers.operators.audits import (
    measure_field_adoption,
    measure_filter_impact,
    profile_lateness,
    summarize_partition_progress,
    measure_duplicate_impact,
    find_undeclared_fields,
)
from lakelayers.operators.decode import decode_messages
from lakelayers.operators.profiles import propose_schemas
from lakelayers.plans.batch import evaluate
from lakelayers.streaming.sinks import start_upsert
from lakelayers.tables.partitioning import SINGLE_PARTITION_EXPR


def topic_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer progress for each partition of the trip and ride topics."""
    lake = Sandbox(spark, data_dir)
    trips, rides = (
        lake.topic(name).read_stream().withColumn("topic", F.lit(name))
        for name in (TRIP_TOPIC, RIDE_TOPIC)
    )
    progress = summarize_partition_progress(trips.unionByName(rides))
    table = lake.table("monitoring.partition_progress")
    table.create(progress.schema, SINGLE_PARTITION_EXPR)
    keys = ["topic", "msg_partition"]
    start_upsert(progress, table, lake.checkpoints(table.name), keys).awaitTermination()
    return table.read().withColumnRenamed("topic", "source_table")


def bronze_tip_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each vendor started sending `tip_amount` and how often it is populated."""
    messages = Sandbox(spark, data_dir).topic(TRIP_TOPIC).read()
    declared_schema = shipped("taxi_metrics").bronze.schema()
    read_schema = StructType(
        [declared_schema["vendor_id"], declared_schema["tip_amount"]]
    )
    trips = decode_messages(messages, read_schema, ["arrived_at"])
    return measure_field_adoption(trips, "vendor_id", "tip_amount").withColumnsRenamed(
        {
            "with_field": "with_tip",
            "first_at": "first_tip_at",
            "before_first": "before_first_tip",
        }
    )


def bronze_undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields in taxi messages that are missing from the declared schema."""
    messages = Sandbox(spark, data_dir).topic(TRIP_TOPIC).read()
    return find_undeclared_fields(
        messages, shipped("taxi_metrics").bronze.schema().names
    )


def bronze_schema_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a bronze type for each taxi message field and count the values that would not fit."""
    messages = Sandbox(spark, data_dir).topic(TRIP_TOPIC).read()
    record = parse_strict(decode_utf8(F.col("msg_value")), VariantType())
    return propose_schemas(
        messages.select(F.lit(TRIP_TOPIC).alias("feed"), record.alias("record"))
    )


def silver_filter_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each hourly taxi metrics filter drops, in total and as the sole cause."""
    product = shipped("taxi_metrics_hourly")
    unfiltered = replace(product, silver=replace(product.silver, filters=()), gold=None)
    return measure_filter_impact(
        evaluate(unfiltered, Sandbox(spark, data_dir)), product.silver.filters
    )


def message_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate messages inflate each vendor's fares; no layer removes them."""
    trips = evaluate(shipped("live_fares"), Sandbox(spark, data_dir))
    impact = measure_duplicate_impact(trips, "vendor_id", "fare_amount")
    return impact.withColumnsRenamed(
        {"total": "total_fare", "resent_total": "resent_fare"}
    )


def message_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile trip lateness relative to the window end, to show how long gold keeps changing."""
    trips = evaluate(shipped("live_fares"), Sandbox(spark, data_dir))
    window = shipped("taxi_metrics").gold.aggregation.window
    profile = profile_lateness(trips, window, "fare_amount")
    return profile.withColumnsRenamed({"messages": "trips", "total": "total_fare"})
