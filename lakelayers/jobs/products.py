"""Jobs that run data products end to end, from source to gold table."""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.errors import DefinitionError
from lakelayers.jobs.sandbox import (
    DEFINITION_FOLDER,
    RIDE_TOPIC,
    TRIP_TOPIC,
    Sandbox,
    shipped,
    with_window_bounds,
)
from lakelayers.operators.audits import reconcile
from lakelayers.plans.batch import backfill, compare_gold
from lakelayers.plans.definitions import Definitions
from lakelayers.plans.product import LAYERS, Product
from lakelayers.scratch import materialize
from lakelayers.session import run_concurrently
from lakelayers.streaming.folder import ProductResult, refresh_folder
from lakelayers.streaming.progress import LayerFailedError, reports_to_dataframe
from lakelayers.streaming.refresh import refresh, run_step

_PARALLEL_PRODUCTS = 4

_OUTCOME_SCHEMA = """
    file_name STRING, status STRING, bronze_rows BIGINT, silver_rows BIGINT, gold_rows BIGINT
"""


def taxi_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers and return fare, tip and distance per vendor and 10-minute window."""
    return _run_by_name(spark, data_dir, "taxi_metrics")


def bike_product_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the bike product and return daily rides, revenue and duration per station."""
    return _run_by_name(spark, data_dir, "bike_revenue")


def taxi_product_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the taxi product's three tables in one batch run and return the gold table."""
    lake = Sandbox(spark, data_dir)
    product = shipped("taxi_metrics")
    backfill(product, lake)
    return lake.read(product.gold.table)


def taxi_product_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table metrics after each of three incremental runs; the last has no new input."""
    lake = Sandbox(spark, data_dir)
    product = shipped("taxi_metrics")
    replay = lake.replay(TRIP_TOPIC, "2024-04-16")
    run_metrics = []
    for run_no in (1, 2, 3):
        replay.release()
        refresh(product, lake)
        run_metrics.append(materialize(_table_metrics(lake, product, run_no)))
    return reduce(DataFrame.union, run_metrics)


def gold_backfill_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill taxi metrics from the archive, then update them from the live topic."""
    lake = Sandbox(spark, data_dir)
    product = shipped("taxi_metrics_with_archive")
    replay = lake.replay(TRIP_TOPIC)
    refresh(product, lake)
    replay.release()
    refresh(product, lake)
    return lake.read(product.gold.table)


def product_chain_via_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per vendor from an upstream product's published gold rows."""
    lake = Sandbox(spark, data_dir)
    upstream = shipped("archive_metrics")
    downstream = shipped("daily_fares")
    refresh(upstream, lake)
    lake.topic(downstream.source.topic).publish(lake.read(upstream.gold.table))
    refresh(downstream, lake)
    return lake.read(downstream.gold.table)


def declared_products_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each definition file in `product_files` and report its status and row counts."""
    # Safe to collect: definitions are a few small config files, regardless of data volume.
    files = Sandbox(spark, data_dir).recorded("product_files").read()
    definitions = Definitions(dict(files.select("file_name", "content").collect()))

    @cache
    def get_lake(product: Product) -> Sandbox:
        if product.source.topic not in (TRIP_TOPIC, RIDE_TOPIC):
            raise DefinitionError(f"{product.name} reads no known topic")
        return Sandbox(spark, data_dir)

    def build_report_row(result: ProductResult) -> tuple:
        product = result.product
        counts = (
            product and _count_layer_rows(get_lake(product), product, layer)
            for layer in LAYERS
        )
        return result.file_name, result.status, *counts

    results = refresh_folder(definitions, get_lake, _PARALLEL_PRODUCTS)
    return spark.createDataFrame(
        run_concurrently(build_report_row, results), _OUTCOME_SCHEMA
    )


def product_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the taxi product and return one row per batch. A failure is reported, not raised."""
    try:
        reports = refresh(shipped("taxi_metrics"), Sandbox(spark, data_dir))
    except LayerFailedError as error:
        reports = error.reports
    return reports_to_dataframe(spark, reports)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and fare totals per vendor across bronze, silver and gold.

    The silver fare total equals the gold total plus the fares of trips with a null pickup time.
    """
    lake = Sandbox(spark, data_dir)
    product = shipped("taxi_metrics")
    refresh(product, lake)
    bronze, silver, gold = _read_layer_tables(lake, product)
    is_pickup_null = F.col("pickup_datetime").isNull()
    metrics = reconcile(
        "vendor_id",
        bronze.select("vendor_id", F.lit(1).alias("bronze_rows")),
        silver.select(
            "vendor_id",
            F.lit(1).alias("silver_rows"),
            F.when(is_pickup_null, 1).alias("untimed_rows"),
            F.col("fare_amount").alias("silver_fare"),
            F.when(is_pickup_null, F.col("fare_amount")).alias("untimed_fare"),
        ),
        gold.select(
            "vendor_id",
            F.lit(1).alias("gold_rows"),
            F.col("total_fare").alias("gold_fare"),
        ),
    )
    count_columns = ("bronze_rows", "silver_rows", "untimed_rows", "gold_rows")
    return metrics.select(
        "vendor_id", *count_columns, "silver_fare", "untimed_fare", "gold_fare"
    )


def product_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gold rows that a stricter filter would change or remove, without rebuilding."""
    lake = Sandbox(spark, data_dir)
    refresh(shipped("archive_metrics"), lake)
    changes = compare_gold(shipped("archive_metrics_timed"), lake)
    fare_exprs = "old.total_fare AS fare_before", "new.total_fare AS fare_after"
    return with_window_bounds(
        changes.selectExpr("window", "vendor_id", "change", *fare_exprs)
    )


def _run_by_name(spark: SparkSession, data_dir: str, product_name: str) -> DataFrame:
    lake = Sandbox(spark, data_dir)
    run_step(lake, DEFINITION_FOLDER, product_name)
    return lake.read(shipped(product_name).gold.table)


def _read_layer_tables(lake: Sandbox, product: Product) -> list[DataFrame]:
    return [lake.read(getattr(product, layer).table) for layer in LAYERS]


def _count_layer_rows(lake: Sandbox, product: Product, layer_name: str) -> int | None:
    layer = getattr(product, layer_name)
    return lake.table(layer.table).read().count() if layer and layer.table else None


def _table_metrics(lake: Sandbox, product: Product, run_no: int) -> DataFrame:
    bronze, silver, gold = _read_layer_tables(lake, product)
    run_no_col = F.lit(run_no).alias("run_no")
    row_count = F.count("*")
    return reconcile(
        "run_no",
        bronze.agg(run_no_col, row_count.alias("bronze_rows")),
        silver.agg(run_no_col, row_count.alias("silver_rows")),
        gold.agg(
            run_no_col,
            row_count.alias("gold_rows"),
            F.sum("total_fare").alias("gold_fare"),
        ),
    )
