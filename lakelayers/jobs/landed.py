"""Jobs that load landed REST responses into tables: short trips and the brewery directory."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayers.ingestion.directory import get_latest_records, merge_snapshot
from lakelayers.ingestion.runs import Ingestion
from lakelayers.jobs.rest import (
    RUN_DATES,
    load_deployed_entries,
    create_recorded_transport,
)
from lakelayers.jobs.sandbox import Sandbox, shipped
from lakelayers.operators.merge import compare_rows
from lakelayers.operators.profiles import profile_fields, propose_schemas
from lakelayers.plans.batch import backfill
from lakelayers.plans.product import Source
from lakelayers.scratch import materialize
from lakelayers.streaming.refresh import refresh


def api_hourly_distance_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest API trips through bronze, silver and gold, and return mean distance by hour of day."""
    lake = Sandbox(spark, data_dir)
    product = shipped("hourly_distance")
    ingestion, entries = _ingestion_for(lake, product.source)
    ingestion.run(entries, *RUN_DATES)
    refresh(product, lake)
    return lake.read(product.gold.table)


def api_landing_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean distance by hour after restarts overwrite processed files.

    An incremental refresh would fail on an overwritten file. The rebuild reloads all three
    layers from the landing zone without making any API requests.
    """
    lake = Sandbox(spark, data_dir)
    product = shipped("hourly_trips")
    ingestion, entries = _ingestion_for(lake, product.source)
    ingestion = replace(ingestion, status_table=lake.status_table())
    ingestion.run(entries, *RUN_DATES)
    refresh(product, lake)
    for run_date in RUN_DATES:
        ingestion.restart(run_date)
    refresh(product, lake, rebuild=True)
    refresh(product, lake)
    return lake.read(product.gold.table)


def api_landed_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each day's landed brewery records to bronze exactly once and return the table."""
    lake = Sandbox(spark, data_dir)
    product = shipped("brewery_listings")
    for _ in _ingest_daily(lake, product.source):
        refresh(product, lake)
    return lake.read(product.bronze.table).drop("entry_no", "position")


def brewery_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and total barrels per province and run date."""
    lake = Sandbox(spark, data_dir)
    product = shipped("brewery_history")
    for _ in _ingest_daily(lake, product.source):
        refresh(product, lake)
    return lake.read(product.gold.table)


def brewery_snapshot_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and total barrels per province and kind in the latest snapshot."""
    lake = Sandbox(spark, data_dir)
    product = shipped("current_breweries")
    for _ in _ingest_daily(lake, product.source):
        backfill(product, lake)
    return lake.read(product.gold.table)


def brewery_directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily snapshots, keeping each brewery's latest row and first and last seen dates."""
    lake = Sandbox(spark, data_dir)
    product = shipped("brewery_listings")
    feed = lake.landing_zone(dated=True).feed(
        product.source.landing, product.bronze.schema()
    )
    directory = lake.table("silver.brewery_directory")
    for run_date in _ingest_daily(lake, product.source):
        merge_snapshot(directory, feed.read_date(run_date), key="brewery_id")
    return directory.read()


def brewery_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breweries added, removed or changed between consecutive snapshots.

    A failed endpoint keeps its last successful file, so its breweries are not reported as removed.
    """
    lake = Sandbox(spark, data_dir)
    product = shipped("current_breweries")
    feed = lake.landing_zone().feed(product.source.landing, product.bronze.schema())
    snapshots = {
        run_date: materialize(
            get_latest_records(feed.read(), "brewery_id").select("record.*")
        )
        for run_date in _ingest_daily(lake, product.source)
    }
    changes = (
        compare_rows(
            snapshots[previous_date], snapshots[current_date], ["brewery_id"]
        ).select(F.lit(current_date).alias("run_date"), "brewery_id", "change")
        for previous_date, current_date in pairwise(snapshots)
    )
    return reduce(DataFrame.union, changes)


def api_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed records, counting occurrences per feed, field and JSON type."""
    return profile_fields(_read_landed_records(Sandbox(spark, data_dir)))


def api_schema_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a bronze type per feed and field, and count the values that would be lost in a cast."""
    return propose_schemas(_read_landed_records(Sandbox(spark, data_dir)))


def _ingestion_for(lake: Sandbox, source: Source) -> tuple[Ingestion, DataFrame]:
    """Return the ingestion and the matching manifest entries for a product's source."""
    entries = load_deployed_entries(lake).where(
        F.col("path").startswith(f"{source.landing}/")
    )
    zone = lake.landing_zone(dated=not source.snapshot, packed=True)
    return Ingestion(create_recorded_transport(lake), zone), entries


def _ingest_daily(lake: Sandbox, source: Source) -> Iterator[date]:
    ingestion, entries = _ingestion_for(lake, source)
    for run_date in RUN_DATES:
        ingestion.run(entries, run_date)
        yield run_date


def _read_landed_records(lake: Sandbox) -> DataFrame:
    """Ingest all run dates and return the records, with their top-level folder as `feed`."""
    ingestion = Ingestion(
        create_recorded_transport(lake), lake.landing_zone(dated=True, packed=True)
    )
    ingestion.run(load_deployed_entries(lake), *RUN_DATES)
    records = ingestion.zone.feed().read()
    return records.select(F.substring_index("path", "/", 1).alias("feed"), "record")
