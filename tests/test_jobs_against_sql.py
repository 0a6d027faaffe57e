"""Compare each job that has an exact result with a DuckDB query over the same recorded inputs."""

import pytest

from lakelayers.jobs import (
    audits,
    audits_sql,
    bronze,
    bronze_sql,
    landed,
    landed_sql,
    products,
    products_sql,
    recovery,
    recovery_sql,
    rest,
    rest_sql,
    ride_gold,
    ride_gold_sql,
    silver,
    silver_sql,
    trip_gold,
    trip_gold_sql,
)
from tests.support import assert_matches_sql

JOBS_AND_SQL = {
    products.taxi_product_refresh: products_sql.TAXI_METRICS,
    products.bike_product_refresh: products_sql.BIKE_REVENUE,
    products.taxi_product_backfill: products_sql.TAXI_METRICS,
    products.taxi_product_resume: products_sql.TABLE_SIZES_PER_RUN,
    products.gold_backfill_handover: products_sql.METRICS_OF_ARCHIVE_AND_TOPIC,
    products.product_chain_via_topic: products_sql.DAILY_FARES,
    products.layer_reconciliation: products_sql.LAYER_FIGURES_PER_VENDOR,
    products.product_change_preview: products_sql.CHANGES_UNDER_STRICTER_FILTER,
    recovery.taxi_product_crash_recovery: recovery_sql.COUNTED_TAXI_METRICS,
    recovery.gold_lost_table_recovery: trip_gold_sql.ARCHIVE_METRICS,
    recovery.product_redefine_rebuild: recovery_sql.HOURLY_TAXI_METRICS,
    bronze.taxi_bronze_ingest: bronze_sql.TRIPS,
    bronze.bike_bronze_nested: bronze_sql.NESTED_RIDES,
    bronze.bronze_raw_retention: bronze_sql.TRIPS_WITH_ENVELOPE,
    bronze.bronze_raw_redecode: bronze_sql.TRIPS_WITH_TOLL_AND_CAB,
    bronze.bronze_schema_evolution: bronze_sql.TRIPS_WITH_TIPS_FROM_MID_MONTH,
    bronze.bronze_quarantine: bronze_sql.QUARANTINED_MESSAGES,
    bronze.trip_message_publish: bronze_sql.PUBLISHED_TRIPS,
    silver.taxi_silver_refine: silver_sql.REFINED_TRIPS,
    silver.silver_rejected_trips: silver_sql.REJECTED_TRIPS,
    silver.silver_schema_evolution: silver_sql.TRIPS_WITH_TOLLS_FROM_MID_MONTH,
    silver.silver_ordered_expressions: silver_sql.METRIC_TRIPS,
    silver.silver_local_calendar: silver_sql.LOCAL_CALENDAR,
    silver.silver_time_quality: silver_sql.TIME_FAULTS_PER_VENDOR,
    silver.bike_silver_text: silver_sql.TIDY_RIDE_TEXT,
    silver.bike_silver_collections: silver_sql.RIDE_BILLING,
    silver.bike_silver_distance: silver_sql.RIDE_DISTANCES,
    trip_gold.taxi_gold_upsert: trip_gold_sql.ARCHIVE_METRICS,
    trip_gold.gold_grand_total: trip_gold_sql.GRAND_TOTAL,
    trip_gold.gold_vendor_totals: trip_gold_sql.VENDOR_TOTALS,
    trip_gold.gold_window_totals: trip_gold_sql.WINDOW_TOTALS,
    trip_gold.gold_distance_bands: trip_gold_sql.DISTANCE_BANDS,
    trip_gold.gold_weekly_payment_mix: trip_gold_sql.WEEKLY_PAYMENT_MIX,
    trip_gold.gold_fare_statistics: trip_gold_sql.FARE_STATISTICS,
    trip_gold.gold_fare_model: trip_gold_sql.FARE_MODEL,
    trip_gold.gold_update_log: trip_gold_sql.CHANGED_GROUPS_PER_RUN,
    trip_gold.gold_late_revisions: trip_gold_sql.LATE_REVISIONS,
    trip_gold.gold_merge_actions: trip_gold_sql.MERGE_ACTIONS,
    trip_gold.gold_shared_silver_fanout: trip_gold_sql.FARES_BY_THREE_KEYS,
    trip_gold.trip_corrections_upsert: trip_gold_sql.CORRECTED_TRIPS,
    ride_gold.gold_station_flows: ride_gold_sql.STATION_FLOWS,
    ride_gold.gold_rider_totals: ride_gold_sql.RIDER_TOTALS,
    ride_gold.gold_bike_last_seen: ride_gold_sql.LAST_RIDE_PER_BIKE,
    ride_gold.gold_station_distinct_bikes: ride_gold_sql.BIKES_PER_STATION_AND_DAY,
    ride_gold.gold_top_routes_approx: ride_gold_sql.TOP_ROUTES,
    audits.topic_partition_progress: audits_sql.PARTITION_PROGRESS,
    audits.bronze_tip_drift: audits_sql.TIP_ADOPTION,
    audits.bronze_undeclared_fields: audits_sql.UNDECLARED_FIELDS,
    audits.silver_filter_impact: audits_sql.FILTER_IMPACT,
    audits.message_duplicate_audit: audits_sql.RESENT_FARES,
    audits.message_lateness_profile: audits_sql.LATENESS_BANDS,
    rest.api_landing_replace: rest_sql.CURRENT_LANDINGS,
    rest.api_dated_landing: rest_sql.DATED_LANDINGS,
    rest.api_fetch_retries: rest_sql.OUTCOMES_WITH_RETRIES,
    rest.api_failed_rerun: rest_sql.OUTCOMES_AFTER_RESTART,
    rest.api_source_health: rest_sql.SOURCE_HEALTH,
    rest.api_stale_destinations: rest_sql.STALE_DESTINATIONS,
    rest.api_paged_fetch: rest_sql.PAGED_LISTINGS,
    rest.api_paged_landing: rest_sql.LANDED_LISTINGS,
    rest.manifest_validate: rest_sql.MANIFEST_PROBLEMS,
    landed.api_hourly_distance_product: landed_sql.DISTANCE_BY_HOUR,
    landed.api_landing_reload: landed_sql.TRIPS_BY_HOUR_AFTER_RESTART,
    landed.api_landed_bronze: landed_sql.LANDED_BREWERIES,
    landed.brewery_daily_counts: landed_sql.BREWERIES_PER_DATE,
    landed.brewery_snapshot_product: landed_sql.CURRENT_BREWERIES,
    landed.brewery_directory_upsert: landed_sql.BREWERY_DIRECTORY,
    landed.brewery_snapshot_changes: landed_sql.BREWERY_CHANGES,
    landed.api_field_profile: landed_sql.FIELD_TYPES_PER_FEED,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), JOBS_AND_SQL[job], data_dir)
