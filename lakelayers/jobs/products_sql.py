"""DuckDB reference queries for the jobs in `products`."""

from lakelayers.jobs.common_sql import (
    ARCHIVED_TRIPS,
    DECODED_TRIPS,
    LIVE_TRIPS,
    RIDES,
    TRIP_MEASURES,
    aggregate_by_window_and_vendor,
    window_bounds,
)

TAXI_METRICS = aggregate_by_window_and_vendor(LIVE_TRIPS, TRIP_MEASURES)

METRICS_OF_ARCHIVE_AND_TOPIC = aggregate_by_window_and_vendor(
    f"(FROM {ARCHIVED_TRIPS} UNION ALL BY NAME FROM {LIVE_TRIPS})", TRIP_MEASURES
)

BIKE_REVENUE = f"""
    SELECT {window_bounds("started_at", "1 day")}, origin.station_id AS station_id,
        count(*) AS rides,
        sum(charge_total)::DECIMAL(18, 2) AS revenue,
        avg(ride_seconds) AS avg_seconds
    FROM {RIDES}
    WHERE ride_seconds > 0
    GROUP BY 1, 2, 3
"""


def _table_sizes(run_no: int, arrival_filter: str) -> str:
    silver = f"(FROM {LIVE_TRIPS} WHERE {arrival_filter})"
    return f"""
        SELECT {run_no} AS run_no,
            (SELECT count(*) FROM {DECODED_TRIPS} WHERE {arrival_filter}) AS bronze_rows,
            (SELECT count(*) FROM {silver}) AS silver_rows,
            count(*) AS gold_rows,
            coalesce(sum(total_fare), 0) AS gold_fare
        FROM ({aggregate_by_window_and_vendor(silver, TRIP_MEASURES)})
    """


TABLE_SIZES_PER_RUN = f"""
    {_table_sizes(1, "arrived_at < '2024-04-16'")}
    UNION ALL {_table_sizes(2, "true")}
    UNION ALL {_table_sizes(3, "true")}
"""

DAILY_FARES = f"""
    SELECT window_start::DATE AS pickup_date, vendor_id,
        count(*) AS active_windows,
        sum(total_fare) AS total_fare,
        sum(total_distance) AS total_distance,
        max(total_fare) AS peak_fare
    FROM ({aggregate_by_window_and_vendor(ARCHIVED_TRIPS, TRIP_MEASURES)})
    GROUP BY 1, 2
"""

LAYER_FIGURES_PER_VENDOR = f"""
    WITH bronze AS (
        SELECT vendor_id, count(*) AS bronze_rows FROM {DECODED_TRIPS} GROUP BY 1
    ), silver AS (
        SELECT vendor_id, count(*) AS silver_rows, sum(fare_amount) AS silver_fare,
            count(*) FILTER (pickup_datetime IS NULL) AS untimed_rows,
            sum(fare_amount) FILTER (pickup_datetime IS NULL) AS untimed_fare
        FROM {LIVE_TRIPS} GROUP BY 1
    ), gold AS (
        SELECT vendor_id, count(*) AS gold_rows, sum(total_fare) AS gold_fare
        FROM ({TAXI_METRICS}) GROUP BY 1
    )
    SELECT bronze.vendor_id, bronze_rows,
        coalesce(silver_rows, 0) AS silver_rows,
        coalesce(untimed_rows, 0) AS untimed_rows,
        coalesce(gold_rows, 0) AS gold_rows,
        coalesce(silver_fare, 0) AS silver_fare,
        coalesce(untimed_fare, 0) AS untimed_fare,
        coalesce(gold_fare, 0) AS gold_fare
    FROM bronze
    LEFT JOIN silver ON silver.vendor_id IS NOT DISTINCT FROM bronze.vendor_id
    LEFT JOIN gold ON gold.vendor_id IS NOT DISTINCT FROM bronze.vendor_id
"""

_FARES_WITH_AND_WITHOUT_DURATION = """
    if(bool_or(trip_duration_minutes > 0), 'changed', 'removed') AS change,
    sum(fare_amount) AS fare_before,
    sum(fare_amount) FILTER (trip_duration_minutes > 0) AS fare_after
"""

CHANGES_UNDER_STRICTER_FILTER = f"""
    {aggregate_by_window_and_vendor(ARCHIVED_TRIPS, _FARES_WITH_AND_WITHOUT_DURATION)}
    HAVING count(*) > count(*) FILTER (trip_duration_minutes > 0)
"""
