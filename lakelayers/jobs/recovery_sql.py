"""DuckDB reference queries for the drills in `recovery`."""

from lakelayers.jobs.common_sql import (
    LIVE_TRIPS,
    TRIP_MEASURES,
    aggregate_by_window_and_vendor,
)

COUNTED_TAXI_METRICS = aggregate_by_window_and_vendor(
    LIVE_TRIPS, f"count(*) AS trips, {TRIP_MEASURES}"
)

HOURLY_TAXI_METRICS = aggregate_by_window_and_vendor(
    f"(FROM {LIVE_TRIPS} WHERE trip_duration_minutes > 0)",
    f"count(*) AS trips, {TRIP_MEASURES}",
    length="1 hour",
)
