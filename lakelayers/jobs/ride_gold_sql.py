"""DuckDB reference queries for the jobs in `ride_gold`, exact even where a job approximates."""

from lakelayers.jobs.common_sql import RIDES, window_bounds

STATION_FLOWS = f"""
    SELECT origin.station_id AS origin_station, finish.station_id AS finish_station,
        count(*) AS rides,
        count(*) FILTER (electric) AS electric_rides,
        min(ride_seconds) AS min_seconds,
        avg(ride_seconds) AS avg_seconds
    FROM {RIDES}
    WHERE ride_seconds > 0
    GROUP BY 1, 2
"""

RIDER_TOTALS = f"""
    SELECT rider_id, count(*) AS rides, sum(charge_total)::DECIMAL(18, 2) AS spent,
        min(started_at) AS first_ride, max(started_at) AS last_ride
    FROM {RIDES}
    WHERE rider_id IS NOT NULL
    GROUP BY 1
"""

LAST_RIDE_PER_BIKE = f"""
    SELECT bike_id, ended_at, ride_id, finish.station_id, finish.lat, finish.lon
    FROM {RIDES}
    WHERE bike_id IS NOT NULL AND ended_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY bike_id ORDER BY ended_at DESC, msg_partition DESC, msg_offset DESC
    ) = 1
"""

BIKES_PER_STATION_AND_DAY = f"""
    SELECT {window_bounds("started_at", "1 day")}, origin.station_id AS station_id,
        count(*) AS rides, count(DISTINCT bike_id) AS bikes
    FROM {RIDES}
    WHERE started_at IS NOT NULL
    GROUP BY 1, 2, 3
"""

TOP_ROUTES = f"""
    SELECT origin.station_id AS origin_station, finish.station_id AS finish_station,
        count(*) AS rides
    FROM {RIDES}
    WHERE origin_station IS NOT NULL AND finish_station IS NOT NULL
    GROUP BY 1, 2
    ORDER BY rides DESC, origin_station, finish_station
    LIMIT 20
"""

EXACT_RIDERS_PER_STATION_AND_WEEK = f"""
    SELECT {window_bounds("started_at", "7 days")}, origin.station_id AS station_id,
        count(*) AS rides, count(DISTINCT rider_id) AS riders
    FROM {RIDES}
    WHERE started_at IS NOT NULL
    GROUP BY 1, 2, 3
"""

EXACT_RIDERS_PER_PERIOD = f"""
    SELECT CASE grouping(day, month) WHEN 1 THEN 'day' WHEN 2 THEN 'month' ELSE 'all' END AS grain,
        coalesce(day, month) AS period_start,
        count(*) AS rides,
        count(DISTINCT rider_id) AS riders
    FROM (
        SELECT rider_id, started_at::DATE AS day, date_trunc('month', started_at)::DATE AS month
        FROM {RIDES}
        WHERE rider_id IS NOT NULL AND started_at IS NOT NULL
    )
    GROUP BY GROUPING SETS (day, month, ())
    HAVING rides > 0
"""
