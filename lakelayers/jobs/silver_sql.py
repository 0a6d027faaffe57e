"""DuckDB reference queries for the jobs in `silver`."""

from lakelayers.jobs.common_sql import (
    ARCHIVED_TRIPS,
    LIVE_TRIPS,
    RIDES,
    TRIP_COLUMNS,
    json_field,
    valid_trips,
)

REFINED_TRIPS = (
    f"SELECT * REPLACE (loaded_at::TIMESTAMP AS loaded_at) FROM {ARCHIVED_TRIPS}"
)


def _rejection_reason(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'missing'
        WHEN {column} = 0 THEN 'zero' WHEN {column} < 0 THEN 'negative' END"""


REJECTED_TRIPS = f"""
    SELECT record_id, vendor_id, fare_amount, trip_distance,
        {_rejection_reason("fare_amount")} AS fare_problem,
        {_rejection_reason("trip_distance")} AS distance_problem
    FROM trip_records ANTI JOIN {ARCHIVED_TRIPS} USING (record_id)
"""

TRIPS_WITH_TOLLS_FROM_MID_MONTH = f"""
    SELECT {TRIP_COLUMNS}, trip_duration_minutes,
        if(is_late, toll, NULL) AS toll_amount,
        if(is_late, fare_amount + coalesce(tip_amount, 0) + coalesce(toll, 0), NULL) AS total_amount
    FROM (
        SELECT *, arrived_at >= '2024-04-16' AS is_late,
            {json_field("document", "toll_amount", "DOUBLE")} AS toll
        FROM {LIVE_TRIPS}
    )
"""

METRIC_TRIPS = """
    WITH transformed AS (
        SELECT record_id, nullif(trim(vendor_id, ' '), '') AS vendor_id, fare_amount,
            trip_distance * 1.609344 AS trip_distance, coalesce(tip_amount, 0) AS tip_amount
        FROM trip_records
    )
    SELECT record_id, vendor_id, trip_distance, tip_amount,
        fare_amount + tip_amount AS total_amount,
        total_amount / nullif(trip_distance, 0) AS amount_per_km
    FROM transformed
    WHERE vendor_id IS NOT NULL AND trip_distance > 0 AND amount_per_km > 0
"""

LOCAL_CALENDAR = f"""
    SELECT record_id, pickup_datetime,
        local_clock::DATE AS local_date,
        hour(local_clock)::INTEGER AS local_hour,
        isodow(local_clock)::INTEGER AS local_weekday,
        date_sub('minute', pickup_datetime, local_clock)::INTEGER AS utc_offset_minutes,
        strftime(pickup_datetime, '%Y/%m/%d') AS date_path
    FROM (
        SELECT *, timezone('America/New_York', timezone('UTC', pickup_datetime)) AS local_clock
        FROM {ARCHIVED_TRIPS}
    )
"""

_FLAGGED_RECORDS = """(
    SELECT *, pickup_datetime IS NULL OR dropoff_datetime IS NULL AS lacks_time FROM trip_records
)"""

TIME_FAULTS_PER_VENDOR = f"""
    SELECT vendor_id, count(*) AS trips,
        count(*) FILTER (fault = 'missing') AS missing_time,
        count(*) FILTER (fault = 'unreadable') AS unreadable_time,
        count(*) FILTER (fault = 'negative') AS negative_duration,
        count(*) FILTER (fault = 'zero') AS zero_duration,
        count(*) FILTER (fault = 'long') AS over_a_day,
        count(*) FILTER (fault IS NULL) AS plausible
    FROM (
        SELECT vendor_id, CASE
            WHEN lacks_time THEN 'missing'
            WHEN trip_duration_minutes IS NULL THEN 'unreadable'
            WHEN trip_duration_minutes < 0 THEN 'negative'
            WHEN trip_duration_minutes = 0 THEN 'zero'
            WHEN trip_duration_minutes > 1440 THEN 'long'
        END AS fault
        FROM {valid_trips(_FLAGGED_RECORDS)}
    )
    GROUP BY 1
"""

TIDY_RIDE_TEXT = rf"""
    SELECT *, length(note)::INTEGER AS note_chars,
        [code FOR code IN regexp_extract_all(note, 'E[0-9]+') IF length(code) = 4] AS fault_codes
    FROM (
        SELECT msg_partition, msg_offset,
            nullif(lower(trim(plan_name, e' \t\n\r')), '') AS plan_name,
            nullif(trim(regexp_replace(note, '[ \t\n\r]+', ' ', 'g'), ' '), '') AS note
        FROM {RIDES}
    )
"""

RIDE_BILLING = f"""
    SELECT msg_partition, msg_offset,
        coalesce(list_count(charges), 0)::INTEGER AS charge_count,
        charge_total::DECIMAL(18, 2) AS charge_total,
        coalesce(list_sort(list_distinct([charge.kind FOR charge IN charges])), []) AS charge_kinds,
        coalesce(cardinality(tags), 0)::INTEGER AS tag_count,
        tags['channel'] AS channel,
        tags['promo'] IS NOT NULL AS has_promo
    FROM {RIDES}
"""

RIDE_DISTANCES = f"""
    SELECT msg_partition, msg_offset,
        2 * 6371 * asin(sqrt(
            sin(radians(finish.lat - origin.lat) / 2) ^ 2
            + cos(radians(origin.lat)) * cos(radians(finish.lat))
            * sin(radians(finish.lon - origin.lon) / 2) ^ 2
        )) AS distance_km,
        ride_seconds,
        if(ride_seconds > 0, distance_km * 3600 / ride_seconds, NULL) AS speed_kmh
    FROM {RIDES}
    WHERE distance_km IS NOT NULL
"""
