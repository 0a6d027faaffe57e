"""DuckDB reference queries for the jobs in `audits`."""

from lakelayers.jobs.common_sql import (
    DECODED_TRIPS,
    LIVE_TRIPS,
    TRIP_FIELDS,
    iso_time,
    parsed_messages,
    seconds_between,
    window_bounds,
)

PARTITION_PROGRESS = """
    SELECT source_table, msg_partition, count(*) AS messages,
        min(msg_offset) AS first_offset,
        max(msg_offset) + 1 AS next_offset,
        next_offset - first_offset - messages AS skipped_offsets,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        max(arrived_at)::TIMESTAMP AS last_arrival
    FROM (
        SELECT 'trip_messages' AS source_table, * FROM trip_messages
        UNION ALL SELECT 'ride_messages', * FROM ride_messages
    )
    GROUP BY 1, 2
"""

TIP_ADOPTION = f"""
    SELECT vendor_id, count(*) AS messages, count(tip_amount) AS with_tip, first_tip_at,
        count(*) FILTER (first_tip_at IS NULL OR arrived_at < first_tip_at) AS before_first_tip
    FROM (
        SELECT vendor_id, tip_amount, arrived_at,
            min(arrived_at) FILTER (tip_amount IS NOT NULL) OVER (PARTITION BY vendor_id)
                AS first_tip_at
        FROM {DECODED_TRIPS}
    )
    GROUP BY vendor_id, first_tip_at
"""

UNDECLARED_FIELDS = f"""
    SELECT field_name, count(*) AS messages,
        min(arrived_at) AS first_seen,
        max(arrived_at) AS last_seen,
        if(lower(field_name) IN {tuple(TRIP_FIELDS)}, lower(field_name), NULL) AS declared_as
    FROM (
        SELECT unnest(list_distinct(json_keys(document))) AS field_name, arrived_at
        FROM {parsed_messages("trip_messages")}
    )
    WHERE field_name NOT IN {tuple(TRIP_FIELDS)}
    GROUP BY field_name
"""

_TRIP_SECONDS = seconds_between(
    iso_time("pickup_datetime"), iso_time("dropoff_datetime")
)
_FILTERS = ("fare_amount > 0", "trip_distance > 0", "trip_duration_minutes > 0")


def _filter_impact_sql(predicate: str) -> str:
    other_filters_pass = " AND ".join(other for other in _FILTERS if other != predicate)
    return f"""
        SELECT '{predicate}' AS predicate, count(*) AS checked,
            count(*) FILTER (NOT {predicate}) AS failed,
            count(*) FILTER (({predicate}) IS NULL) AS unknown,
            count(*) FILTER (({predicate}) IS NOT TRUE AND {other_filters_pass}) AS only_reason
        FROM (SELECT *, {_TRIP_SECONDS} / 60 AS trip_duration_minutes FROM {DECODED_TRIPS})
    """


FILTER_IMPACT = " UNION ALL ".join(map(_filter_impact_sql, _FILTERS))

RESENT_FARES = f"""
    SELECT vendor_id, count(*) AS messages, sum(fare_amount) AS total_fare,
        count(*) FILTER (copy_no > 1) AS resends,
        coalesce(sum(fare_amount) FILTER (copy_no > 1), 0) AS resent_fare
    FROM (
        SELECT vendor_id, fare_amount, row_number() OVER (PARTITION BY msg_value) AS copy_no
        FROM {LIVE_TRIPS}
        WHERE pickup_datetime IS NOT NULL
    )
    GROUP BY 1
"""

LATENESS_BANDS = f"""
    SELECT arrived_at::DATE AS arrival_date,
        CASE
            WHEN arrived_at < window_end THEN 'open'
            WHEN arrived_at < window_end + INTERVAL 1 HOUR THEN 'hour'
            WHEN arrived_at < window_end + INTERVAL 1 DAY THEN 'day'
            WHEN arrived_at < window_end + INTERVAL 7 DAY THEN 'week'
            ELSE 'longer'
        END AS band,
        count(*) AS trips,
        sum(fare_amount) AS total_fare
    FROM (SELECT *, {window_bounds("pickup_datetime", "10 minutes")} FROM {LIVE_TRIPS})
    WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2
"""
