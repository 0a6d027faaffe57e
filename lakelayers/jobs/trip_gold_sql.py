"""DuckDB reference queries for the jobs in `trip_gold`."""

from lakelayers.jobs.common_sql import (
    ARCHIVED_TRIPS,
    LIVE_TRIPS,
    TRIP_COLUMNS,
    TRIP_MEASURES,
    aggregate_by_window_and_vendor,
    window_bounds,
)

_TOTALS = f"count(*) AS trips, {TRIP_MEASURES}"

ARCHIVE_METRICS = aggregate_by_window_and_vendor(ARCHIVED_TRIPS, TRIP_MEASURES)

GRAND_TOTAL = f"SELECT {_TOTALS} FROM {ARCHIVED_TRIPS}"

VENDOR_TOTALS = f"SELECT vendor_id, {_TOTALS} FROM {ARCHIVED_TRIPS} GROUP BY 1"

WINDOW_TOTALS = f"""
    SELECT {window_bounds("pickup_datetime", "10 minutes")}, {_TOTALS}
    FROM {ARCHIVED_TRIPS}
    WHERE pickup_datetime IS NOT NULL
    GROUP BY 1, 2
"""

DISTANCE_BANDS = f"""
    SELECT least(floor(trip_distance), 20)::INTEGER AS miles, tip_amount > 0 AS tipped,
        count(*) AS trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
    FROM {ARCHIVED_TRIPS}
    GROUP BY 1, 2
"""

WEEKLY_PAYMENT_MIX = aggregate_by_window_and_vendor(
    ARCHIVED_TRIPS,
    """
    count(*) AS trips,
    count(*) FILTER (payment_type = 1) AS card_trips,
    coalesce(sum(fare_amount) FILTER (payment_type = 1), 0) / sum(fare_amount) AS card_fare_share,
    sum(tip_amount) FILTER (payment_type = 1)
        / sum(fare_amount) FILTER (payment_type = 1 AND tip_amount IS NOT NULL) AS card_tip_rate
    """,
    length="7 days",
)

FARE_STATISTICS = f"""
    SELECT rate_code_id, payment_type, count(*) AS trips, count(tip_amount) AS tips,
        min(fare_amount) AS min_fare,
        max(fare_amount) AS max_fare,
        stddev_samp(fare_amount) AS stddev_fare,
        sum(fare_amount) / sum(trip_distance) AS fare_per_mile
    FROM {ARCHIVED_TRIPS}
    GROUP BY 1, 2
"""

FARE_MODEL = f"""
    SELECT rate_code_id, trips,
        if(distances > 1, intercept, NULL) AS base_fare,
        if(distances > 1, slope, NULL) AS fare_per_mile,
        if(distances > 1, if(fares = 1, 1, correlation ^ 2), NULL) AS r_squared
    FROM (
        SELECT rate_code_id, count(*) AS trips,
            count(DISTINCT trip_distance) AS distances,
            count(DISTINCT fare_amount) AS fares,
            regr_intercept(fare_amount, trip_distance) AS intercept,
            regr_slope(fare_amount, trip_distance) AS slope,
            corr(fare_amount, trip_distance) AS correlation
        FROM {ARCHIVED_TRIPS}
        WHERE fare_amount <= 500 AND trip_distance <= 100
        GROUP BY 1
    )
"""


def _changed_groups(run_no: int, since: str, before: str) -> str:
    loaded_trips = f"(FROM {ARCHIVED_TRIPS} WHERE loaded_at < '{before}')"
    return f"""
        SELECT {run_no} AS run_no, *
        FROM ({aggregate_by_window_and_vendor(loaded_trips, _TOTALS)} HAVING max(loaded_at) >= '{since}')
    """


CHANGED_GROUPS_PER_RUN = f"""
    {_changed_groups(1, "-infinity", "2024-03-11")}
    UNION ALL {_changed_groups(2, "2024-03-11", "2024-03-21")}
    UNION ALL {_changed_groups(3, "2024-03-21", "infinity")}
"""

_FARES_AROUND_MID_APRIL = """
    count(*) FILTER (arrived_at >= '2024-04-16') AS late_trips,
    sum(fare_amount) FILTER (arrived_at < '2024-04-16') AS fare_before,
    sum(fare_amount) AS fare_after
"""

LATE_REVISIONS = f"""
    SELECT * FROM ({aggregate_by_window_and_vendor(LIVE_TRIPS, _FARES_AROUND_MID_APRIL)})
    WHERE late_trips > 0 AND window_end <= '2024-04-16'
"""

MERGE_ACTIONS = aggregate_by_window_and_vendor(
    ARCHIVED_TRIPS,
    """
    CASE
        WHEN max(loaded_at) < '2024-03-16' THEN 'kept'
        WHEN min(loaded_at) < '2024-03-16' THEN 'updated'
        ELSE 'inserted'
    END AS merge_action,
    sum(fare_amount) FILTER (loaded_at < '2024-03-16') AS old_total_fare,
    sum(fare_amount) AS total_fare
    """,
)


def _fares_by(gold_table: str, group_key: str) -> str:
    return f"""
        SELECT '{gold_table}' AS gold_table, {group_key}::VARCHAR AS group_value,
            count(*) AS trips, sum(fare_amount) AS total_fare
        FROM {ARCHIVED_TRIPS}
        GROUP BY 2
    """


FARES_BY_THREE_KEYS = f"""
    {_fares_by("by_vendor", "vendor_id")}
    UNION ALL {_fares_by("by_payment", "payment_type")}
    UNION ALL {_fares_by("by_passengers", "passenger_count")}
"""

CORRECTED_TRIPS = f"""
    SELECT record_id, correction_id, {TRIP_COLUMNS}
    FROM (FROM trip_records UNION ALL BY NAME FROM trip_corrections)
    QUALIFY row_number() OVER (
        PARTITION BY record_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC
    ) = 1
"""
