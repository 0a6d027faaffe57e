"""DuckDB reference queries for the jobs in `landed`."""

from lakelayers.jobs.common_sql import json_field, json_fields, iso_time
from lakelayers.jobs.rest_sql import (
    CURRENT_RESPONSES,
    DATED_RESPONSES,
    DATED_RESPONSES_AFTER_RESTART,
)

_BREWERY_FIELDS = {
    "brewery_id": "VARCHAR",
    "name": "VARCHAR",
    "kind": "VARCHAR",
    "town": "VARCHAR",
    "province": "VARCHAR",
    "barrels": "INTEGER",
}
_BREWERY_COLUMNS = ", ".join(_BREWERY_FIELDS)
_BREWERY_MEASURES = "count(*) AS listings, sum(barrels)::BIGINT AS total_barrels"


def _records(responses: str, folder: str = "") -> str:
    return f"""(
        SELECT run_date, path, file_name, entry_no,
            unnest(elements) AS record, generate_subscripts(elements, 1) AS place
        FROM {responses}
        WHERE starts_with(path, '{folder}')
    )"""


def _breweries(responses: str) -> str:
    records = _records(responses, "breweries/")
    return f"(SELECT *, {json_fields('record', _BREWERY_FIELDS)} FROM {records})"


DISTANCE_BY_HOUR = f"""
    SELECT hour({iso_time(json_field("record", "pickup_time", "VARCHAR"))})::INTEGER AS pickup_hour,
        avg({json_field("record", "trip_distance", "DOUBLE")}) AS avg_distance
    FROM {_records(DATED_RESPONSES, "trips/")}
    GROUP BY 1
"""

TRIPS_BY_HOUR_AFTER_RESTART = f"""
    SELECT hour({iso_time(json_field("record", "pickup_time", "VARCHAR"))})::INTEGER AS pickup_hour,
        count(*) AS trips,
        avg({json_field("record", "trip_distance", "DOUBLE")}) AS avg_distance
    FROM {_records(DATED_RESPONSES_AFTER_RESTART, "trips/")}
    GROUP BY 1
"""

LANDED_BREWERIES = f"""
    SELECT run_date, path, file_name, {_BREWERY_COLUMNS} FROM {_breweries(DATED_RESPONSES)}
"""

BREWERIES_PER_DATE = f"""
    SELECT run_date, province, {_BREWERY_MEASURES} FROM {_breweries(DATED_RESPONSES)} GROUP BY 1, 2
"""

CURRENT_BREWERIES = f"""
    SELECT province, kind, {_BREWERY_MEASURES} FROM {_breweries(CURRENT_RESPONSES)} GROUP BY 1, 2
"""

BREWERY_DIRECTORY = f"""
    SELECT {_BREWERY_COLUMNS},
        min(run_date) OVER brewery AS first_seen, max(run_date) OVER brewery AS last_seen
    FROM {_breweries(DATED_RESPONSES)}
    WHERE brewery_id IS NOT NULL
    WINDOW brewery AS (PARTITION BY brewery_id)
    QUALIFY row_number() OVER (brewery ORDER BY run_date DESC, entry_no DESC, place DESC) = 1
"""


def _directory_as_of(as_of_date: str) -> str:
    latest_responses = f"""(
        FROM {DATED_RESPONSES} WHERE run_date <= '{as_of_date}'
        QUALIFY run_date = max(run_date) OVER (PARTITION BY path, file_name)
    )"""
    return f"""(
        SELECT DISTINCT ON (brewery_id) brewery_id, struct_pack({_BREWERY_COLUMNS}) AS brewery
        FROM {_breweries(latest_responses)}
        WHERE brewery_id IS NOT NULL
        ORDER BY run_date DESC, entry_no DESC, place DESC
    )"""


def _directory_changes(previous_date: str, current_date: str) -> str:
    return f"""
        SELECT DATE '{current_date}' AS run_date, brewery_id,
            CASE
                WHEN earlier.brewery_id IS NULL THEN 'added'
                WHEN later.brewery_id IS NULL THEN 'removed'
                ELSE 'changed'
            END AS change
        FROM {_directory_as_of(previous_date)} AS earlier
        FULL JOIN {_directory_as_of(current_date)} AS later USING (brewery_id)
        WHERE earlier.brewery IS DISTINCT FROM later.brewery
    """


BREWERY_CHANGES = f"""
    {_directory_changes("2024-04-30", "2024-05-01")} UNION ALL {_directory_changes("2024-05-01", "2024-05-02")}
"""

FIELD_TYPES_PER_FEED = f"""
    SELECT split_part(landed.path, '/', 1) AS feed, member.key AS field_name,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS json_type,
        count(*) AS records
    FROM {_records(DATED_RESPONSES)} AS landed, LATERAL json_each(landed.record) AS member
    WHERE json_type(landed.record) = 'OBJECT'
    GROUP BY 1, 2, 3
"""
