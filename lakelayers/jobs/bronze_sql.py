"""DuckDB reference queries for the jobs in `bronze`."""

from lakelayers.jobs.common_sql import (
    DECODED_RIDES,
    DECODED_TRIPS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    json_fields,
)


def _field_names_where(condition: str) -> str:
    """Build SQL for the sorted, comma-separated names of trip fields that satisfy `condition`.

    `condition` is a template with a `{name}` placeholder for the field name.
    """
    exprs = (
        f"if({condition.format(name=name)}, '{name}', NULL)"
        for name in sorted(TRIP_FIELDS)
    )
    return f"concat_ws(',', {', '.join(exprs)})"


TRIPS = f"SELECT {TRIP_COLUMNS} FROM {DECODED_TRIPS}"

NESTED_RIDES = f"""
    SELECT * EXCLUDE (msg_partition, msg_offset) REPLACE (list_sort(map_entries(tags)) AS tags)
    FROM {DECODED_RIDES}
"""

TRIPS_WITH_ENVELOPE = f"""
    SELECT msg_partition, msg_offset, topic, arrived_at, msg_value, {TRIP_COLUMNS}
    FROM {DECODED_TRIPS}
"""

TRIPS_WITH_TOLL_AND_CAB = f"""
    SELECT msg_partition, msg_offset, {TRIP_COLUMNS},
        {json_fields("document", {"toll_amount": "DOUBLE", "cab_id": "VARCHAR"})}
    FROM {DECODED_TRIPS}
"""

TRIPS_WITH_TIPS_FROM_MID_MONTH = f"""
    SELECT * EXCLUDE (arrived_at)
        REPLACE (if(arrived_at >= '2024-04-16', tip_amount, NULL) AS tip_amount)
    FROM (SELECT arrived_at, {TRIP_COLUMNS} FROM {DECODED_TRIPS})
"""

_MISTYPED_FIELDS = _field_names_where(
    "(document ->> '{name}') IS NOT NULL AND {name} IS NULL"
)

QUARANTINED_MESSAGES = f"""
    SELECT msg_partition, msg_offset,
        CASE
            WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
            WHEN document IS NULL THEN 'not_an_object'
            ELSE 'mistyped'
        END AS reason,
        nullif({_MISTYPED_FIELDS}, '') AS bad_fields
    FROM {DECODED_TRIPS}
    WHERE document IS NULL OR bad_fields IS NOT NULL
"""

PUBLISHED_TRIPS = f"""
    SELECT {_field_names_where("{name} IS NOT NULL")} AS field_names, {TRIP_COLUMNS}
    FROM trip_records
"""
