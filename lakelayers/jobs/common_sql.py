"""DuckDB SQL fragments shared by the `*_sql` modules.

Each recorded input must be registered as a view of the same name, and the session time zone must
be UTC.
"""

from __future__ import annotations

from collections.abc import Mapping

TRIP_FIELDS = {
    "vendor_id": "VARCHAR",
    "pickup_datetime": "VARCHAR",
    "dropoff_datetime": "VARCHAR",
    "passenger_count": "INTEGER",
    "trip_distance": "DOUBLE",
    "rate_code_id": "INTEGER",
    "payment_type": "INTEGER",
    "fare_amount": "DOUBLE",
    "tip_amount": "DOUBLE",
}
TRIP_COLUMNS = ", ".join(TRIP_FIELDS)

_INTEGERS = "'BIGINT', 'UBIGINT'"
_ACCEPTED_JSON_TYPES = {
    "INTEGER": _INTEGERS,
    "BIGINT": _INTEGERS,
    "DOUBLE": f"{_INTEGERS}, 'DOUBLE'",
    "DECIMAL(8, 2)": f"{_INTEGERS}, 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
    "DATE": "'VARCHAR'",
}

_ISO_LAYOUT = (
    r"\s*\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\s*"
)


def json_field(document: str, path: str, sql_type: str) -> str:
    """Build SQL that extracts a JSON field as `sql_type`, or null on a JSON type mismatch."""
    text = f"({document} ->> '$.{path}')"
    if sql_type == "VARCHAR":
        return text
    type_matches = (
        f"json_type({document}, '$.{path}') IN ({_ACCEPTED_JSON_TYPES[sql_type]})"
    )
    return f"CASE WHEN {type_matches} THEN try_cast({text} AS {sql_type}) END"


def json_fields(document: str, types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{json_field(document, name, type_)} AS {name}"
        for name, type_ in types.items()
    )


def iso_time(text: str) -> str:
    timestamp = f"try_cast(trim({text}) AS TIMESTAMPTZ)::TIMESTAMP"
    return f"CASE WHEN regexp_full_match({text}, '{_ISO_LAYOUT}') THEN {timestamp} END"


def seconds_between(start: str, end: str) -> str:
    return f"date_diff('second', date_trunc('second', {start}), date_trunc('second', {end}))"


def window_bounds(event_time: str, length: str) -> str:
    start = f"time_bucket(INTERVAL '{length}', {event_time}, TIMESTAMP '1970-01-01')"
    return f"{start} AS window_start, {start} + INTERVAL '{length}' AS window_end"


def parsed_messages(topic: str) -> str:
    """Build a subquery that parses each message value into `document` if it is a JSON object."""
    return f"""(
        SELECT * REPLACE (arrived_at::TIMESTAMP AS arrived_at),
            CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document
        FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS parsed FROM {topic})
    )"""


def valid_trips(trips: str) -> str:
    """Build a subquery for trips with a positive fare and distance.

    Parses the pickup and dropoff timestamps and adds `trip_duration_minutes`.
    """
    return f"""(
        SELECT *, round({seconds_between("pickup_datetime", "dropoff_datetime")} / 60, 2)
            AS trip_duration_minutes
        FROM (
            SELECT * REPLACE (
                {iso_time("pickup_datetime")} AS pickup_datetime,
                {iso_time("dropoff_datetime")} AS dropoff_datetime
            )
            FROM {trips}
            WHERE fare_amount > 0 AND trip_distance > 0
        )
    )"""


def aggregate_by_window_and_vendor(
    trips: str, measures: str, length: str = "10 minutes"
) -> str:
    return f"""
        SELECT {window_bounds("pickup_datetime", length)}, vendor_id, {measures}
        FROM {trips}
        WHERE pickup_datetime IS NOT NULL
        GROUP BY 1, 2, 3
    """


def _location_struct(name: str) -> str:
    return f"""CASE WHEN json_type(document, '$.{name}') = 'OBJECT' THEN struct_pack(
        station_id := {json_field("document", f"{name}.station_id", "INTEGER")},
        lat := {json_field("document", f"{name}.lat", "DOUBLE")},
        lon := {json_field("document", f"{name}.lon", "DOUBLE")}
    ) END"""


TRIP_MEASURES = """
    sum(fare_amount) AS total_fare, avg(tip_amount) AS avg_tip, sum(trip_distance) AS total_distance
"""

DECODED_TRIPS = f"(SELECT *, {json_fields('document', TRIP_FIELDS)} FROM {parsed_messages('trip_messages')})"
LIVE_TRIPS = valid_trips(DECODED_TRIPS)
ARCHIVED_TRIPS = valid_trips("trip_records")

_FLAT_RIDE_FIELDS = {
    "ride_id": "BIGINT",
    "rider_id": "BIGINT",
    "bike_id": "VARCHAR",
    "plan_name": "VARCHAR",
    "electric": "BOOLEAN",
    "started_at": "VARCHAR",
    "ended_at": "VARCHAR",
    "billed_on": "DATE",
}

DECODED_RIDES = f"""(
    SELECT msg_partition, msg_offset, {json_fields("document", _FLAT_RIDE_FIELDS)},
        {_location_struct("origin")} AS origin,
        {_location_struct("finish")} AS finish,
        CASE WHEN json_type(document, '$.charges') = 'ARRAY' THEN [
            CASE WHEN json_type(charge) = 'OBJECT' THEN struct_pack(
                kind := {json_field("charge", "kind", "VARCHAR")},
                amount := {json_field("charge", "amount", "DECIMAL(8, 2)")}
            ) END
            FOR charge IN json_extract(document, '$.charges[*]')
        ] END AS charges,
        json_transform(json_extract(document, '$.tags'), '"MAP(VARCHAR, VARCHAR)"') AS tags,
        {json_field("document", "note", "VARCHAR")} AS note
    FROM {parsed_messages("ride_messages")}
)"""

RIDES = f"""(
    SELECT *, {seconds_between("started_at", "ended_at")} AS ride_seconds,
        coalesce(list_sum([charge.amount FOR charge IN charges]), 0) AS charge_total
    FROM (
        SELECT * REPLACE (
            {iso_time("started_at")} AS started_at, {iso_time("ended_at")} AS ended_at
        )
        FROM {DECODED_RIDES}
    )
)"""
