"""Functions that product definitions can call from SQL.

Spark inlines these SQL UDFs, so they run inside generated code.

    iso_timestamp(text)           parse an ISO-8601 string as a timestamp, or null if invalid
    seconds_between(from, to)     difference after truncating each timestamp to whole seconds
    minutes_between(from, to)     the same difference in minutes, rounded to two decimal places
    date_path(time)               the UTC date formatted as yyyy/MM/dd
    money_total(amounts)          the exact sum of an array's non-null amounts, or 0
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"

# A plain cast is both too lenient ("2024" becomes January 1, "10:15" gets today's date) and too
# strict (it requires seconds before a time zone), so validate the format and add missing seconds.
_ISO_TIMESTAMP = rf"""
    CASE
        WHEN text RLIKE r'^\s*{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}:\d\d(?:\.\d+)?{_TIMEZONE_PATTERN})?\s*$'
            THEN try_cast(text AS TIMESTAMP)
        WHEN text RLIKE r'^\s*{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\s*$'
            THEN try_cast(regexp_replace(text, r'({_DATE_PATTERN}{_HOUR_MINUTE_PATTERN})', '$1:00') AS TIMESTAMP)
    END
"""

_FUNCTIONS = {
    "iso_timestamp": f"(text STRING) RETURNS TIMESTAMP RETURN {_ISO_TIMESTAMP}",
    "seconds_between": """(earlier TIMESTAMP, later TIMESTAMP) RETURNS BIGINT
        RETURN unix_seconds(later) - unix_seconds(earlier)""",
    # Whole seconds never fall halfway between two hundredths of a minute, so this equals
    # round(minutes, 2), which is much slower because it converts through a decimal string.
    "minutes_between": """(earlier TIMESTAMP, later TIMESTAMP) RETURNS DOUBLE
        RETURN rint((unix_seconds(later) - unix_seconds(earlier)) * 100 / 60) / 100""",
    "date_path": "(moment TIMESTAMP) RETURNS STRING RETURN date_format(moment, 'yyyy/MM/dd')",
    "money_total": """(amounts ARRAY<DECIMAL(18, 2)>) RETURNS DECIMAL(18, 2)
        RETURN aggregate(
            coalesce(amounts, array()),
            CAST(0 AS DECIMAL(18, 2)),
            (total, amount) -> CAST(total + coalesce(amount, 0) AS DECIMAL(18, 2))
        )""",
}

_REGISTERED_CONF_KEY = "lakelayers.sqlFunctions.registered"


def register_sql_functions(spark: SparkSession) -> None:
    """Register the SQL UDFs once per session."""
    if spark.conf.get(_REGISTERED_CONF_KEY, None):
        return
    for name, definition in _FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{definition}")
    spark.conf.set(_REGISTERED_CONF_KEY, "true")


def date_path(timestamp: Column) -> Column:
    """Format a date or timestamp as yyyy/MM/dd in UTC."""
    return F.call_function("date_path", timestamp.cast("timestamp"))
