"""Small synthetic inputs shared across test modules."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow
import pyarrow.parquet
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lakelayers import Definitions, Lake
from lakelayers.plans.product import Product
from lakelayers.sources.topics import MESSAGE_SCHEMA

DAY_1, DAY_2 = date(2024, 5, 1), date(2024, 5, 2)

FARE_FIELDS = "vendor STRING, picked_up STRING, fare DOUBLE"

FARES_YAML = f"""
data_products:
  - product_name: fares
    source: {{topic: trips}}
    bronze:
      table: bronze.trips
      schema_string: {FARE_FIELDS}
    silver:
      table: silver.trips
      transformations: [iso_timestamp(picked_up) AS picked_up]
      filters: [fare > 0]
    gold:
      table: gold.fares
      aggregation:
        window: {{time_column: picked_up, duration: 10 minutes}}
        group_by: [vendor]
        expressions: [count(*) AS trips, sum(fare) AS total]
"""

RESPONSE_SCHEMA = """
    url STRING, body STRING, run_date DATE, attempt INT, status_code INT, elapsed_ms INT,
    next_url STRING
"""


def make_fares_product(**overrides: object) -> Product:
    """Build the fares product (trips and fares per vendor and 10-minute window) with overrides."""
    revision = {
        "data_products": [{"product_name": "revised", "extends": "fares", **overrides}]
    }
    files = {"fares.yml": FARES_YAML, "revised.yml": yaml.safe_dump(revision)}
    return Definitions(files).product("revised")


def make_trip(
    vendor: str | None,
    time_of_day: str,
    fare: float,
    day: date = DAY_1,
    **extra_fields: object,
) -> dict:
    return {
        "vendor": vendor,
        "picked_up": f"{day}T{time_of_day}",
        "fare": fare,
        **extra_fields,
    }


def at(time_of_day: str, day: date = DAY_1) -> datetime:
    return datetime.fromisoformat(f"{day}T{time_of_day}")


def make_message_table(values: Iterable[dict | str | bytes | None]) -> pyarrow.Table:
    """Build one message per value, with offsets from 0. Only dicts are serialized as JSON."""
    envelope = {
        "msg_partition": 0,
        "topic": "trips",
        "arrived_at": at("12:00").replace(tzinfo=UTC),
    }
    rows = [
        envelope | {"msg_offset": offset, "msg_value": _encode_value(value)}
        for offset, value in enumerate(values)
    ]
    return pyarrow.Table.from_pylist(rows, to_arrow_schema(MESSAGE_SCHEMA))


def make_messages(spark: SparkSession, *values: dict | str | bytes | None) -> DataFrame:
    return spark.createDataFrame(make_message_table(values))


def send(lake: Lake, *values: dict | str | bytes | None, topic: str = "trips") -> None:
    """Append one Parquet file of messages to a topic on the lake's default broker."""
    topic_dir = Path(lake.root, "topics", f"{topic}.parquet")
    topic_dir.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(
        make_message_table(values), topic_dir / f"{uuid.uuid4().hex}.parquet"
    )


def make_response(
    endpoint: str,
    body: str | None,
    day: date = DAY_1,
    attempt: int = 1,
    status: int | None = 200,
    elapsed_ms: int = 5,
    next_page: str | None = None,
) -> tuple:
    """Build a response row for the URL `/<endpoint>` that matches `RESPONSE_SCHEMA`."""
    return (
        f"/{endpoint}",
        body,
        day,
        attempt,
        status,
        elapsed_ms,
        next_page and f"/{next_page}",
    )


def _encode_value(value: dict | str | bytes | None) -> bytes | None:
    payload = json.dumps(value) if isinstance(value, dict) else value
    return payload.encode() if isinstance(payload, str) else payload
