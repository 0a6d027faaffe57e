"""Bronze layer: decode raw JSON messages into typed rows and report malformed messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakelayers.functions.json import (
    matches_schema,
    object_fields,
    parse_strict,
    decode_utf8,
)

ENVELOPE_COLUMNS = ("msg_partition", "msg_offset", "topic", "arrived_at", "msg_value")


def decode_messages(
    messages: DataFrame,
    schema: StructType,
    passthrough_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode each message into a row: `passthrough_cols`, then the top-level fields of `schema`.

    Undeclared fields are dropped, and missing or mistyped fields are null. A value that is not a
    well-formed UTF-8 JSON object decodes to all nulls.
    """
    payload = parse_strict(decode_utf8(F.col("msg_value")), schema)
    # Flattening with a generator, rather than "payload.*", stops Spark from duplicating the parse
    # expression in every downstream filter on a decoded column.
    return messages.select(*passthrough_cols, F.inline(F.array(payload)))


def find_malformed_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Return the messages that lose data when decoded, with their envelope and a `reason`.

    The reason is "empty", "not_an_object" or "mistyped". For "mistyped", `bad_fields` lists the
    fields that are non-null in the payload but decode to null.
    """
    value = F.col("msg_value")
    json_text = decode_utf8(value)
    # A single parse validates most messages, so only the rest need a field-by-field comparison.
    candidates_df = messages.where(~matches_schema(json_text, schema))
    checked_df = candidates_df.withColumn(
        "lost", F.explode(F.array(_find_mistyped_fields(json_text, schema)))
    )
    bad_fields = F.nullif(F.array_join("lost", ","), F.lit(""))
    reason = (
        F.when(value.isNull() | (F.length(value) == 0), "empty")
        .when(F.isnull("lost"), "not_an_object")
        .when(F.isnotnull(bad_fields), "mistyped")
    )
    classified_df = checked_df.select(
        *ENVELOPE_COLUMNS, reason.alias("reason"), bad_fields.alias("bad_fields")
    )
    return classified_df.where(F.isnotnull("reason"))


def _find_mistyped_fields(json_text: Column, schema: StructType) -> Column:
    """Return the sorted names of declared fields that have a value but decode to null.

    The result is null if the input is not a JSON object.
    """
    non_null_fields = F.map_keys(
        F.map_filter(object_fields(json_text), lambda _, value: F.isnotnull(value))
    )
    decoded_json = F.to_json(
        parse_strict(json_text, schema), {"ignoreNullFields": "true"}
    )
    expected_fields = F.array_intersect(F.lit(schema.names), non_null_fields)
    return F.sort_array(
        F.array_except(expected_fields, F.json_object_keys(decoded_json))
    )
