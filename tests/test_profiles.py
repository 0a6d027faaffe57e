"""Tests for JSON profiling and schema inference."""

import json

from pyspark.sql.types import StructType

from lakelayers.operators.decode import decode_messages
from lakelayers.operators.profiles import profile_fields, propose_schemas, schema_string
from tests.samples import make_messages
from tests.support import collect_sorted_rows


def records(spark, **feeds):
    rows = [
        (feed, json.dumps(record))
        for feed, payloads in feeds.items()
        for record in payloads
    ]
    raw_df = spark.createDataFrame(rows, "feed STRING, text STRING")
    return raw_df.selectExpr("feed", "parse_json(text) AS record")


def assert_decodes_without_loss(spark, proposal_df, payloads):
    schema = StructType.fromDDL(schema_string(proposal_df, "feed"))
    decoded_df = decode_messages(make_messages(spark, *payloads), schema)
    assert [json.loads(text) for text in decoded_df.toJSON().collect()] == payloads


def test_profile_counts_top_level_fields_by_json_type(spark):
    values = [1, 2.5, 1e300, 10**25, "3", None, True, [1], {"inner": 1}]
    records_df = records(
        spark, feed=[*({"v": value} for value in values), {"V": 1}, [{"v": 1}], "{}"]
    )
    assert collect_sorted_rows(profile_fields(records_df).drop("feed")) == [
        ("V", "number", 1),
        ("v", "array", 1),
        ("v", "boolean", 1),
        ("v", "null", 1),
        ("v", "number", 4),
        ("v", "object", 1),
        ("v", "string", 1),
    ]


def test_inferred_schema_decodes_nested_records_without_loss(spark):
    payloads = [
        {
            "id": 1,
            "odd `name`": True,
            "stops": [{"at": {"lat": 1}}, {"at": {"lat": 1.5}}],
        },
        {"grid": [[1], []], "note": "x"},
    ]
    proposal_df = propose_schemas(records(spark, feed=payloads))
    assert collect_sorted_rows(
        proposal_df.select("field", "type", "values", "lost_values")
    ) == [
        ("grid", "ARRAY", 1, 0),
        ("grid[]", "ARRAY", 2, 0),
        ("grid[][]", "BIGINT", 1, 0),
        ("id", "BIGINT", 1, 0),
        ("note", "STRING", 1, 0),
        ("odd `name`", "BOOLEAN", 1, 0),
        ("stops", "ARRAY", 1, 0),
        ("stops[]", "STRUCT", 2, 0),
        ("stops[].at", "STRUCT", 2, 0),
        ("stops[].at.lat", "DOUBLE", 2, 0),
    ]
    assert_decodes_without_loss(spark, proposal_df, payloads)


def test_types_are_inferred_per_feed_using_min_share(spark):
    payloads_by_feed = {
        "rarely_quoted": [{"n": 1}] * 9 + [{"n": "1"}],
        "often_quoted": [{"n": 1}, {"n": "1"}],
        "misspelled": [{"n": 1}, {"n": 2}, {"N": {"inner": 3}}],
        "hollow": [{"a": None, "b": [], "c": {}}],
        "mixed": [{"m": {"inner": {"n": 1}}}, {"m": [1]}],
        "no_fields": [{}],
        "no_objects": [1],
    }
    proposal_df = propose_schemas(
        records(spark, **payloads_by_feed), min_share=0.9
    ).cache()
    lost_counts = dict(proposal_df.groupBy("feed").sum("lost_values").collect())
    assert {
        feed: (schema_string(proposal_df, feed), lost_counts.get(feed))
        for feed in payloads_by_feed
    } == {
        "rarely_quoted": ("`n` BIGINT", 1),
        "often_quoted": ("`n` STRING", 0),
        "misspelled": ("`n` BIGINT", 1),
        "hollow": ("`a` STRING, `b` ARRAY<STRING>, `c` MAP<STRING, STRING>", 0),
        "mixed": ("`m` STRING", 0),
        "no_fields": ("", None),
        "no_objects": ("", None),
    }


def test_inferred_schema_fully_covers_wide_and_deeply_nested_records(spark):
    nested_value = 1
    for _ in range(7):
        nested_value = {"a": [nested_value]}
    payloads = [{f"field_{i}": i for i in range(1001)}, {"deep": nested_value}]
    proposal_df = propose_schemas(records(spark, feed=payloads))
    assert collect_sorted_rows(
        proposal_df.selectExpr("count(type)", "max(size(path))")
    ) == [(1001 + 15, 15)]
    assert_decodes_without_loss(spark, proposal_df, payloads)
