"""Tests for message decoding. All malformed values in this module are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from lakelayers.functions.json import record_count
from lakelayers.operators.decode import decode_messages, find_malformed_messages
from tests.samples import make_messages
from tests.support import collect_sorted_rows

FLAT_SCHEMA = (
    StructType().add("name", "string").add("count", "integer").add("price", "double")
)
NULL_ROW = (None, None, None)

NON_OBJECT_PAYLOADS = [
    "nope",
    "7",
    "null",
    '"{}"',
    '[{"name": "x"}]',
    '{"name": "x", "count": 1,',
    '{"name": "x", "extra": {"a": ]}, "count": 1}',
    '{"count": "one", "name": "x"',
    '{"name": "x"} trailing',
    '{"name": "x"}, {"name": "y"}',
    '{"name": "x"}]',
    '{"name": "x"}],"eof":true}',
    '{"name": "x", "price": 9.5}],"zones":[3',
    '{"name": "x"}, null],"zones":[3',
    '{"name": "x"}, {}],"docs":[{"name": "y"}',
    '{"name": "x", "count": "one"}, "more": 1',
    "{'name': 'x'}",
    '{"name": "x", "price": NaN}',
    b'{"name": "\xff"}',
]


def decode_values(spark, schema, values):
    rows = collect_sorted_rows(
        decode_messages(make_messages(spark, *values), schema, ["msg_offset"])
    )
    return [row[1:] for row in rows]


def test_missing_or_mistyped_field_is_null_without_affecting_other_fields(spark):
    cases = {
        '{"name": "x", "count": 1, "price": 7}': ("x", 1, 7.0),
        ' {\n"price": 2.5e1,"name":" x "}\n': (" x ", None, 25.0),
        '{"name": "x", "other": {"count": 1}}': ("x", None, None),
        '{"Name": "x", "count": 1}': (None, 1, None),
        '{"name": 7, "count": "2", "price": 2.5}': ("7", None, 2.5),
        '{"name": {"n": [1]}, "count": 1.5, "price": "2.5"}': ('{"n":[1]}', None, None),
        '{"count": 3000000000, "price": true, "name": ""}': ("", None, None),
        '{"count": [1], "price": "NaN", "name": "x"}': ("x", None, None),
        "{}": NULL_ROW,
    }
    assert decode_values(spark, FLAT_SCHEMA, cases) == list(cases.values())


def test_malformed_or_non_object_payload_decodes_to_null_row(spark):
    values = [None, "", *NON_OBJECT_PAYLOADS]
    assert dict(
        zip(values, decode_values(spark, FLAT_SCHEMA, values))
    ) == dict.fromkeys(values, NULL_ROW)


def test_flattens_only_top_level_fields_and_preserves_nested_types(spark):
    schema = StructType.fromDDL(
        "day DATE, place STRUCT<id: INT, lat: DOUBLE>, tags MAP<STRING, STRING>, "
        "charges ARRAY<STRUCT<amount: DECIMAL(8, 2)>>"
    )
    populated_payload = {
        "day": "2024-02-29",
        "place": {"id": "seven", "lat": 1},
        "tags": {"promo": None},
        "charges": [{"amount": 0.1}, None, {"amount": True}],
    }
    invalid_payload = {"day": "2024-02-30", "place": 3, "tags": {}, "charges": []}
    assert decode_values(spark, schema, [populated_payload, invalid_payload]) == [
        (date(2024, 2, 29), (None, 1.0), (None,), [(Decimal("0.10"),), None, (None,)]),
        (None, None, (), []),
    ]


def test_mistyped_array_element_is_null_without_affecting_other_elements(spark):
    schema = StructType.fromDDL("items ARRAY<STRUCT<id: INT, day: DATE>>, id INT")
    values = [
        {"items": [1, {"id": 2, "day": "2024-02-29"}, None], "id": 3},
        {
            "id": 3,
            "items": [
                [],
                '{"id": 1}',
                {"id": 2.0, "day": "2024-02"},
                {"ID": 1},
                {"id": 2},
            ],
        },
        {"items": {"id": 2}, "id": 3},
    ]
    assert decode_values(spark, schema, values) == [
        ([None, (2, date(2024, 2, 29)), None], 3),
        ([None, None, (None, None), (None, None), (2, None)], 3),
        (None, 3),
    ]


def test_maps_and_nested_arrays_are_decoded_element_by_element(spark):
    schema = StructType.fromDDL(
        "counts MAP<STRING, INT>, grid STRUCT<rows: ARRAY<ARRAY<DOUBLE>>>, flags ARRAY<BOOLEAN>"
    )
    payload = {
        "counts": {"a": "1", "b": 2, "c": [3]},
        "grid": {"rows": [[1, "2", 0.5], 7, []]},
        "flags": [1, "true", False],
    }
    assert decode_messages(make_messages(spark, payload), schema).first().asDict(
        recursive=True
    ) == {
        "counts": {"a": None, "b": 2, "c": None},
        "grid": {"rows": [[1.0, None, 0.5], None, []]},
        "flags": [None, None, False],
    }


def test_decimal_fields_accept_only_json_numbers(spark):
    schema = StructType.fromDDL(
        "total DECIMAL(22, 2), charges ARRAY<STRUCT<kind: STRING, amount: DECIMAL(8, 2)>>"
    )
    values = [
        '{"total": "1.50", "charges": [{"kind": 7, "amount": "1,50"}, {"amount": 15e-1}]}',
        '{"total": 12345678901234567890.12, "charges": [{"amount": 2}, 7, {"amount": 1e9}]}',
        '{"total": true, "charges": [{"kind": "a", "amount": "1.50"}, "b"]}',
        '{"total": 1e30}',
    ]
    assert decode_values(spark, schema, values) == [
        (None, [("7", None), (None, Decimal("1.50"))]),
        (
            Decimal("12345678901234567890.12"),
            [(None, Decimal("2.00")), None, (None, None)],
        ),
        (None, [("a", None), None]),
        (None, None),
    ]
    malformed_df = find_malformed_messages(
        make_messages(spark, *values), schema
    ).select("msg_offset", "bad_fields")
    assert collect_sorted_rows(malformed_df) == [
        (0, "total"),
        (2, "total"),
        (3, "total"),
    ]


def test_response_with_trailing_text_is_malformed(spark):
    bodies = ["[1,2]", '[1,2]],"x":[3', "[1],[2]", '{"a":1},"b":2', '{}],"x":[{}']
    df = spark.createDataFrame(enumerate(bodies), ["no", "body"])
    df = df.select("no", record_count(df["body"]))
    assert [count for _, count in collect_sorted_rows(df)] == [
        2,
        None,
        None,
        None,
        None,
    ]


def test_quarantine_reports_reason_and_bad_fields(spark):
    valid_payloads = [{"name": 7, "count": None, "other": "x"}, {}]
    values = [
        None,
        "",
        {"price": "1", "count": 1.5},
        *NON_OBJECT_PAYLOADS,
        *valid_payloads,
    ]
    malformed_df = find_malformed_messages(make_messages(spark, *values), FLAT_SCHEMA)
    assert collect_sorted_rows(
        malformed_df.select("msg_offset", "reason", "bad_fields")
    ) == [
        (0, "empty", None),
        (1, "empty", None),
        (2, "mistyped", "count,price"),
        *(
            (offset, "not_an_object", None)
            for offset, _ in enumerate(NON_OBJECT_PAYLOADS, start=3)
        ),
    ]


json_scalars = (
    st.none() | st.booleans() | st.integers(-(2**40), 2**40) | st.text(max_size=5)
)
json_values = json_scalars | st.floats(-1e6, 1e6) | st.lists(json_scalars, max_size=2)
json_documents = st.fixed_dictionaries(
    {},
    optional={
        "name": json_scalars,
        "count": json_values,
        "price": json_values,
        "other": json_values,
    },
).map(json.dumps)


@st.composite
def damaged_documents(draw):
    text = draw(json_documents)
    index = draw(st.integers(0, len(text)))
    return (
        text[:index]
        + draw(st.sampled_from(["", "}", "]", ",", '"']))
        + text[index + 1 :]
    )


def decode_in_python(text):
    try:
        document = json.loads(text)
    except ValueError:
        return None, None
    if not isinstance(document, dict):
        return None, None
    count = document.get("count")
    price = document.get("price")
    return (
        count if type(count) is int and -(2**31) <= count < 2**31 else None,
        pytest.approx(price) if type(price) in (int, float) else None,
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(json_documents | damaged_documents(), min_size=100, max_size=100))
def test_numeric_decoding_matches_strict_json_parser(spark, payloads):
    assert [row[1:] for row in decode_values(spark, FLAT_SCHEMA, payloads)] == list(
        map(decode_in_python, payloads)
    )
