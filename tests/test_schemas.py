"""Tests for merging a declared schema into a stored schema."""

import pytest
from pyspark.sql.types import StructType

from lakelayers import SchemaChangeError
from lakelayers.functions.schemas import merge_schemas

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("stored", "declared", "expected"),
    [
        ("a INT", "b DATE, a INT", "a INT, b DATE"),
        ("a INT, b DATE", "B DATE", "a INT, b DATE"),
        ("a INT NOT NULL", "a INT NOT NULL", "a INT"),
        (
            "a ARRAY<STRUCT<x INT>>",
            "a ARRAY<STRUCT<y INT>>",
            "a ARRAY<STRUCT<x INT, y INT>>",
        ),
        (
            "a MAP<INT,STRUCT<x INT>>",
            "a MAP<INT,STRUCT<y INT>>",
            "a MAP<INT,STRUCT<x INT, y INT>>",
        ),
    ],
)
def test_merge_schemas_preserves_field_order_and_appends_new_fields(
    stored, declared, expected
):
    stored, declared, expected = map(StructType.fromDDL, (stored, declared, expected))
    assert merge_schemas(stored, declared) == expected


@pytest.mark.parametrize(
    ("stored", "declared", "column"),
    [
        ("a INT", "a BIGINT", "a"),
        ("a STRUCT<x INT>", "a STRUCT<x STRING>", "a.x"),
        ("a ARRAY<INT>", "a INT", "a"),
        ("a MAP<STRING, INT>", "a MAP<INT, INT>", "a"),
    ],
)
def test_type_change_raises_error_with_column_name(stored, declared, column):
    with pytest.raises(SchemaChangeError, match=f"column {column} is stored as"):
        merge_schemas(StructType.fromDDL(stored), StructType.fromDDL(declared))
