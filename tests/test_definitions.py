"""Tests for looking up and parsing product definitions."""

import pytest

from lakelayers import DefinitionError, Definitions, ProductNotFoundError
from lakelayers.jobs.sandbox import DEFINITION_FOLDER
from lakelayers.operators.aggregate import TimeWindow
from tests.samples import FARES_YAML, make_fares_product

THREE_PRODUCTS_YAML = """
data_products:
  - {product_name: Rides, source: {topic: wrong_case}, bronze: {schema_string: id INT}}
  - not a product
  - {product_name: rides, source: {topic: first}, bronze: {schema_string: id INT}}
  - {product_name: rides, source: {topic: second}, bronze: {schema_string: id INT}}
"""


def test_lookup_returns_first_exact_name_match():
    assert (
        Definitions({"rides.yml": THREE_PRODUCTS_YAML}).product("rides").source.topic
        == "first"
    )


def test_tables_checkpoints_and_lists_are_optional():
    product = Definitions({"rides.yml": THREE_PRODUCTS_YAML}).product("rides")
    assert (product.bronze.table, product.silver.table) == (
        "bronze.rides",
        "silver.rides",
    )
    assert (product.silver.expressions, product.silver.filters, product.gold) == (
        (),
        (),
        None,
    )


@pytest.mark.parametrize(
    "content",
    ["", "data_products: [", "- product_name: rides", "data_products: 7", FARES_YAML],
)
def test_undeclared_product_raises_not_found(content):
    with pytest.raises(ProductNotFoundError, match="rides.yml"):
        Definitions({"rides.yml": content}).product("rides")


def test_unreadable_file_does_not_prevent_loading_other_definitions(tmp_path):
    (tmp_path / "fares.yml").write_text(FARES_YAML)
    # Deliberately invalid UTF-8.
    (tmp_path / "broken.yml").write_bytes(b"\xff\xfe")
    definitions = Definitions.from_folder(tmp_path)
    assert definitions.product("fares").name == "fares"
    with pytest.raises(ProductNotFoundError):
        definitions.product("broken")


def test_extending_merges_mappings_and_replaces_lists():
    product = make_fares_product(
        silver={"filters": []}, gold={"aggregation": {"window": {"duration": "1 hour"}}}
    )
    assert product.gold.aggregation.window == TimeWindow("picked_up", "1 hour")
    assert (len(product.silver.transformations), product.silver.filters) == (1, ())


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"extends": "revised"}, "extends itself"),
        ({"extends": "nothing"}, "unknown product"),
        ({"source": None}, "exactly one of"),
        ({"source": {"landing": "trips"}}, "exactly one of"),
        ({"source": {"topic": "../trips"}}, "not a topic name"),
        ({"source": {"snapshot": True}}, "only a landing"),
        ({"bronze": {"schema_string": ""}}, "revised.bronze.schema_string is missing"),
        (
            {"silver": {"filters": "fare > 0"}},
            "revised.silver.filters must be of type list",
        ),
        ({"silver": {"filters": [{"fare": 0}]}}, "must list SQL as text"),
        ({"gold": {"aggregation": {"expressions": []}}}, "expressions is missing"),
        ({"gold": {"buckets": 0}}, "positive number"),
        ({"gold": {"partition_period": "hour"}}, "partition_period must be one of"),
    ],
)
def test_invalid_definition_raises_descriptive_error(changes, complaint):
    with pytest.raises(DefinitionError, match=complaint):
        make_fares_product(**changes)


def test_unknown_key_logs_warning(caplog):
    make_fares_product(silver={"filter": ["fare > 5"]})
    assert "revised.silver.filter" in caplog.text


def test_bundled_definitions_load_without_warnings(caplog):
    definitions = Definitions.from_folder(DEFINITION_FOLDER)
    for file_name in definitions.files:
        definitions.product(file_name.removesuffix(".yml"))
    assert definitions.files and not caplog.records
