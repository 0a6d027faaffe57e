"""Tests for definition changes and missing tables or checkpoints between runs."""

import shutil

import pytest

from lakelayers import (
    LostTableError,
    SchemaChangeError,
    StaleLayerError,
    backfill,
    compare_gold,
    refresh,
)
from tests.samples import FARE_FIELDS, make_fares_product, send, make_trip
from tests.support import get_file_mtimes, collect_sorted_rows


@pytest.fixture
def running(lake):
    """Return a lake with one completed refresh and one unprocessed message."""
    send(lake, make_trip("a", "10:00", 1, tip=5), make_trip("b", "10:20", 2))
    refresh(make_fares_product(), lake)
    send(lake, make_trip("b", "10:40", 4, tip=6))
    return lake


def collect_totals(lake):
    return collect_sorted_rows(
        lake.table("gold.fares").read().select("vendor", "total")
    )


def rows_read(reports):
    return {report.layer: report.rows_read for report in reports}


def assert_rejected(product, lake, error_type, error_pattern):
    mtimes_before = get_file_mtimes(lake.root)
    with pytest.raises(error_type, match=error_pattern):
        refresh(product, lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_schema_evolution_adds_columns_without_rewriting_data(running):
    mtimes_before = get_file_mtimes(running.location / "tables/silver", "*.parquet")
    product = make_fares_product(
        bronze={"schema_string": f"tip INT, {FARE_FIELDS}"},
        silver={"enrichments": ["fare + tip AS paid"]},
    )
    assert rows_read(refresh(product, running)) == {"bronze": 1, "silver": 1, "gold": 1}
    silver_df = running.table("silver.trips").read().drop("vendor", "picked_up")
    assert collect_sorted_rows(silver_df) == [
        (1.0, None, None),
        (2.0, None, None),
        (4.0, 6, 10.0),
    ]
    assert (
        mtimes_before.items()
        < get_file_mtimes(running.location / "tables/silver", "*.parquet").items()
    )
    assert refresh(product, running) == []


def test_incompatible_definition_changes_are_rejected(running):
    retyped_product = make_fares_product(
        bronze={"schema_string": FARE_FIELDS.replace("DOUBLE", "INT")}
    )
    assert_rejected(
        retyped_product, running, SchemaChangeError, "fare is stored as double"
    )
    filtered_product = make_fares_product(silver={"filters": ["fare > 1"]})
    assert_rejected(
        filtered_product,
        running,
        StaleLayerError,
        "silver.trips was built under other rules",
    )
    hourly_product = make_fares_product(
        gold={"aggregation": {"window": {"duration": "1 hour"}}}
    )
    assert_rejected(
        hourly_product,
        running,
        StaleLayerError,
        "gold.fares was built under other rules",
    )
    repartitioned_product = make_fares_product(gold={"partition_period": "week"})
    assert_rejected(
        repartitioned_product, running, StaleLayerError, "partitioned differently"
    )
    send(running, topic="other")
    other_topic_product = make_fares_product(source={"topic": "other"})
    assert_rejected(
        other_topic_product,
        running,
        StaleLayerError,
        "input of bronze.trips was changed",
    )


def test_rebuild_starts_at_first_changed_layer_and_matches_preview(running):
    product = make_fares_product(silver={"filters": ["fare > 1"]})
    preview = collect_sorted_rows(
        compare_gold(product, running).select("vendor", "change")
    )
    assert preview == [("a", "removed"), ("b", "added")]
    reports = refresh(product, running, rebuild=True)
    assert rows_read(reports) == {"bronze": 1, "silver": 3, "gold": 2}
    assert collect_totals(running) == [("b", 2.0), ("b", 4.0)]


def test_rebuild_can_be_forced_from_given_layer(running):
    reports = refresh(make_fares_product(), running, rebuild_from="silver")
    assert rows_read(reports) == {"bronze": 1, "silver": 3, "gold": 3}
    assert collect_totals(running) == [("a", 1.0), ("b", 2.0), ("b", 4.0)]


def test_unmaterialized_bronze_allows_new_fields_but_rejects_type_changes(lake):
    def make_unmaterialized_product(schema_ddl):
        layers = {
            "bronze": {"stored": False, "schema_string": schema_ddl},
            "silver": {"stored": False},
        }
        return make_fares_product(
            **layers, gold={"aggregation": {"expressions": ["count(*) AS trips"]}}
        )

    int_fare_fields = FARE_FIELDS.replace("DOUBLE", "INT")
    send(lake, make_trip("a", "10:00", 1.5), make_trip("a", "10:01", 2))
    refresh(make_unmaterialized_product(int_fare_fields), lake)
    refresh(make_unmaterialized_product(f"tip INT, {int_fare_fields}"), lake)
    assert_rejected(
        make_unmaterialized_product(f"tip DOUBLE, {int_fare_fields}"),
        lake,
        StaleLayerError,
        "other rules",
    )
    assert_rejected(
        make_unmaterialized_product(f"tip INT, {FARE_FIELDS}"),
        lake,
        StaleLayerError,
        "other rules",
    )
    refresh(make_unmaterialized_product(f"tip INT, {FARE_FIELDS}"), lake, rebuild=True)
    assert collect_sorted_rows(lake.table("gold.fares").read().select("trips")) == [
        (2,)
    ]


def test_missing_table_requires_explicit_full_rebuild(running):
    shutil.rmtree(running.table("gold.fares").location.path)
    assert_rejected(make_fares_product(), running, LostTableError, "gold.fares is gone")
    refresh(make_fares_product(), running, rebuild=True)
    assert collect_totals(running) == [("a", 1.0), ("b", 2.0), ("b", 4.0)]


def test_missing_checkpoint_does_not_duplicate_rows(running):
    shutil.rmtree(running.checkpoints("silver.trips").path)
    assert_rejected(
        make_fares_product(), running, StaleLayerError, "no checkpoint accounts for"
    )
    refresh(make_fares_product(), running, rebuild=True)
    assert collect_totals(running) == [("a", 1.0), ("b", 2.0), ("b", 4.0)]


def test_streaming_refresh_is_rejected_after_backfill(running):
    backfill(make_fares_product(), running)
    assert_rejected(
        make_fares_product(), running, StaleLayerError, "no checkpoint accounts for"
    )
