"""Tests for packed landing zones, where destinations share files. The responses are synthetic."""

import pytest

from lakelayers import Ingestion, LakeError, StaleLayerError, refresh
from tests.samples import DAY_1, DAY_2, make_response
from tests.support import get_file_mtimes, collect_sorted_rows
from tests.test_ingestion import manifest, make_landing_product, recording
from tests.test_landing import land, make_page


def collect_landed_numbers(zone):
    return collect_sorted_rows(
        zone.feed().read().selectExpr("file_name", "position", "int(record)")
    )


@pytest.mark.parametrize("dated", [False, True])
def test_response_overwrites_all_pages_of_its_destination_only(spark, lake, dated):
    zone = lake.landing_zone(dated, packed=True)
    responses = make_response("a", "[1]", next_page="a2"), make_response("a2", "[2]")
    # This file name deliberately mimics the delimiter that ends a line's header.
    unchanged_name = 'kept,"records":[],'
    entries_df = manifest(spark, "aaa", [unchanged_name, "emptied", "replaced"])
    Ingestion(recording(spark, *responses), zone, follow_pages=True).run(
        entries_df, DAY_1
    )
    land(zone, make_page([9], "sites", "other feed"))
    other_feed_mtimes = get_file_mtimes(zone.root / "feed=sites")
    for _ in range(2):
        bodies = {"emptied": [], "replaced": [3], "added": [4]}
        land(
            zone,
            *(make_page(body, "trips", file_name) for file_name, body in bodies.items())
        )
        expected = [
            ("added", 1, 4),
            (unchanged_name, 1, 1),
            (unchanged_name, 2, 2),
            ("other feed", 1, 9),
        ]
        assert collect_landed_numbers(zone) == [*expected, ("replaced", 1, 3)]
    assert ("emptied", 0) in collect_sorted_rows(
        zone.contents().select("file_name", "records")
    )
    assert get_file_mtimes(zone.root / "feed=sites") == other_feed_mtimes != {}


def test_refresh_resumes_after_appends_but_rejects_overwritten_input(lake):
    zone = lake.landing_zone(dated=True, packed=True)
    product = make_landing_product(snapshot=False)

    def make_fare_page(vendor, file_name, day=DAY_1):
        return make_page({"vendor": vendor, "fare": 1}, "trips", file_name, day)

    land(
        zone,
        make_fare_page("old", "a"),
        make_fare_page("kept", "b"),
        make_fare_page("next day", "a", DAY_2),
    )
    next_day_mtimes = get_file_mtimes(zone.root, "day=02/*/*")
    refresh(product, lake, ["bronze"])
    land(zone, make_fare_page("never read", "c"))
    land(zone, make_fare_page("added", "c"))
    refresh(product, lake, ["bronze"])
    land(zone, make_fare_page("new", "a"))
    with pytest.raises(StaleLayerError, match="which was replaced"):
        refresh(product, lake, ["bronze"])
    refresh(product, lake, ["bronze"], rebuild=True)
    vendors = collect_sorted_rows(lake.table("bronze.trips").read().select("vendor"))
    assert vendors == [("added",), ("kept",), ("new",), ("next day",)]
    assert get_file_mtimes(zone.root, "day=02/*/*") == next_day_mtimes != {}


def test_rerun_for_same_date_does_not_rewrite_packed_files(spark, lake):
    zone = lake.landing_zone(dated=True, packed=True)
    ingestion = Ingestion(recording(spark, make_response("a", "[1]")), zone)
    ingestion.run(manifest(spark, "aa", "xy"), DAY_1)
    mtimes_before = get_file_mtimes(zone.root, "part-*")
    ingestion.run(manifest(spark, "aa", "xy"), DAY_1)
    assert get_file_mtimes(zone.root, "part-*") == mtimes_before != {}


@pytest.mark.parametrize("packed", [False, True])
def test_zone_layout_cannot_change_after_first_write(lake, packed):
    land(lake.landing_zone(packed=packed), make_page([1]))
    with pytest.raises(LakeError, match="packed"):
        land(lake.landing_zone(packed=not packed), make_page([2]))
    assert collect_landed_numbers(lake.landing_zone()) == [("a.json", 1, 1)]
