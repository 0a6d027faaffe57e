"""Tests for the landing zone and the directory table built from its snapshots."""

import json
import uuid
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from lakelayers import Location
from lakelayers.ingestion.directory import merge_snapshot
from lakelayers.sources.files import safe_name
from lakelayers.sources.landing import LandingZone
from tests.samples import DAY_1, DAY_2
from tests.support import get_file_mtimes, collect_sorted_rows

PAGE_SCHEMA = """
    run_date DATE, path STRING, file_name STRING, entry_no BIGINT, digest BIGINT, body STRING
"""
RECORD_SCHEMA = StructType().add("id", "integer").add("name", "string")


def make_page(body, path="sites", file_name="a.json", day=DAY_1, entry_no=1):
    return (
        day,
        path,
        file_name,
        entry_no,
        1,
        body if isinstance(body, str) else json.dumps(body),
    )


def land(zone, *pages):
    zone.land(zone.root.spark.createDataFrame(list(pages), PAGE_SCHEMA))


@given(st.sets(st.text("a./_%*{ é", max_size=90)))
def test_safe_names_are_unique_non_hidden_path_segments(names):
    safe_names = set(map(safe_name, names))
    assert len(safe_names) == len(names)
    for name in safe_names:
        assert name[0] not in "._" and len(name) < 250 and not set(name) & set("/*{")


def test_landing_preserves_raw_records(lake):
    zone = lake.landing_zone()
    land(zone, make_page('[\r\n {"z": 1.50, "a": "],\\n"} ,\n[], "{}" ]'))
    (file,) = Path(zone.root.path, "feed=sites/destination=sites%2Fa.json").glob(
        "part-*"
    )
    (line,) = file.read_text().splitlines()
    assert json.loads(line)["records"] == [{"z": 1.5, "a": "],\n"}, [], "{}"]
    assert '"z": 1.50' in line


def test_landed_records_are_decoded_independently(lake):
    zone = lake.landing_zone(dated=True)
    body = '[{"id": 1, "name": "é"}, {"id": "2", "name": 7}, "{\\"id\\": 3}", [{"id": 4}], null]'
    land(
        zone,
        make_page(body),
        make_page({"id": 5}, day=DAY_2),
        make_page([{"id": 6}], path="sites2"),
    )
    records_df = (
        zone.feed("sites", RECORD_SCHEMA)
        .read_date(DAY_1)
        .select("position", "record.*")
    )
    non_object_rows = [(position, None, None) for position in (3, 4, 5)]
    assert collect_sorted_rows(records_df) == [
        (1, 1, "é"),
        (2, None, "7"),
        *non_object_rows,
    ]
    assert collect_sorted_rows(
        zone.feed(None, RECORD_SCHEMA).read_date(DAY_2).select("record.id")
    ) == [(5,)]
    assert zone.feed("sites2", RECORD_SCHEMA).read_date(DAY_2).isEmpty()


def test_feed_selects_destinations_by_folder_prefix(lake):
    zone = lake.landing_zone()
    land(zone, *(make_page([1], path) for path in ("a", "a/b", "a/b/c", "a/bc")))
    assert collect_sorted_rows(zone.feed("a/b").read().select("path")) == [
        ("a/b",),
        ("a/b/c",),
    ]


def test_landing_uses_session_hadoop_configuration(spark, tmp_path):
    mount_table = uuid.uuid4().hex
    mount_key = f"fs.viewfs.mounttable.{mount_table}.link./lake"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    zone = LandingZone(Location(spark, f"viewfs://{mount_table}/lake/landing"))
    land(zone, make_page([1, 2]))
    land(zone, make_page([3]))
    assert collect_sorted_rows(zone.feed("sites").read().selectExpr("int(record)")) == [
        (3,)
    ]
    assert len(get_file_mtimes(tmp_path, "part-*")) == 1


def test_unsafe_destinations_stay_inside_zone_without_collisions(lake, tmp_path):
    # Synthetic cases covering path traversal, hidden files and name collisions.
    destinations = [
        ("../../outside", "a.json"),
        ("/absolute", "../a.json"),
        ("_hidden", ".a.json"),
        ("year=2024/50% a:b", "[*].json"),
        ("a", "b"),
        ("a", "b.json"),
        ("a/", "b.json"),
        ("a", "b.json/c.json"),
        ("a/b.json", "c.json"),
        ("a", "packed.json.gz"),
        ("é" * 300, "é" * 300),
    ]
    zone = lake.landing_zone()
    land(zone, *(make_page([1], path, file_name) for path, file_name in destinations))
    assert collect_sorted_rows(zone.contents().select("path", "file_name")) == sorted(
        destinations
    )
    assert (
        len(get_file_mtimes(zone.root, "part-*"))
        == len(get_file_mtimes(tmp_path))
        == len(destinations)
    )
    for path, file_name in destinations:
        assert (path, file_name) in collect_sorted_rows(
            zone.feed(path).read().select("path", "file_name")
        )


def test_merge_snapshot_keeps_latest_row_for_out_of_order_dates(lake):
    zone = lake.landing_zone(dated=True)
    land(
        zone,
        make_page(
            [{"id": 1, "name": "old"}, {"id": 2, "name": "closed"}, {"name": "no key"}]
        ),
        make_page([{}, {}, {"id": 1, "name": "earlier entry"}], day=DAY_2),
        make_page(
            [{"id": 1, "name": "earlier place"}, {"id": 1}],
            file_name="b",
            day=DAY_2,
            entry_no=2,
        ),
    )
    directory_table = lake.table("silver.sites")
    for day in (DAY_2, DAY_1, DAY_2):
        merge_snapshot(
            directory_table, zone.feed("sites", RECORD_SCHEMA).read_date(day), key="id"
        )
    assert collect_sorted_rows(directory_table.read()) == [
        (1, None, DAY_1, DAY_2),
        (2, "closed", DAY_1, DAY_1),
    ]
