"""Tests for landing zones that Spark tasks write and read directly, using synthetic responses."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from lakelayers import Ingestion, Location, StaleLayerError, refresh
from lakelayers.jobs import rest
from lakelayers.sources.landing import LandingZone
from lakelayers.sources.mounts import write_new_partitions, read_partitions
from tests.samples import DAY_1, DAY_2, RESPONSE_SCHEMA, make_response
from tests.support import get_file_mtimes, collect_sorted_rows
from tests.test_ingestion import manifest, make_landing_product, recording
from tests.test_landed_file_counts import ENDPOINT_SCHEMA
from tests.test_landing import land, make_page


def read_lines_by_folder(zone):
    files = map(Path, get_file_mtimes(zone.root, "part-*"))
    return sorted(
        (file.parent, Path(zone.root.path, file).read_bytes()) for file in files
    )


def test_dated_landing_avoids_driver_side_file_commits_and_listing(
    spark, tmp_path, monkeypatch
):
    endpoints = [(1, "city", "/", "a", ("landing", "trips/city", "a.json"))]
    responses = [make_response("a", "[1, 1]", day) for day in rest.RUN_DATES]
    tables = {
        "api_endpoints": spark.createDataFrame(endpoints, ENDPOINT_SCHEMA),
        "api_responses": spark.createDataFrame(responses, RESPONSE_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    committed_row_counts = []

    def spy_write_text(self, path, original_write=DataFrameWriter.text):
        original_write(self, path)
        committed_row_counts.append(self._df.count())

    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    landed_df = rest.api_dated_landing(spark, str(tmp_path))
    expected = [(f"trips/city/{day:%Y/%m/%d}/a.json", 2) for day in rest.RUN_DATES]
    assert collect_sorted_rows(landed_df.select("landing_path", "records")) == expected
    assert (committed_row_counts, landed_df.inputFiles()) == ([0], [])


@pytest.mark.parametrize("dated", [False, True])
def test_direct_write_matches_spark_writer_layout_and_content(spark, tmp_path, dated):
    # Names crafted to trigger path traversal, hidden-file handling or collisions.
    names = [
        "a",
        "a/b",
        "../../outside",
        "/absolute",
        "_hidden",
        "day=1/50% [*]",
        "é" * 300,
    ]
    pages = [
        make_page('[\r\n"é ", 1.50]', path, name) for path in names for name in names
    ]
    standard_zone, direct_zone = (
        LandingZone(Location(spark, tmp_path / f"zone {direct}"), dated, direct=direct)
        for direct in (False, True)
    )
    assert direct_zone.contents().isEmpty()
    for zone in (standard_zone, direct_zone):
        land(zone, *pages, make_page([], day=DAY_2))
    assert read_lines_by_folder(direct_zone) == read_lines_by_folder(standard_zone)
    assert len(get_file_mtimes(tmp_path, "part-*")) == 2 * (len(pages) + 1)
    assert collect_sorted_rows(direct_zone.contents()) == collect_sorted_rows(
        standard_zone.contents()
    )


def test_rerun_overwrites_only_changed_partitions_for_its_date(spark, lake):
    zone = lake.landing_zone(dated=True, direct=True)
    manifest_df = manifest(spark, "ab", "ab")
    paged_responses = make_response("a", "[1]", next_page="a2"), make_response(
        "a2", "[2]"
    )
    other_responses = make_response("b", "[3]"), make_response("a", "[4]", DAY_2)
    initial_ingestion, rerun_ingestion = (
        Ingestion(recording(spark, *pages, *other_responses), zone, follow_pages=True)
        for pages in (paged_responses, [make_response("a", "[]")])
    )
    initial_ingestion.run(manifest_df, DAY_1, DAY_2)
    mtimes_before = get_file_mtimes(zone.root, "part-*")
    assert collect_sorted_rows(zone.contents().select("records")) == [(1,), (1,), (2,)]
    rerun_ingestion.run(manifest_df, DAY_1)
    landed_rows = collect_sorted_rows(
        zone.contents().select("run_date", "file_name", "records")
    )
    assert landed_rows == [(DAY_1, "a", 0), (DAY_1, "b", 1), (DAY_2, "a", 1)]
    mtimes_after = get_file_mtimes(zone.root, "part-*")
    assert (len(mtimes_after), len(mtimes_after.items() & mtimes_before.items())) == (
        3,
        2,
    )


def test_product_reads_direct_zone_and_detects_replaced_file(lake):
    zone = lake.landing_zone(dated=True, direct=True)
    product = make_landing_product(snapshot=False)
    land(zone, make_page({"vendor": "old", "fare": 1}, "trips"))
    refresh(product, lake, ["bronze"])
    assert collect_sorted_rows(lake.table("bronze.trips").read().select("vendor")) == [
        ("old",)
    ]
    land(zone, make_page({"vendor": "new", "fare": 1}, "trips"))
    with pytest.raises(StaleLayerError, match="which was replaced"):
        refresh(product, lake, ["bronze"])


def test_partition_writes_are_idempotent_when_tasks_rerun(spark, tmp_path):
    root = Location(spark, tmp_path)
    lines = [letter * 600_000 for letter in "abc"]
    df = spark.createDataFrame(zip(lines, "xxx"), ["line", "key"])
    unwritten_df = write_new_partitions(df, root)
    assert (unwritten_df.count(), unwritten_df.count(), len(get_file_mtimes(root))) == (
        0,
        0,
        1,
    )
    assert collect_sorted_rows(read_partitions(root, ["key=*"])) == [
        (line,) for line in lines
    ]


def test_direct_zone_falls_back_to_spark_writer_on_unmounted_storage(spark, tmp_path):
    mount_table = uuid.uuid4().hex
    mount_key = f"fs.viewfs.mounttable.{mount_table}.link./lake"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    zone = LandingZone(
        Location(spark, f"viewfs://{mount_table}/lake/landing"), direct=True
    )
    land(zone, make_page([1, 2]))
    assert collect_sorted_rows(zone.contents().select("records")) == [(2,)]
    assert len(get_file_mtimes(tmp_path, "part-*")) == 1
