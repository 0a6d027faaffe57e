"""Tests for session configuration and scratch space."""

import pytest

from lakelayers import Location
from lakelayers.scratch import create_scratch_folder, temporary_scratch
from lakelayers.session import configure, run_concurrently


def test_configure_overrides_only_settings_that_affect_results(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    configure(session)
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        session.sql("SELECT unix_seconds(iso_timestamp('1970-01-01'))").first()[0] == 0
    )


def test_concurrent_jobs_inherit_scheduler_pool(spark):
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    sc.setLocalProperty(key, "nightly")
    try:
        assert run_concurrently(sc.getLocalProperty, [key, key]) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setLocalProperty(key, None)


def test_scratch_folder_is_under_shared_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "rows").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_scratch_removes_only_its_own_folders(spark):
    existing_folder = create_scratch_folder(spark, "rows")
    existing_folder.make_folder()
    with pytest.raises(OSError), temporary_scratch():
        scoped_folder = create_scratch_folder(spark, "rows")
        scoped_folder.make_folder()
        raise OSError("made-up crash")
    assert existing_folder.exists() and not scoped_folder.exists()


def test_scratch_folder_rejects_removal_of_outside_paths(spark, tmp_path):
    folder = create_scratch_folder(spark, "rows")
    for outside_location in (Location(spark, tmp_path), folder / ".."):
        with pytest.raises(ValueError, match="is not inside"):
            folder.remove(outside_location)
