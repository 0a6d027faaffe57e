"""Check that jobs write only a few landing files per task, regardless of destination count."""

from collections import Counter
from pathlib import Path

import pytest

from lakelayers.jobs import landed, rest
from lakelayers.operators.skew import get_shuffle_partitions
from tests.samples import RESPONSE_SCHEMA, make_response
from tests.support import get_file_mtimes

DESTINATIONS_PER_FEED = 40

ENDPOINT_SCHEMA = """
    entry_no BIGINT, source_name STRING, base_url STRING, relative_url STRING,
    destination STRUCT<container: STRING, path: STRING, file_name: STRING>
"""

JOBS_AND_ROW_COUNTS = {
    rest.api_landing_replace: 2 * DESTINATIONS_PER_FEED,
    landed.api_schema_proposal: 2,
    landed.api_field_profile: 2,
    landed.api_landing_reload: 1,
    landed.api_landed_bronze: 3 * DESTINATIONS_PER_FEED,
    landed.brewery_daily_counts: 3,
    landed.brewery_snapshot_changes: 4,
    landed.brewery_directory_upsert: 3,
    landed.api_hourly_distance_product: 1,
    rest.api_paged_landing: 2 * DESTINATIONS_PER_FEED,
    rest.api_failed_rerun: 2 * DESTINATIONS_PER_FEED,
    landed.brewery_snapshot_product: 1,
}


@pytest.fixture(scope="module")
def many_destinations(spark, tmp_path_factory):
    """Write synthetic endpoint and response tables and return their directory."""
    input_dir = tmp_path_factory.mktemp("recordings")
    endpoints = [
        (
            entry_no,
            "city",
            "/",
            str(entry_no),
            ("landing", f"{feed}/city", f"{entry_no}.json"),
        )
        for entry_no, feed in enumerate(["trips", "breweries"] * DESTINATIONS_PER_FEED)
    ]
    responses = [
        make_response(str(entry_no), f'{{"brewery_id": "{day}"}}', day)
        for entry_no in range(len(endpoints))
        for day in rest.RUN_DATES
    ]
    tables = {
        "api_endpoints": spark.createDataFrame(endpoints, ENDPOINT_SCHEMA),
        "api_responses": spark.createDataFrame(responses, RESPONSE_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


@pytest.mark.parametrize("job", JOBS_AND_ROW_COUNTS, ids=lambda job: job.__name__)
def test_landed_file_count_scales_with_tasks_not_destinations(
    spark, many_destinations, job
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_lake_dirs = set(checkpoint_dir.glob("lake-*"))
    assert job(spark, many_destinations).count() == JOBS_AND_ROW_COUNTS[job]
    (lake_dir,) = set(checkpoint_dir.glob("lake-*")) - existing_lake_dirs
    files = get_file_mtimes(lake_dir / "landing", "part-*")
    files_per_feed_and_date = Counter(Path(file).parent.parent for file in files)
    assert (
        max(files_per_feed_and_date.values())
        <= 2 * get_shuffle_partitions(spark)
        < DESTINATIONS_PER_FEED
    )
