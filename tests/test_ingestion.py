"""Tests for manifest-driven ingestion. The endpoints and malformed responses are synthetic."""

import uuid
from pathlib import Path

import pytest

from lakelayers import (
    HttpTransport,
    Ingestion,
    LakeError,
    RecordedTransport,
    StaleLayerError,
    backfill,
    refresh,
)
from lakelayers.ingestion.health import stale_destinations
from lakelayers.ingestion.http import Response
from lakelayers.ingestion.paging import fetch_pages, summarize_listings
from lakelayers.ingestion.runs import plan_requests
from tests.samples import (
    DAY_1,
    DAY_2,
    RESPONSE_SCHEMA,
    make_fares_product,
    make_response,
)
from tests.support import get_file_mtimes, collect_sorted_rows

ENTRY_SCHEMA = """
    entry_no BIGINT, source_name STRING, base_url STRING, relative_url STRING, path STRING,
    file_name STRING
"""


def recording(spark, *responses):
    return RecordedTransport.of(spark.createDataFrame(list(responses), RESPONSE_SCHEMA))


def canned_http(spark, *responses):
    """Return a stubbed HTTP transport that serves the same responses as `recording` on executors."""
    responses_by_request = {
        (url, attempt): Response(status, elapsed_ms, body, next_url)
        for url, body, _, attempt, status, elapsed_ms, next_url in responses
    }
    attempts = {}

    def send(url, timeout_seconds):
        attempts[url] = attempts.get(url, 0) + 1
        return responses_by_request.get((url, attempts[url]), Response(None, 1))

    return HttpTransport(request_interval_seconds=0, retry_pause_seconds=0, send=send)


def manifest(spark, relative_urls, file_names=None):
    """Build a manifest with entries numbered from 1. File names default to the relative URLs."""
    entries = enumerate(zip(relative_urls, file_names or relative_urls), start=1)
    rows = [
        (entry_no, "city", "/", url, "trips", file_name)
        for entry_no, (url, file_name) in entries
    ]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


def make_ingestion(lake, transport, **options):
    return Ingestion(transport, lake.landing_zone(), lake.status_table(), **options)


def collect_statuses(ingestion, *columns):
    return [
        row[1:]
        for row in collect_sorted_rows(
            ingestion.status_table.read().select("entry_no", *columns)
        )
    ]


def collect_landed_rows(ingestion):
    return collect_sorted_rows(
        ingestion.zone.contents().select("file_name", "run_date", "entry_no", "records")
    )


def test_records_status_for_every_entry_and_lands_only_successes(spark, lake):
    transport = recording(
        spark,
        make_response("array", '[{"a": 1}, {"a": 1}, 7, null]', elapsed_ms=100_000),
        make_response("object", " {} ", status=299),
        make_response("broken", "[]", status=None, elapsed_ms=100_001),
        make_response("slow", "[]", status=500, elapsed_ms=100_001),
        make_response("moved", "[]", status=300),
        make_response("cut", '[{"a": 1}, {"a"'),
        make_response("trailing", "[1] [2]"),
        make_response("scalar", '"[]"'),
        make_response("nothing", None),
    )
    expected = {
        "array": ("ok", 4),
        "object": ("ok", 1),
        "": ("invalid", None),
        None: ("invalid", None),
        "unknown": ("no_answer", None),
        "broken": ("no_answer", None),
        "slow": ("timeout", None),
        "moved": ("http_error", None),
        **dict.fromkeys(["cut", "trailing", "scalar", "nothing"], ("bad_body", None)),
    }
    ingestion = make_ingestion(lake, transport)
    ingestion.run(manifest(spark, list(expected)), DAY_1)
    assert collect_statuses(ingestion, "status", "records") == list(expected.values())
    assert collect_landed_rows(ingestion) == [
        ("array", DAY_1, 1, 4),
        ("object", DAY_1, 2, 1),
    ]


def test_destination_is_overwritten_on_success_and_preserved_on_failure(spark, lake):
    day_1_responses = [make_response(name, "[1, 2]") for name in "abc"]
    transport = recording(
        spark,
        *day_1_responses,
        make_response("a", "[]", DAY_2),
        make_response("b", "[3]", DAY_2),
    )
    manifest_df = manifest(spark, "acbc", ["emptied", "failing", "shared", "shared"])
    ingestion = make_ingestion(lake, transport)
    ingestion.run(manifest_df, DAY_1)
    assert collect_landed_rows(ingestion)[-1] == ("shared", DAY_1, 4, 2)
    for _ in range(2):
        ingestion.run(manifest_df, DAY_2)
    expected = [
        ("emptied", DAY_2, 1, 0),
        ("failing", DAY_1, 2, 2),
        ("shared", DAY_2, 3, 1),
    ]
    assert collect_landed_rows(ingestion) == expected
    assert collect_statuses(ingestion, "run_date") == [(DAY_1,), (DAY_2,)] * 4
    stale_df = stale_destinations(ingestion.status_table.read())
    assert collect_sorted_rows(stale_df) == [
        ("trips", "failing", DAY_1, DAY_2, "no_answer")
    ]


def test_retries_stop_at_first_success_or_max_attempts(spark, lake):
    transport = recording(
        spark,
        make_response("recovers", "[1]", attempt=2),
        make_response("recovers", "[1, 2]", attempt=3),
        make_response("falls silent", "{}", status=500),
        make_response("too late", "{}", attempt=3, status=500),
        make_response("too late", "{}", attempt=4),
    )
    ingestion = make_ingestion(lake, transport, retries=2)
    ingestion.run(manifest(spark, ["recovers", "falls silent", "too late"]), DAY_1)
    expected = [(2, "ok"), (3, "no_answer"), (3, "http_error")]
    assert collect_statuses(ingestion, "attempts", "status") == expected
    assert collect_landed_rows(ingestion) == [("recovers", DAY_1, 1, 1)]


def test_restart_retries_only_failures_and_respects_manifest_order(spark, lake):
    transport = recording(
        spark,
        make_response("g", "[1]"),
        make_response("g", "[1, 2, 3]", attempt=2),
        make_response("f", "[1, 2]", attempt=2),
    )
    ingestion = make_ingestion(lake, transport)
    ingestion.run(
        manifest(spark, "fggfx", ["kept", "kept", "taken", "taken", "never"]), DAY_1
    )
    mtimes_before = get_file_mtimes(ingestion.zone.root, "*kept/*")
    ingestion.restart(DAY_1)
    assert collect_statuses(ingestion, "attempts") == [(2,), (1,), (1,), (2,), (2,)]
    assert collect_landed_rows(ingestion) == [
        ("kept", DAY_1, 2, 1),
        ("taken", DAY_1, 4, 2),
    ]
    assert get_file_mtimes(ingestion.zone.root, "*kept/*") == mtimes_before != {}
    with pytest.raises(LakeError, match="no run"):
        ingestion.restart(DAY_2)


@pytest.mark.parametrize("transport", [recording, canned_http])
def test_pagination_fetches_all_pages_and_lands_only_complete_listings(
    spark, lake, transport
):
    stub_transport = transport(
        spark,
        make_response("a", "[1, 2]", next_page="a2"),
        make_response("a2", "[]", next_page="a3"),
        make_response("a3", "[3]"),
        make_response("b", "[4]", next_page="b2"),
        make_response("b2", "[5]", next_page="b"),
        make_response("c", "[6]", next_page="gone"),
    )
    manifest_df = manifest(spark, "abcd")
    requests_df = plan_requests(manifest_df, DAY_1)
    listings_df = summarize_listings(
        requests_df, fetch_pages(requests_df, stub_transport)
    )
    assert collect_sorted_rows(
        listings_df.select("entry_no", "pages", "records", "stop_reason", "last_url")
    ) == [
        (1, 3, 3, "end", "/a3"),
        (2, 2, 2, "loop", "/b2"),
        (3, 1, 1, "failed", "/gone"),
        (4, 0, 0, "failed", "/d"),
    ]
    ingestion = make_ingestion(lake, stub_transport, follow_pages=True)
    ingestion.run(manifest_df, DAY_1)
    records_df = (
        ingestion.zone.feed().read().selectExpr("file_name", "position", "int(record)")
    )
    assert collect_sorted_rows(records_df) == [
        ("a", 1, 1),
        ("a", 2, 2),
        ("a", 3, 3),
        ("b", 1, 4),
        ("b", 2, 5),
    ]


@pytest.mark.parametrize("transport", [recording, canned_http])
def test_retry_limit_applies_per_page(spark, lake, transport):
    stub_transport = transport(
        spark,
        make_response("a", "[1]", next_page="a2"),
        make_response("a2", "[NaN]", next_page="elsewhere"),
        make_response("a2", '{"n": 2}', attempt=2, next_page="a3"),
        make_response("a3", "[3]", attempt=2),
    )
    ingestion = make_ingestion(lake, stub_transport, retries=1, follow_pages=True)
    ingestion.run(manifest(spark, "a"), DAY_1)
    assert collect_statuses(ingestion, "attempts", "status", "records") == [
        (2, "ok", 3)
    ]
    assert collect_sorted_rows(ingestion.zone.feed().read().select("position")) == [
        (1,),
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(
    ("transport", "most_jobs"), [(recording, 100), (canned_http, 10)]
)
def test_long_pagination_cycle_runs_far_fewer_spark_jobs_than_pages(
    spark, transport, most_jobs
):
    links = {page: page + 1 for page in range(1, 1000)} | {1000: 400}
    pages = (
        make_response(f"p{page}", "[1, 2]", next_page=f"p{next_page}")
        for page, next_page in links.items()
    )
    requests_df = plan_requests(manifest(spark, ["p1"]), DAY_1)
    stub_transport = transport(spark, *pages)
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "paging")
    try:
        (listing,) = summarize_listings(
            requests_df, fetch_pages(requests_df, stub_transport)
        ).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert listing[-4:] == (1000, 2000, "loop", "/p1000")
    assert 0 < len(sc.statusTracker().getJobIdsForGroup(job_group)) <= most_jobs


def test_executors_deduplicate_urls_and_retry_only_failures(spark, lake, tmp_path):
    log_path = tmp_path / "requests.log"

    def send(url, timeout_seconds):
        with log_path.open("a") as log_file:
            log_file.write(f"{url} within {timeout_seconds:.0f}\n")
        should_fail = url == "/b" and log_path.read_text().count(url) == 1
        return Response(503 if should_fail else 200, 5, "[1]")

    transport = HttpTransport(retry_pause_seconds=0, parallel_requests=2, send=send)
    ingestion = make_ingestion(lake, transport, retries=2)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    ingestion.run(manifest(spark, "aab", "xyz"), DAY_1)
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert sorted(log_path.read_text().splitlines()) == [
        "/a within 100",
        *["/b within 100"] * 2,
    ]
    assert collect_statuses(ingestion, "attempts", "status") == [
        (1, "ok"),
        (1, "ok"),
        (2, "ok"),
    ]
    assert len(collect_landed_rows(ingestion)) == 3


@pytest.mark.parametrize("follow_pages", [False, True])
def test_empty_manifest_writes_no_rows(spark, lake, follow_pages):
    ingestion = make_ingestion(lake, recording(spark), follow_pages=follow_pages)
    ingestion.run(manifest(spark, []), DAY_1)
    assert (collect_landed_rows(ingestion), collect_statuses(ingestion)) == ([], [])


@pytest.fixture
def two_days_of_fares(spark):
    day_1_body = '[{"vendor": "a", "fare": 1}]'
    day_2_body = '{"vendor": "b", "fare": 2}'
    return recording(
        spark, make_response("a", day_1_body), make_response("a", day_2_body, DAY_2)
    )


def make_landing_product(snapshot):
    source = {"topic": None, "landing": "trips", "snapshot": snapshot}
    return make_fares_product(source=source, gold={"aggregation": {"window": None}})


def test_product_reads_each_dated_file_once(spark, lake, two_days_of_fares):
    ingestion = Ingestion(two_days_of_fares, lake.landing_zone(dated=True))
    for dates in ([DAY_1], [DAY_1, DAY_2]):
        ingestion.run(manifest(spark, "a", ["a.json"]), *dates)
        refresh(make_landing_product(snapshot=False), lake)
    assert get_file_mtimes(
        ingestion.zone.root, "year=2024/month=05/day=02/destination=trips%2Fa.json/*"
    )
    assert collect_sorted_rows(lake.table("gold.fares").read()) == [
        ("a", 1, 1.0),
        ("b", 1, 2.0),
    ]


@pytest.fixture
def restartable(spark, lake):
    """Ingest one day so that a restart overwrites one file, empties another and adds a third."""
    transport = recording(
        spark,
        make_response("o", '[{"vendor": "old", "fare": 1}]'),
        make_response("n", '[{"vendor": "new", "fare": 2}]', attempt=2),
        make_response("e", "[]", attempt=2),
    )
    ingestion = Ingestion(transport, lake.landing_zone(dated=True), lake.status_table())
    ingestion.run(
        manifest(spark, "onoen", ["a b", "a b", "emptied", "emptied", "added"]), DAY_1
    )
    return ingestion


def test_replacing_processed_file_requires_rebuild(lake, restartable):
    product = make_landing_product(snapshot=False)
    refresh(product, lake)
    restartable.restart(DAY_1)
    with pytest.raises(StaleLayerError, match="which was replaced"):
        refresh(product, lake)
    refresh(product, lake, rebuild=True)
    for table in ("bronze.trips", "silver.trips"):
        assert (
            collect_sorted_rows(lake.table(table).read().select("vendor"))
            == [("new",)] * 2
        )
    assert collect_sorted_rows(lake.table("gold.fares").read()) == [("new", 2, 4.0)]
    assert refresh(product, lake) == []


def test_replacing_unprocessed_file_does_not_require_rebuild(
    spark, lake, two_days_of_fares
):
    product = make_landing_product(snapshot=False)
    zone = lake.landing_zone(dated=True)
    Ingestion(two_days_of_fares, zone).run(manifest(spark, "a"), DAY_1)
    refresh(product, lake)
    for transport in (
        recording(spark, make_response("a", "[{}]", DAY_2)),
        two_days_of_fares,
    ):
        Ingestion(transport, zone).run(manifest(spark, "a"), DAY_2)
    refresh(product, lake)
    assert collect_sorted_rows(lake.table("bronze.trips").read().select("vendor")) == [
        ("a",),
        ("b",),
    ]


def test_snapshot_product_contains_only_latest_snapshot(spark, lake, two_days_of_fares):
    product = make_landing_product(snapshot=True)
    for day in (DAY_1, DAY_2):
        Ingestion(two_days_of_fares, lake.landing_zone()).run(manifest(spark, "a"), day)
        backfill(product, lake)
    assert collect_sorted_rows(lake.table("gold.fares").read()) == [("b", 1, 2.0)]
    with pytest.raises(LakeError, match="cannot be streamed"):
        refresh(product, lake)
