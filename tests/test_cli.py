"""Tests for the CLI, run in-process with the test Spark session."""

import json

import pytest

from lakelayers import HttpTransport, LakeError
from lakelayers.cli import PASSWORD_ENV_VAR, USERNAME_ENV_VAR, main
from tests.samples import (
    DAY_1,
    FARES_YAML,
    RESPONSE_SCHEMA,
    make_response,
    send,
    make_trip,
)
from tests.support import get_file_mtimes, collect_sorted_rows


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and captured output."""

    def run_command(*args):
        return main(list(map(str, args))), "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def definitions(tmp_path):
    definitions_dir = tmp_path / "definitions"
    definitions_dir.mkdir()
    (definitions_dir / "fares.yml").write_text(FARES_YAML)
    return definitions_dir


def test_check_prints_schemas_without_writing_tables(run, definitions, lake):
    send(lake)
    exit_code, output = run("check", definitions, "fares", "--lake", lake.root)
    assert (
        exit_code == 0
        and "silver.trips: struct<vendor:string,picked_up:timestamp," in output
    )
    assert list(lake.location.names()) == ["topics"]


def test_stepwise_refresh_loads_published_rows_into_gold(
    spark, run, definitions, lake, tmp_path
):
    archive_path = str(tmp_path / "archive")
    spark.createDataFrame(
        [make_trip("a", "10:00", 1), make_trip("a", "10:05", 2)]
    ).write.parquet(archive_path)
    run(
        "publish",
        "archive",
        "trips",
        "--external-table",
        "archive",
        archive_path,
        "--lake",
        lake.root,
    )
    for step in ("bronze", "silver", "gold"):
        result = run(
            "refresh", definitions, "fares", "--step", step, "--lake", lake.root
        )
    assert result == (0, "gold.fares, batch 0: read 2, wrote 1\n")
    assert collect_sorted_rows(lake.table("gold.fares").read().drop("window")) == [
        ("a", 2, 3.0)
    ]


def test_refresh_all_isolates_product_failures(run, definitions, lake):
    def write_definition(name, old, new):
        yaml_text = (
            FARES_YAML.replace(".trips", f".{name}")
            .replace("fares", name)
            .replace(old, new)
        )
        (definitions / f"{name}.yml").write_text(yaml_text)

    write_definition("a_crashing", "fare > 0", "int(vendor) > 0")
    write_definition("b_monthly", "10 minutes", "1 month")
    write_definition("c_misnamed", "product_name: c", "product_name: C")
    send(lake, make_trip("a", "10:00", 1))
    exit_code, output = run("refresh-all", definitions, "--lake", lake.root)
    statuses = [line.split(": ")[1] for line in output.splitlines() if ".yml: " in line]
    assert (exit_code, statuses) == (1, ["failed", "invalid", "not_found", "ok"])
    assert sorted((lake.location / "tables/bronze").names()) == ["a_crashing", "trips"]


def test_known_error_prints_one_line_and_exits_nonzero(
    run, definitions, lake, monkeypatch
):
    unknown_product_result = run("backfill", definitions, "other", "--lake", lake.root)
    assert unknown_product_result == (1, "error: there is no other.yml\n")
    # Set a dummy username and leave the password unset.
    monkeypatch.setenv(USERNAME_ENV_VAR, "reader")
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    exit_code, output = run(
        "check", definitions, "fares", "--lake", lake.root, "--kafka", "example:1"
    )
    assert exit_code == 1 and PASSWORD_ENV_VAR in output


def test_ingest_fails_until_restart_completes_all_requests(spark, run, lake, tmp_path):
    manifest_path = tmp_path / "manifest.json"
    recording_path = str(tmp_path / "recording")
    destination = {"path": "trips", "file_name": "a.json"}
    entry = {"base_url": "/", "relative_url": "a", "destination": destination}
    manifest_path.write_text(json.dumps([entry]))
    responses_df = spark.createDataFrame(
        [make_response("a", "{}", attempt=2)], RESPONSE_SCHEMA
    )
    responses_df.write.parquet(recording_path)

    ingest_args = (
        "ingest",
        manifest_path,
        "--lake",
        lake.root,
        "--recording",
        recording_path,
        "--date",
        DAY_1,
    )
    assert run(*ingest_args, "--dated") == (1, "no_answer: 1\n")
    assert run(*ingest_args, "--dated", "--restart") == (0, "ok: 1\n")
    (file_path,) = get_file_mtimes(lake.location / "landing/dated")
    assert file_path.startswith(
        "feed=trips/year=2024/month=05/day=01/destination=trips%2Fa.json/"
    )
    assert run("validate", manifest_path) == (1, "manifest.json, entry 1: bad_scheme\n")


def test_packed_ingest_writes_multiple_destinations_to_one_file(
    spark, run, lake, tmp_path
):
    manifest_path = tmp_path / "manifest.json"
    recording_path = str(tmp_path / "recording")
    destinations = ({"path": "trips", "file_name": name} for name in "xy")
    entries = [
        {"base_url": "/", "relative_url": "a", "destination": destination}
        for destination in destinations
    ]
    manifest_path.write_text(json.dumps(entries))
    spark.createDataFrame([make_response("a", "{}")], RESPONSE_SCHEMA).write.parquet(
        recording_path
    )

    ingest_args = (
        "ingest",
        manifest_path,
        "--lake",
        lake.root,
        "--recording",
        recording_path,
        "--date",
        DAY_1,
    )
    assert run(*ingest_args, "--packed") == (0, "ok: 2\n")
    (file_path,) = get_file_mtimes(lake.location / "landing/current", "part-*")
    assert file_path.startswith("feed=trips/pack=all/")


def test_validate_truncates_output_and_writes_full_report(spark, run, tmp_path):
    manifest_path = tmp_path / "manifest.json"
    report_path = str(tmp_path / "report")
    manifest_path.write_text(json.dumps([{}] * 3))
    result = run("validate", manifest_path, "--show", 1, "--report", report_path)
    assert result == (1, "manifest.json, entry 1: incomplete\nand 2 more\n")
    assert spark.read.parquet(report_path).count() == 3


def test_passes_request_interval_and_retry_delay_to_transport(
    run, lake, tmp_path, monkeypatch
):
    def raise_with_delay_settings(transport, *_):
        raise LakeError(
            f"{transport.request_interval_seconds}, {transport.retry_pause_seconds}"
        )

    monkeypatch.setattr(HttpTransport, "answer", raise_with_delay_settings)
    (tmp_path / "manifest.json").write_text("[]")
    ingest_args = "ingest", tmp_path / "manifest.json", "--lake", lake.root
    assert run(*ingest_args) == (1, "error: 0.01, 30.0\n")
    assert run(*ingest_args, "--request-interval", 2, "--retry-pause", 3) == (
        1,
        "error: 2.0, 3.0\n",
    )
