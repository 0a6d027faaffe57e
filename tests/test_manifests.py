"""Tests for reading and validating manifests. The malformed files are synthetic."""

import json

import pytest

from lakelayers import Location, ManifestError, read_manifest
from lakelayers.ingestion.manifests import (
    read_manifest_files,
    scan_manifests,
    validate_manifests,
)
from tests.support import collect_sorted_rows


def make_entry(path="trips", file_name="a.json", base_url="https://api.example"):
    destination = {"path": path, "file_name": file_name}
    return {"base_url": base_url, "relative_url": "/v1", "destination": destination}


def make_folder(spark, folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            content if isinstance(content, str) else json.dumps(content)
        )
    return Location(spark, folder)


def test_scan_reads_nested_folders_and_skips_unreadable_files(spark, tmp_path):
    malformed_entries = [
        {"source_name": {"b": 1, "a": 2}, "Base_url": "x"},
        json.dumps(make_entry()),
        None,
    ]
    files = {
        "env=dev/a b.json": json.dumps([make_entry(), *malformed_entries], indent=2),
        "cut.json": '[{"source_name": "x"}, {',
        "object.json": make_entry(),
        "none.json": [],
        "blank.json": "",
    }
    entries_df = scan_manifests(make_folder(spark, tmp_path, files))
    assert collect_sorted_rows(entries_df.select("file_path").distinct()) == [
        ("env=dev/a b.json",)
    ]
    assert collect_sorted_rows(
        entries_df.select("entry_pos", "source_name", "base_url", "path")
    ) == [
        (1, None, "https://api.example", "trips"),
        (2, '{"b":1,"a":2}', None, None),
        (3, None, None, None),
        (4, None, None, None),
    ]


def test_manifests_with_hidden_or_special_names_are_read(spark, tmp_path):
    names = [
        "_shared/a.json",
        "team/_b.json",
        "team/ok.json",
        ".x/_ y/.50%.json",
        "_k=v/[c].json",
    ]
    files = {name: [make_entry(f"../{name}")] for name in names}
    folder = make_folder(
        spark, tmp_path, files | {"team/_emptied.json": "", "_SUCCESS": ""}
    )
    entries_df = scan_manifests(folder).select("file_path", "path")
    assert collect_sorted_rows(entries_df) == [
        (name, f"../{name}") for name in sorted(names)
    ]
    expected = [("team/_emptied.json", 0, "unreadable_file")]
    expected += [(name, 1, "unsafe_path") for name in names]
    assert collect_sorted_rows(
        validate_manifests(read_manifest_files(folder))
    ) == sorted(expected)
    assert read_manifest(folder / "team/_b.json").count() == 1


def test_read_manifest_numbers_entries_in_order(spark, tmp_path):
    folder = make_folder(
        spark, tmp_path, {"manifest.json": [make_entry("first"), make_entry("second")]}
    )
    entries_df = read_manifest(folder / "manifest.json")
    assert collect_sorted_rows(entries_df.select("entry_no", "path")) == [
        (1, "first"),
        (2, "second"),
    ]


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        ({"a.json": "[{"}, "a.json is not a JSON array"),
        (
            {"a.json": [make_entry()], "b.json": [make_entry()]},
            "several entries have the number 1",
        ),
        (
            {"a.json": [], "_SUCCESS": "", "b/c.json": ""},
            ": b/c.json is not a JSON array",
        ),
        ({"a.json": ""}, "missing or blank"),
        ({}, "missing or blank"),
    ],
)
def test_invalid_manifest_is_rejected(spark, tmp_path, files, complaint):
    with pytest.raises(ManifestError, match=complaint):
        read_manifest(make_folder(spark, tmp_path / "manifest", files))


def test_validation_reports_all_errors_per_entry(spark):
    files = {
        "a": [
            make_entry(),
            make_entry("a..b", base_url="HTTP://x"),
            make_entry("x/../y", "", "ftp://x"),
        ],
        "b": [make_entry(), make_entry("x/../y", ""), make_entry(file_name="/etc")],
        "c": {},
    }
    rows = [(name, json.dumps(content)) for name, content in files.items()]
    errors_df = validate_manifests(
        spark.createDataFrame(rows, "file_path STRING, content STRING")
    )
    assert collect_sorted_rows(errors_df) == [
        ("a", 1, "shared_destination"),
        ("a", 3, "bad_scheme"),
        ("a", 3, "incomplete"),
        ("a", 3, "unsafe_path"),
        ("b", 1, "shared_destination"),
        ("b", 2, "incomplete"),
        ("b", 2, "unsafe_path"),
        ("b", 3, "unsafe_path"),
        ("c", 0, "unreadable_file"),
    ]
