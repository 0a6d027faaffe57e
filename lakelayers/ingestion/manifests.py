"""Endpoint manifests: JSON arrays that map each request URL to a landing zone destination.

[{"source_name": "city", "base_url": "https://data.example", "relative_url": "/v1/trips",
  "destination": {"container": "raw", "path": "trips/city", "file_name": "data.json"}}]
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayers.errors import ManifestError
from lakelayers.filesystem import Location
from lakelayers.functions.json import array_elements
from lakelayers.operators.merge import join_aggregate
from lakelayers.scratch import materialize
from lakelayers.sources.files import read_files
from lakelayers.sources.landing import DESTINATION_COLUMNS

_ENTRY_SCHEMA = """
    entry_no BIGINT, source_name STRING, base_url STRING, relative_url STRING,
    destination STRUCT<container: STRING, path: STRING, file_name: STRING>
"""

_ENTRY_FIELDS = (
    "source_name",
    "base_url",
    "relative_url",
    "container",
    *DESTINATION_COLUMNS,
)

_FILE_LEVEL_POS = 0


def is_complete() -> Column:
    """Return whether an entry has a base URL, relative URL, path and file name. Never null."""
    return _all_non_empty("base_url", "relative_url", *DESTINATION_COLUMNS)


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Flatten the `destination` struct of manifest entries into top-level columns."""
    return entries.select("*", "destination.*").drop("destination")


def read_manifest_files(location: Location) -> DataFrame:
    """Read a manifest file, or all files under a directory, as `file_path` and `content`."""
    if not location.exists() or not location.size():
        raise ManifestError(f"{location} is missing or blank")
    # Skip the empty _SUCCESS marker that Spark writes to its output directories.
    is_marker = F.col("file_path").rlike("(^|/)_SUCCESS$") & F.col(
        "content"
    ).eqNullSafe("")
    return read_files(location).where(~is_marker)


def scan_manifests(directory: Location) -> DataFrame:
    """Return all manifest entries under a directory, keyed by `file_path` and 1-based `entry_pos`.

    Files that are not well-formed JSON arrays are skipped.
    """
    entries = _entries(read_files(directory)).where(
        F.col("entry_pos") != _FILE_LEVEL_POS
    )
    return entries.select("file_path", "entry_pos", *_ENTRY_FIELDS)


def read_manifest(location: Location) -> DataFrame:
    """Read the entries of a deployed manifest, with `entry_no` defining their order.

    `entry_no` defaults to the entry's position in its file, so a manifest split across multiple
    files must set it explicitly. Raises `ManifestError` if a file is unreadable or an `entry_no`
    is duplicated.
    """
    entries = _entries(read_manifest_files(location))
    entries = materialize(
        entries.withColumn("entry_no", F.coalesce("entry_no", "entry_pos"))
    )
    unreadable = entries.where(F.col("entry_pos") == _FILE_LEVEL_POS)
    duplicates = entries.groupBy("entry_no").count().where(F.col("count") > 1)
    errors = unreadable.select(
        F.format_string("%s is not a JSON array", "file_path")
    ).union(
        duplicates.select(
            F.format_string("several entries have the number %d", "entry_no")
        )
    )
    if error := errors.first():
        raise ManifestError(f"{location}: {error[0]}")
    return entries.select("entry_no", *_ENTRY_FIELDS)


def validate_manifests(files: DataFrame) -> DataFrame:
    """Validate manifest files (`file_path`, `content`) and return one row per `problem`.

    The problems are "unreadable_file" (at `entry_pos` 0), "incomplete", "bad_scheme",
    "unsafe_path" and "shared_destination", which is checked across all files.
    """
    entries = materialize(
        _entries(files).select(
            "file_path", "entry_pos", *DESTINATION_COLUMNS, _entry_level_problems()
        )
    )
    counts = (
        entries.where(_all_non_empty(*DESTINATION_COLUMNS))
        .groupBy(*DESTINATION_COLUMNS)
        .count()
    )
    duplicate_destinations = counts.where(F.col("count") > 1).select(
        *DESTINATION_COLUMNS, F.lit("shared_destination").alias("clash")
    )
    problems = F.array_compact(F.array_append("problems", F.col("clash")))
    return join_aggregate(entries, duplicate_destinations, DESTINATION_COLUMNS).select(
        "file_path", "entry_pos", F.explode(problems).alias("problem")
    )


def _entries(files: DataFrame) -> DataFrame:
    """Parse files into one row per entry. An unreadable file yields one row with `entry_pos` 0."""
    indexed_entries = F.transform(
        array_elements(F.col("content")),
        lambda text, index: F.struct(
            (index + 1).alias("entry_pos"),
            F.from_json(text, _ENTRY_SCHEMA).alias("entry"),
        ),
    )
    unreadable = F.struct(
        F.lit(_FILE_LEVEL_POS).alias("entry_pos"), F.lit(None).alias("entry")
    )
    entries = files.select(
        "file_path", F.inline(F.coalesce(indexed_entries, F.array(unreadable)))
    )
    return flatten_entries(entries.select("file_path", "entry_pos", "entry.*"))


def _entry_level_problems() -> Column:
    """Return an array of row-level validation problems, with null for each check that passes."""

    def is_unsafe_path(col_name: str) -> Column:
        return F.col(col_name).startswith("/") | F.array_contains(
            F.split(col_name, "/"), ".."
        )

    is_entry = F.col("entry_pos") != _FILE_LEVEL_POS
    has_http_scheme = F.col("base_url").rlike("(?i)^https?://")
    return F.array(
        F.when(~is_entry, "unreadable_file"),
        F.when(is_entry & ~is_complete(), "incomplete"),
        F.when(_all_non_empty("base_url") & ~has_http_scheme, "bad_scheme"),
        F.when(is_unsafe_path("path") | is_unsafe_path("file_name"), "unsafe_path"),
    ).alias("problems")


def _all_non_empty(*col_names: str) -> Column:
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL AND {name} != ''" for name in col_names)
    )
