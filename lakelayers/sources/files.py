"""Escape file names and read text files recursively, including hidden ones."""

from __future__ import annotations

import hashlib
import uuid
from urllib.parse import quote

import pyarrow
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayers.filesystem import Location
from lakelayers.functions.json import decode_utf8

_MAX_NAME_LENGTH = 200

# Matches the relative paths that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_(/|$)"


def safe_name(name: str) -> str:
    """Escape `name` as a single path segment that Spark can read. Distinct names stay distinct.

    Ordinary names are unchanged. Slashes, glob characters and a leading "." or "_" are
    percent-encoded, which prevents path traversal and names that readers treat as hidden.
    """
    escaped = quote(name, safe=" =") or "%"
    if escaped[0] in "._":
        escaped = f"%{ord(escaped[0]):02X}{escaped[1:]}"
    if len(escaped) > _MAX_NAME_LENGTH:
        digest = hashlib.sha256(name.encode()).hexdigest()
        escaped = f"{escaped[: _MAX_NAME_LENGTH - len(digest)]}%%{digest}"
    return escaped


def read_files(location: Location) -> DataFrame:
    """Return the relative `file_path` and UTF-8 `content` of each file at or below `location`.

    The content is null if it is not valid UTF-8. Unlike Spark's readers, this includes empty files,
    and files and folders whose names start with "." or "_". All files are read on the executors.
    """
    spark = location.spark
    folder = location.parent if location.is_file() else location
    paths = location.files_relative_to(folder)
    is_hidden = pyarrow.compute.match_substring_regex(paths, _HIDDEN_PATH_PATTERN)

    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    file_path = F.substr("path", F.lit(len(folder.qualified()) + 2))
    files_df = reader.load(location.path).select(
        file_path.alias("file_path"), "content"
    )
    if hidden_paths := paths.filter(is_hidden).to_pylist():
        visible_df = files_df.where(~F.col("file_path").rlike(_HIDDEN_PATH_PATTERN))
        files_df = visible_df.union(_read_via_mount_table(folder, hidden_paths))

    paths_df = spark.createDataFrame(pyarrow.table({"file_path": paths}))
    empty_files_df = paths_df.join(files_df, "file_path", "left_anti").withColumn(
        "content", F.lit("")
    )
    return files_df.withColumn("content", decode_utf8(F.col("content"))).union(
        empty_files_df
    )


def _read_via_mount_table(folder: Location, paths: list[str]) -> DataFrame:
    """Read files through a Hadoop ViewFS mount table, using hex-encoded paths as aliases."""
    table, root = uuid.uuid4().hex, folder.qualified()
    targets = {
        path.encode().hex(): quote(f"{root}/{path}", safe="/:@") for path in paths
    }
    mounts = {
        f"fs.viewfs.mounttable.{table}.link./{alias}": uri
        for alias, uri in targets.items()
    }
    reader = folder.spark.read.format("binaryFile").options(**mounts)
    files_df = reader.load([f"viewfs://{table}/{alias}" for alias in targets])
    file_path = F.unhex(F.substring_index("path", "/", -1)).cast("string")
    return files_df.select(file_path.alias("file_path"), "content")
