"""The landing zone: REST responses stored as JSON, in a folder per destination or in shared packs.

    feed=trips/year=2024/month=05/day=01/destination=trips%2Fnorth%2Fa.json/part-<id>.txt
    feed=trips/year=2024/month=05/day=01/pack=<id>/part-<id>.txt

The feed is the first segment of the destination path. Only dated zones are partitioned by date.
Each file has one line per response or page, containing the raw records and their provenance:

    {"run_date":"2024-05-01","path":"trips/north","file_name":"a.json","entry_no":7,"digest":42,
     "records_before":0,"records":[{...}, {...}]}

Files can be written through Spark, so a zone can use any storage the session is configured for.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, DataType, StringType, StructType, VariantType

from lakelayers.errors import LakeError
from lakelayers.filesystem import Location
from lakelayers.functions.json import parse_strict
from lakelayers.scratch import materialize, temporary_scratch
from lakelayers.sources.feeds import MAX_FILE_AGE_OPTIONS
from lakelayers.sources.mounts import write_new_partitions, read_partitions

DESTINATION_COLUMNS = ("path", "file_name")

_ORIGIN_TYPES = {
    "run_date": "date",
    "path": "string",
    "file_name": "string",
    "entry_no": "long",
}
_HEADER_TYPES = _ORIGIN_TYPES | {"digest": "long", "records_before": "long"}
PROVENANCE_COLUMNS = (*_ORIGIN_TYPES, "position")

_DATE_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}

# Names valid on any file system. Others are sanitized, truncated and hash-suffixed for uniqueness.
_SAFE_NAME_PATTERN = r"[A-Za-z0-9._/-]{0,79}[A-Za-z0-9]"
_UNSAFE_CHAR_PATTERN = r"[^A-Za-z0-9.-]"
_MAX_NAME_HINT_LENGTH = 40

_PACKED_MARKER = "_packed"
_SINGLE_PACK_NAME = "all"


class LandingZone:
    """A folder of landed responses.

    In an undated zone, a response overwrites the previous one at its destination. In a dated zone,
    it only overwrites the one with the same run date.

    Spark commits, lists and tracks files individually on the driver, so a folder per destination
    only suits small manifests. In a `packed` zone, each task writes one file per feed and date,
    regardless of the number of destinations. The layout is transparent to readers.

    A `direct` zone scales the folder-per-destination layout to large manifests. Tasks create new
    folders and read existing ones directly, and Spark only commits overwrites. This requires a
    mounted file system: the option has no effect on other storage or in a packed zone.
    """

    def __init__(
        self,
        root: Location,
        dated: bool = False,
        packed: bool = False,
        direct: bool = False,
    ):
        self.root = root
        self.dated = dated
        self.packed = packed
        self.direct = direct and not packed and root.mount_path() is not None

    @property
    def file_key(self) -> tuple[str, ...]:
        """The key columns that determine where a response is written."""
        return ("run_date", *DESTINATION_COLUMNS) if self.dated else DESTINATION_COLUMNS

    @temporary_scratch()
    def land(self, pages_df: DataFrame) -> None:
        """Overwrite each destination in `pages_df` without parsing the response bodies.

        Each row has a run_date, path, file_name and entry_no, the `digest` of the whole response
        and a `body` that is a well-formed JSON array or object. A paginated response has one row
        per page, with the page's record offset in `records_before`.
        """
        self._keep_to_one_layout()
        if "records_before" not in pages_df.columns:
            pages_df = pages_df.withColumn("records_before", F.lit(0))
        date_cols = {
            name: F.date_format("run_date", fmt)
            for name, fmt in _DATE_PARTITION_FORMATS.items()
        }
        partition_cols = {
            "feed": _feed_folder_column(),
            **(date_cols if self.dated else {}),
        }
        lines_df = pages_df.select(
            "run_date", *DESTINATION_COLUMNS, _serialize_line().alias("line")
        )
        if self.packed:
            lines_df, partition_cols["pack"] = self._whole_packs(lines_df), F.col(
                "pack"
            )
        else:
            # URL-encode the file name so that ("a", "b/c") and ("a/b", "c") do not collide.
            destination = F.concat_ws("/", "path", F.url_encode("file_name"))
            partition_cols["destination"] = _sanitize_folder_name(destination)
        lines_df = lines_df.select(
            "line", *(col.alias(name) for name, col in partition_cols.items())
        )
        if self.direct:
            lines_df = write_new_partitions(lines_df, self.root)
        writer = lines_df.write.partitionBy(*partition_cols).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(self.root.path)

    def without_landed(
        self, responses_df: DataFrame, run_dates: Sequence[date]
    ) -> DataFrame:
        """Filter out responses that already exist in a dated zone with the same `digest`.

        This avoids rewriting their files and invalidating the products that have read them.
        """
        if not self.dated:
            return responses_df
        date_globs = (
            f"feed=*/{_format_date_partition(run_date)}" for run_date in run_dates
        )
        if not (
            matched_globs := [
                glob for glob in date_globs if (self.root / glob).matches_any()
            ]
        ):
            return responses_df
        headers_df = self._lines(matched_globs).select(_parse_header())
        return responses_df.join(headers_df, [*_ORIGIN_TYPES, "digest"], "left_anti")

    def feed(
        self,
        path: str | None = None,
        record_type: DataType | None = None,
        stream_options: Mapping[str, str] | None = None,
    ) -> LandedRecords:
        """Return a feed of the records at or below a destination `path`, as variants by default."""
        return LandedRecords(
            self.root, path, record_type or VariantType(), stream_options or {}
        )

    def contents(self) -> DataFrame:
        """Return one row per landed response, with its origin columns and `records` count."""
        self.root.make_folder()
        pages_df = _parse_lines(self._lines(), _build_line_schema(StringType()))
        return pages_df.groupBy(*_ORIGIN_TYPES).agg(
            F.sum(F.array_size("records")).alias("records")
        )

    def _lines(self, date_globs: Sequence[str] = ()) -> DataFrame:
        """Read the zone's lines as `value`, limited to partitions matching any given globs."""
        if not self.direct:
            folders = [(self.root / glob).path for glob in date_globs]
            return _read_text(self.root.spark.read, folders or self.root.path)
        default_glob = "feed=*/year=*/month=*/day=*" if self.dated else "feed=*"
        return read_partitions(
            self.root,
            [f"{glob}/destination=*" for glob in date_globs or [default_glob]],
        )

    def _keep_to_one_layout(self) -> None:
        """Enforce a single layout, since neither layout would overwrite the other's files."""
        marker = self.root / _PACKED_MARKER
        if self.packed == marker.exists():
            return
        if not self.packed:
            raise LakeError(f"{self.root} is packed, so every run must land packed")
        if self.root.has_data():
            raise LakeError(
                f"{self.root} has a folder per destination, so it cannot be packed"
            )
        marker.write_text("")

    def _whole_packs(self, lines_df: DataFrame) -> DataFrame:
        """Assign each new line a `pack`, and add the existing lines to retain in those packs.

        An undated feed has a single pack. In a dated zone, existing destinations keep their pack
        and new ones go to a new pack, so adding destinations never rewrites a consumed file.
        """
        join_keys = list(self.file_key)
        new_pack = F.lit(uuid.uuid4().hex if self.dated else _SINGLE_PACK_NAME)
        if not (folders := self._landed_folders(lines_df)):
            return lines_df.withColumn("pack", new_pack)
        existing_df = _read_landed_lines(self.root.spark.read, folders)
        keys_df = lines_df.select(*join_keys)
        if not self.dated:
            retained_df = existing_df.join(keys_df, join_keys, "left_anti").select(
                *lines_df.columns
            )
            return lines_df.union(retained_df).withColumn("pack", new_pack)

        locations_df = existing_df.select(*join_keys, "folder", "pack")
        replaced_df = materialize(
            locations_df.join(keys_df, join_keys, "left_semi").distinct()
        )
        affected_df = F.broadcast(replaced_df.select("folder").distinct())
        retained_df = existing_df.join(affected_df, "folder", "left_semi").join(
            replaced_df, join_keys, "left_anti"
        )
        assigned_df = lines_df.join(replaced_df.drop("folder"), join_keys, "left")
        assigned_df = assigned_df.withColumn("pack", F.coalesce("pack", new_pack))
        return assigned_df.union(retained_df.select(*assigned_df.columns))

    def _landed_folders(self, lines_df: DataFrame) -> list[str]:
        """Return the existing partition paths for the feeds (and dates, if dated) in `lines_df`."""
        if not self.root.has_data():
            return []
        folders = {
            (
                f"feed={feed}/{_format_date_partition(run_date)}"
                if self.dated
                else f"feed={feed}"
            )
            for feed, run_date in lines_df.select(_feed_folder_column(), "run_date")
            .distinct()
            .collect()
        }
        return [
            (self.root / name).path for name in folders if (self.root / name).exists()
        ]


class LandedRecords:
    """A feed with one row per landed record: the `PROVENANCE_COLUMNS` and the `record`.

    A stream cannot retract rows it has already read, so streaming only suits dated zones.
    """

    def __init__(
        self,
        root: Location,
        path: str | None,
        record_type: DataType,
        stream_options: Mapping[str, str],
    ):
        self._spark = root.spark
        self._folder = root / f"feed={_get_feed_folder_name(path)}" if path else root
        self._path = path
        self._record_type = record_type
        self._stream_options = MAX_FILE_AGE_OPTIONS | dict(stream_options)

    def identity(self) -> str:
        return f"landing {self._path} in {self._folder.qualified()}"

    def exists(self) -> bool:
        """Always return True. A folder with no landed data is treated as an empty feed."""
        return True

    def schema(self) -> StructType:
        return (
            _build_schema(_ORIGIN_TYPES)
            .add("position", "long")
            .add("record", self._record_type)
        )

    def read(self) -> DataFrame:
        return self._records(self._spark.read)

    def read_date(self, run_date: date) -> DataFrame:
        """Read one date partition of a dated zone without listing the files of other dates."""
        partition = (
            self._folder if self._path else self._folder / "feed=*"
        ) / _format_date_partition(run_date)
        if not partition.matches_any():
            return self._spark.createDataFrame([], self.schema())
        return self._records(self._spark.read, partition)

    def read_stream(self) -> DataFrame:
        return self._records(self._spark.readStream.options(**self._stream_options))

    def replaced_file(self, source_log: Location) -> str | None:
        """Return a file in a stream's `source_log` that no longer exists, or None if all exist."""
        if not source_log.has_data():
            return None
        logged_df = (
            self._spark.read.schema("path STRING").json(source_log.path).dropna()
        )
        listing = self._spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        self._folder.make_folder()
        listing = listing.load(self._folder.path).select("_metadata.file_path")
        processed_df, existing_df = (
            paths_df.select(F.substring_index(paths_df[0], "/feed=", -1).alias("file"))
            for paths_df in (logged_df, listing)
        )
        return (
            processed_df.join(existing_df, "file", "left_anti")
            .agg(F.url_decode(F.min("file")))
            .first()[0]
        )

    def _records(
        self, reader: DataFrameReader | DataStreamReader, folder: Location | None = None
    ) -> DataFrame:
        self._folder.make_folder()
        lines_df = _read_text(reader, (folder or self._folder).path)
        pages_df = _parse_lines(lines_df, _build_line_schema(self._record_type))
        if self._path:
            pages_df = pages_df.where(
                F.concat("path", F.lit("/")).startswith(f"{self._path}/")
            )
        records_df = pages_df.select(
            *_HEADER_TYPES, F.posexplode("records").alias("index", "record")
        )
        position = (F.col("records_before") + F.col("index") + 1).alias("position")
        return records_df.select(*_ORIGIN_TYPES, position, "record")


def _serialize_line() -> Column:
    # JSON strings cannot contain raw line breaks, so any in the body are insignificant whitespace.
    body = F.replace(
        F.replace("body", F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")
    )
    is_array = F.col("body").rlike(r"\A\s*+\[")
    records = F.when(is_array, body).otherwise(F.concat(F.lit("["), body, F.lit("]")))
    header = F.rtrim(F.to_json(F.struct(*_HEADER_TYPES)), F.lit("}"))
    return F.concat(header, F.lit(',"records":'), records, F.lit("}"))


def _read_text(
    reader: DataFrameReader | DataStreamReader, folders: str | list[str]
) -> DataFrame:
    return reader.option("recursiveFileLookup", "true").text(folders)


def _parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    return lines_df.select(F.inline(F.array(parse_strict(F.col("value"), schema))))


def _parse_header() -> Column:
    # Quotes in header values are escaped, so the delimiter cannot occur inside a value.
    header = F.concat(F.substring_index("value", ',"records":', 1), F.lit("}"))
    return F.inline(F.array(F.from_json(header, _build_schema(_HEADER_TYPES))))


def _read_landed_lines(reader: DataFrameReader, folders: list[str]) -> DataFrame:
    """Read each `line` with its header fields, `folder` and `pack`, without parsing the records."""
    folder = F.regexp_extract("_metadata.file_path", r"\A(.*)/", 1)
    return _read_text(reader, folders).select(
        F.col("value").alias("line"),
        _parse_header(),
        folder.alias("folder"),
        F.substring_index(folder, "=", -1).alias("pack"),
    )


def _build_schema(column_types: Mapping[str, str]) -> StructType:
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


def _build_line_schema(record_type: DataType) -> StructType:
    return _build_schema(_HEADER_TYPES).add("records", ArrayType(record_type))


def _format_date_partition(run_date: date) -> str:
    return f"year={run_date.year:04}/month={run_date.month:02}/day={run_date.day:02}"


def _sanitize_folder_name(name: Column) -> Column:
    prefix = F.left(
        F.regexp_replace(name, _UNSAFE_CHAR_PATTERN, "-"), F.lit(_MAX_NAME_HINT_LENGTH)
    )
    is_safe = name.rlike(rf"\A{_SAFE_NAME_PATTERN}\z")
    return F.when(is_safe, name).otherwise(F.concat_ws("~", prefix, F.sha2(name, 256)))


def _feed_folder_column() -> Column:
    return _sanitize_folder_name(F.substring_index("path", "/", 1))


def _get_feed_folder_name(path: str) -> str:
    """Sanitize the first segment of `path` using the same rules as `_sanitize_folder_name`."""
    name = path.partition("/")[0]
    if re.fullmatch(_SAFE_NAME_PATTERN, name):
        return name
    prefix = re.sub(_UNSAFE_CHAR_PATTERN, "-", name)[:_MAX_NAME_HINT_LENGTH]
    return f"{prefix}~{hashlib.sha256(name.encode()).hexdigest()}"
