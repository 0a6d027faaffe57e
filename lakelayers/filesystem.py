"""Path utilities for Spark-supported file systems: local, HDFS and object stores."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import cached_property

import pyarrow
from pyspark.sql import SparkSession

# Spark readers skip files and directories with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Location:
    """A file or directory path, for listings and small control files. Use Spark for data I/O."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path)

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def parent(self) -> Location:
        return Location(self.spark, posixpath.dirname(self.qualified()))

    def qualified(self) -> str:
        """Return the absolute path with its scheme, in the format Spark reports for file names."""
        return self._fs.makeQualified(self._path).toString()

    def mount_path(self) -> str | None:
        """Return the local OS path, or None if the URI scheme is not `file`."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> Iterator[str]:
        """Yield the names of this directory's direct children, or nothing if it does not exist."""
        if self.exists():
            yield from (
                status.getPath().getName() for status in self._fs.listStatus(self._path)
            )

    def has_data(self) -> bool:
        """Return whether this directory contains any non-hidden entries."""
        return any(not name.startswith(HIDDEN_PREFIXES) for name in self.names())

    def matches_any(self) -> bool:
        """Return whether this path matches anything as a glob pattern."""
        return bool(self._fs.globStatus(self._path))

    def files_relative_to(self, base_dir: Location) -> pyarrow.Array:
        """Recursively list the files at this path relative to `base_dir`, including hidden files.

        Uses Hadoop's listing, as file scans do, and transfers all paths from the JVM in one call.
        """
        jvm = self.spark._jvm
        new_array = self.spark.sparkContext._gateway.new_array
        hadoop_util = getattr(jvm, "org.apache.spark.deploy.SparkHadoopUtil").get()
        listing = hadoop_util.listLeafStatuses(self._fs, self._path)
        listing.copyToArray(
            statuses := new_array(self._hadoop_class("FileStatus"), listing.size())
        )
        paths = self._hadoop_class("FileUtil").stat2Paths(statuses)
        joined = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return pyarrow.array(
            f"\0{joined}".split(f"\0{base_dir.qualified()}/")[1:], pyarrow.string()
        )

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a hidden temp file and rename it, so a crash never leaves a partial target."""
        temp_file = self.parent / f".{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            self._replace_with(temp_file)

    def _replace_with(self, temp_file: Location) -> None:
        rename_option = self._hadoop_class("Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(temp_file._path, self._path, options)

    def _hadoop_class(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @property
    def _conf(self):
        return self.spark._jsc.hadoopConfiguration()

    @cached_property
    def _path(self):
        return self._hadoop_class("Path")(self.path)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self._conf)


class ScratchFolder(Location):
    """A uniquely named scratch directory. Only its creator can delete it or its contents."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid.uuid4().hex}")

    def remove(self, subpath: Location | None = None) -> None:
        """Recursively delete this directory, or only `subpath` if given."""
        if subpath and (
            not subpath.path.startswith(f"{self.path}/") or "/.." in subpath.path
        ):
            raise ValueError(f"{subpath} is not inside {self}")
        self._fs.delete((subpath or self)._path, True)
