"""File system utilities for any storage Spark is configured to use (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# SQL expression for a row's source file path, in the same format as :meth:`Location.absolute`.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"


def without_wildcards(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_input_files(df: DataFrame) -> list[str]:
    """Return the URLs of a DataFrame's input files, including empty files that Spark lists but does not read."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def _java_array_to_strings(spark: SparkSession, array: JavaObject | None) -> list[str]:
    """Convert a Java array to a list of strings, fetching in bulk to avoid a Py4J call per element."""
    if not array:
        return []
    return (
        getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
        .unsafeWrapArray(array)
        .mkString("\0")
        .split("\0")
    )


class Location:
    """A file or directory accessed through Spark's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in file listings."""
        return self._path.toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or None if the scheme is not ``file``."""
        uri = self._path.toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def children(self) -> list[str]:
        """Return the sorted child paths, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().toString()
            for status in self._storage.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob pattern."""
        root = self.absolute().rstrip("/")
        statuses = self._storage.globStatus(
            Location(self._spark, f"{without_wildcards(root)}/{pattern}")._path
        )
        paths = statuses and getattr(
            self._spark._jvm, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        return sorted(
            path[len(root) + 1 :] for path in _java_array_to_strings(self._spark, paths)
        )

    def modified_at(self) -> datetime:
        """Return the file's modification time in UTC."""
        millis = self._storage.getFileStatus(self._path).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def move(self, entries: Iterable[str], target: Location) -> None:
        """Move entries under this directory to the same relative paths under ``target``, skipping missing ones.

        Existing files are never overwritten. Existing directories are merged recursively, which also resumes an
        interrupted move on storage without atomic directory renames.
        """
        for entry in entries:
            source, destination = (
                directory._path.suffix(f"/{entry}") for directory in (self, target)
            )
            if not self._storage.exists(source):
                continue
            if not self._storage.exists(destination):
                self._storage.mkdirs(destination.getParent())
                if not self._storage.rename(source, destination):
                    raise OSError(f"{source} could not be moved to {destination}")
            elif self._storage.getFileStatus(source).isDirectory():
                names = [
                    child.getPath().getName()
                    for child in self._storage.listStatus(source)
                ]
                self.move((f"{entry}/{name}" for name in names), target)

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._storage.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def discard_at_exit(self) -> None:
        """Register the directory for deletion on exit. Use only for directories this application created."""
        self._storage.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately if it is registered for deletion on exit; otherwise do nothing."""
        if self._storage.cancelDeleteOnExit(self._path):
            self._storage.delete(self._path, True)
