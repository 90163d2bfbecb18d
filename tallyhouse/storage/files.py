"""Small-file I/O through the Hadoop FileSystem API, so that it works on any file system Spark can read."""

import json
import posixpath
from bisect import bisect_left
from contextlib import closing
from fnmatch import fnmatchcase
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class ConcurrentWriteError(RuntimeError):
    """Another writer committed the same version first."""


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    fs, path = hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = hadoop_path(spark, location)
    return fs.exists(path)


def size_in_bytes(spark: SparkSession, location: str) -> int:
    fs, path = hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def list_empty_files(
    spark: SparkSession, folder: str, pattern: str
) -> list[tuple[str, int]]:
    """Return the name and modification time, in milliseconds, of each empty file that matches a glob pattern."""
    fs, path = hadoop_path(spark, folder)
    empty_files = (
        status
        for status in fs.listStatus(path)
        if not status.getLen() and status.isFile()
    )
    entries = (
        (status.getPath().getName(), status.getModificationTime())
        for status in empty_files
    )
    return [
        (name, modified_at)
        for name, modified_at in entries
        if fnmatchcase(name, pattern)
    ]


class Journal:
    """An append-only log of JSON records in a folder, versioned from 1. Records are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __bool__(self) -> bool:
        return not self._lacks(1)

    def __len__(self) -> int:
        """Count the records by binary search, since listing them gets slow for a table written by a stream."""
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    def latest(self) -> dict | None:
        version = len(self)
        return self.read(version) if version else None

    def read(self, version: int) -> dict:
        fs, path = self._record(version)
        with closing(fs.open(path)) as stream:
            return json.loads(stream.readAllBytes())

    def append(self, record: dict) -> None:
        self.write(len(self) + 1, record)

    def write(self, version: int, record: dict) -> None:
        """Commit a record by writing a temporary file and renaming it. Fail if `version` already exists."""
        fs, path = self._record(version)
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(json.dumps(record).encode())
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise ConcurrentWriteError(
                f"version {version} of {self.folder} was published by another writer"
            )

    def _lacks(self, version: int) -> bool:
        fs, path = self._record(version)
        return not fs.exists(path)

    def _record(self, version: int):
        fs, path_prefix = self._stem
        return fs, path_prefix.suffix(f"{version:010d}.json")

    @cached_property
    def _stem(self):
        return hadoop_path(self.spark, posixpath.join(self.folder, "record-"))
