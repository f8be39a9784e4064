"""File utilities for any Hadoop-compatible filesystem that Spark can access."""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.isDirectory(hadoop_path)


def size_of(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def below(spark: SparkSession, folder: str, path: Column) -> Column:
    """Make a fully qualified `path` relative to its ancestor `folder`, regardless of URI scheme format."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    return F.regexp_replace(
        path,
        f"^[^:/]+:(?://[^/]*)?(?:/[^/]+){{{fs.makeQualified(hadoop_path).depth()}}}/",
        "",
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains data and is not the partial output of an interrupted Spark write."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.isDirectory(hadoop_path):
        return fs.exists(hadoop_path)
    has_files = fs.listStatusIterator(hadoop_path).hasNext()
    return has_files and not fs.exists(hadoop_path.suffix("/_temporary"))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern. Supports `{a,b}` alternation."""
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    fs, hadoop_path = _resolve_filesystem(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def escape_pattern(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    write_bytes(spark, path, text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    write_text(spark, f"{path}.draft", text)
    if fs.exists(hadoop_path) or not fs.rename(
        hadoop_path.suffix(".draft"), hadoop_path
    ):
        raise FileExistsError(f"another writer has published {path}")


class ManagedFolder:
    """A folder created and owned by this process, deleted on exit unless kept or removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._storage, self._location = _resolve_filesystem(spark, path)
        if self._storage.exists(self._location):
            raise FileExistsError(path)
        self._storage.mkdirs(self._location)
        self._storage.deleteOnExit(self._location)

    def keep(self) -> None:
        """Cancel deletion of the folder on process exit."""
        self._storage.cancelDeleteOnExit(self._location)

    def remove(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only a `subfolder` given as `/name`."""
        self._storage.delete(hadoop_path := self._location.suffix(subfolder), True)
        self._storage.cancelDeleteOnExit(hadoop_path)
