"""Helpers for Python tasks on executors: library distribution and direct access to shared storage."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

from pyarrow import fs
from pyspark.sql import SparkSession

from plantspark.sources.files import write_bytes
from plantspark.sources.scratch import session_scratch_path

_LIBRARY = __name__.partition(".")[0]

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_HADOOP_PATH = re.compile(r"([\w+.-]+):(?://([^/]*))?(/.*)", re.DOTALL)

_connect = cache(fs.FileSystem.from_uri)


def _iter_module_sources(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(resources.files(_LIBRARY), _LIBRARY):
            archive.writestr(name, source)
    path = f"{session_scratch_path(spark, _LIBRARY)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and a path within it.

    The scheme must be one that Arrow supports: mounted directories, HDFS or a common object store.
    """
    scheme, authority, uri_path = _HADOOP_PATH.fullmatch(path).groups("")
    filesystem, root = _connect(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/")
    return filesystem, root.rstrip("/") + uri_path
