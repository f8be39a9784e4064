"""Scratch tables stored in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from plantspark.session import RELEASE_BYTES
from plantspark.sources.files import ManagedFolder, size_of

# Spark's default codec barely compresses hex digests and packed numbers.
PARQUET_CODEC = "zstd"

# Higher levels spend longer searching for repeated sequences, which are rare in digests and packed numbers.
CODEC_OPTIONS = {"parquet.compression.codec.zstd.level": 1}

_current_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")


def _create_scratch_folder(spark: SparkSession, root: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{root}/plantspark-{uuid4().hex}")


_session_folder = cache(_create_scratch_folder)


def session_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the process exits."""
    return f"{_session_folder(spark, shared_root(spark)).path}/{prefix}-{uuid4().hex}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that is cleaned up when the enclosing `scratch_scope` or the process exits."""
    folder = _current_scope.get()
    return (
        f"{folder.path}/{prefix}-{uuid4().hex}"
        if folder
        else session_scratch_path(spark, prefix)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the block."""
    folder = _create_scratch_folder(spark, shared_root(spark))
    token = _current_scope.set(folder)
    try:
        yield
    finally:
        _current_scope.reset(token)
        folder.remove()


class _UnscopedTableRegistry:
    """Tracks scratch tables created outside any scope and deletes those no query plan references."""

    def __init__(self) -> None:
        self._references: dict[ManagedFolder, JavaObject] = {}
        self._lock = Lock()

    def track(self, folder: ManagedFolder, df: DataFrame) -> None:
        # Every plan that reads the table holds its file index, so a JVM weak reference shows when none remain.
        file_index = df._jdf.queryExecution().analyzed().relation().location()
        with self._lock:
            self._references[folder] = df.sparkSession._jvm.java.lang.ref.WeakReference(
                file_index
            )

    def sweep(self) -> None:
        with self._lock:
            for folder, weak_ref in list(self._references.items()):
                if weak_ref.refersTo(None):
                    del self._references[folder]
                    folder.remove()


_unscoped_tables = _UnscopedTableRegistry()


def cleanup_shuffle_files(spark: SparkSession, written_bytes: int) -> None:
    """Trigger a driver GC after a large write so that Spark deletes unreferenced shuffle files.

    Spark only detects them during JVM garbage collection, which a mostly idle driver may not run for 30 minutes.
    """
    if written_bytes >= RELEASE_BYTES.of(spark):
        spark._jvm.java.lang.System.gc()


def materialize(
    df: DataFrame, partition_by: str | None = None, bulky: bool = False
) -> DataFrame:
    """Write `df` to a shared Parquet table, optionally partitioned by `partition_by`, and read it back.

    The result survives executor loss, supports column pruning, and gives Spark accurate size
    statistics. Joins broadcast it if it is under the session's threshold, and otherwise use a plain
    shuffle, where adaptive query execution can split skewed keys on the other side.
    Set `bulky` for large tables, such as a full copy of a feed, to trade extra work for less disk usage.

    The table is deleted when the enclosing `scratch_scope` exits. Outside a scope, a later call deletes
    it once all DataFrames that read it are garbage-collected, so keep a reference while using its RDD.
    """
    spark = df.sparkSession
    _unscoped_tables.sweep()
    path = scratch_path(spark, "table")
    unscoped_folder = None if _current_scope.get() else ManagedFolder(spark, path)
    df.write.parquet(
        f"{path}/rows",
        partitionBy=partition_by,
        compression=PARQUET_CODEC if bulky else None,
    )
    materialized_df = spark.read.schema(df.schema).parquet(f"{path}/rows")
    if unscoped_folder:
        _unscoped_tables.track(unscoped_folder, materialized_df)
    if bulky:
        cleanup_shuffle_files(spark, size_of(spark, path))
    return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint and return the checkpointed DataFrame.

    The checkpoint is not tied to a `scratch_scope`. Spark deletes it once no DataFrame references it,
    provided `spark.cleaner.referenceTracking.cleanCheckpoints` is enabled.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(session_scratch_path(spark, "checkpoints"))
    return df.checkpoint()
