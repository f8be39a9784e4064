"""Spark session setup and the size limits that operators read from the session config."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    """A size limit that can be overridden with `--conf` or `spark.conf.set`.

    Limits only affect the choice of execution plan, never the result.
    """

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum rows per key for a single sort. Larger keys are split into blocks.
MAX_KEY_ROWS = ConfigLimit("spark.plantspark.maxKeyRows", 100_000)

# Maximum rows per block that one task sorts. Larger blocks are split again.
MAX_BLOCK_ROWS = ConfigLimit("spark.plantspark.maxBlockRows", 1_000_000)

# Minimum average rows per file in a bucketed intermediate table. Below this, the rows are shuffled instead.
MIN_FILE_ROWS = ConfigLimit("spark.plantspark.minFileRows", 1000)

# Maximum number of skewed keys that get a separate plan. Above this, all keys are treated as skewed.
MAX_LISTED_KEYS = ConfigLimit("spark.plantspark.maxListedKeys", 1000)

# A merge target has roughly sqrt(table size / BUCKET_BYTES) hash buckets.
BUCKET_BYTES = ConfigLimit("spark.plantspark.bucketBytes", 1 << 16)

# Writing a table of at least this size triggers cleanup of shuffle files that are no longer needed.
RELEASE_BYTES = ConfigLimit("spark.plantspark.releaseBytes", 1 << 27)

# How long a running job retains superseded files, since concurrent readers may still need them.
RETENTION_SECONDS = ConfigLimit("spark.plantspark.retentionSeconds", 6 * 3600)

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A merge has more stages than the default codegen cache holds, and reruns them for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. Without `master`, `spark-submit` sets it.

    Any other session also works: results do not depend on the session time zone or partition counts.
    """
    builder = SparkSession.builder.appName("plantspark")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SPARK_CONF, **(extra_conf or {})}).getOrCreate()


def parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to use the whole cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
