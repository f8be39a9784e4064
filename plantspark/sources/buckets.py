"""Bucketed intermediate tables that let window functions and aggregations run without a shuffle.

Compressed Parquet stores wide rows in a fraction of their shuffle size, and can be reread.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.session import MAX_BLOCK_ROWS, MIN_FILE_ROWS
from plantspark.sources.scratch import CODEC_OPTIONS, PARQUET_CODEC, scratch_path

# The bucketing column. A window must be partitioned by it to avoid a shuffle.
BUCKET_LABEL = "_bucket_label"

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"

# Candidate labels to try per bucket, enough that practically every bucket gets one.
_LABEL_SEARCH_FACTOR = 64

_min_partitions_lock = RLock()


def materialize_bucketed(
    df: DataFrame, bucket_key: Column, count: int, size: int
) -> DataFrame | None:
    """Write `df` (about `size` rows) to `count` buckets by the integer `bucket_key` and read it back.

    Equal keys get the same `BUCKET_LABEL`. Keys below `count` map to buckets in order, and higher keys wrap around.

    Each task writes one file per bucket it has rows for. Return None without writing if the rows are so
    scattered that the files would be too small, or if the session's bucketing config disallows the table.
    """
    spark = df.sparkSession
    enabled, max_buckets = (
        spark.conf.get(f"spark.sql.sources.bucketing.{table_name}")
        for table_name in ("enabled", "maxBuckets")
    )
    if enabled.lower() != "true" or count > int(max_buckets):
        return None
    labels = _find_bucket_labels(spark, count)
    label_index = F.pmod(bucket_key, len(labels)).cast("int")
    labeled_df = df.withColumn(
        BUCKET_LABEL, F.expr(f"array({', '.join(map(str, labels))})")[label_index]
    )
    table_name = f"plantspark_{uuid4().hex}"
    # Each task sorts its rows by bucket, and a default-sized input split has too many rows for that sort.
    with min_splits(
        spark,
        max(
            math.ceil(size / MAX_BLOCK_ROWS.of(spark)),
            spark.sparkContext.defaultParallelism,
        ),
    ):
        if (
            labeled_df.select(F.spark_partition_id(), BUCKET_LABEL).distinct().count()
            * MIN_FILE_ROWS.of(spark)
            > size
        ):
            return None
        writer = (
            labeled_df.write.bucketBy(count, BUCKET_LABEL)
            .options(**CODEC_OPTIONS)
            .option("parquet.writer.version", "v2")
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=scratch_path(spark, "buckets"),
            compression=PARQUET_CODEC,
        )
    try:
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it keeps its files until the enclosing `scratch_scope` exits.
        spark.sql(f"DROP TABLE {table_name}")


def _find_bucket_labels(spark: SparkSession, count: int) -> list[int]:
    """Find an integer that Spark hashes to each bucket. Sequential labels would leave many buckets empty."""
    candidates = spark.range(_LABEL_SEARCH_FACTOR * count).select(
        F.col("id").cast("int")
    )
    return [
        label
        for _, label in sorted(
            candidates.groupBy(F.pmod(F.hash("id"), count)).agg(F.min("id")).collect()
        )
    ]


@contextmanager
def min_splits(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily configure the session to read files in at least `count` partitions."""
    with _min_partitions_lock:
        previous_value = spark.conf.get(_MIN_PARTITIONS_CONF, None)
        spark.conf.set(_MIN_PARTITIONS_CONF, max(count, int(previous_value or 0)))
        try:
            yield
        finally:
            if previous_value is None:
                spark.conf.unset(_MIN_PARTITIONS_CONF)
            else:
                spark.conf.set(_MIN_PARTITIONS_CONF, previous_value)
