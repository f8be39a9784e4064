"""Tests for the bucketed table that stages wide readings so they are written to silver only once."""

from pathlib import Path

from pyspark.sql import functions as F
from plantspark.plans.silver import clean_sensor
from plantspark.sources.buckets import materialize_bucketed
from plantspark.sources.feeds import SENSOR
from tests.tables import at


def test_skips_bucketing_unclustered_rows_to_avoid_small_files(spark):
    assert (
        materialize_bucketed(spark.range(0, 1000, 1, 10), F.col("id"), 10, 1000) is None
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
