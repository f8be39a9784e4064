"""Tests for the disk, shuffle and memory usage of jobs, using synthetic readings and orders."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from plantspark import streaming
from plantspark.operators.fill import fill_gaps
from plantspark.plans import features, silver
from plantspark.session import MAX_BLOCK_ROWS, MAX_KEY_ROWS, RELEASE_BYTES
from plantspark.sources import files
from plantspark.sources.feeds import (
    INGEST_SEQ,
    ERP,
    MACHINE_STATE,
    MAINTENANCE,
    SENSOR,
    parse_times,
)
from plantspark.sources.layers import Layer
from tests.tables import at, make_feed_df, make_state_period, reading, table


@pytest.fixture
def is_shuffled_to_be_saved(monkeypatch):
    """Return a function that checks whether a table's first write rebalanced all of its output rows."""
    plans = {}

    def record_plan_and_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        plans.setdefault(
            Path(path).parent,
            writer._df._jdf.queryExecution().optimizedPlan().toString(),
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return (
        lambda table_path: "RebalancePartitions"
        in plans[table_path].partition("Union")[0]
    )


@pytest.fixture(params=[100, 100_000], ids=["large lines", "small lines"])
def many_readings(request, spark):
    """Build readings at ten times the per-task sort limit, in a session with only two shuffle partitions."""
    session = spark.newSession()
    settings = {
        MAX_BLOCK_ROWS.key: 3000,
        MAX_KEY_ROWS.key: request.param,
        "spark.sql.shuffle.partitions": 2,
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return make_feed_df(
        session,
        SENSOR,
        (reading(minute, line_id=f"L{n}") for n in range(200) for minute in range(150)),
    )


def assert_task_rows_within_limit(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) <= MAX_BLOCK_ROWS.of(
        df.sparkSession
    )


def test_row_hash_uses_close_to_16_bytes_on_disk(spark, layer):
    layer.write(
        "hashes",
        spark.range(0, 20_000, 1, 1).selectExpr("md5(string(id)) AS _row_hash"),
    )
    assert files.size_of(spark, layer.folder) < 20_000 * 22


def test_large_writes_clean_up_earlier_shuffles(spark, tmp_path):
    session = spark.newSession()
    context = spark.sparkContext._jsc.sc()
    session.conf.set(RELEASE_BYTES.key, 1)
    shuffle_id = context.newShuffleId() + 1
    for name in ("first", "second", "third"):
        Layer(session, str(tmp_path)).write(name, session.range(100).repartition(2))
    deadline = time.monotonic() + 30
    while context.env().mapOutputTracker().containsShuffle(shuffle_id):
        assert time.monotonic() < deadline
        time.sleep(0.1)


def test_time_since_failure_scales_partitions_with_input_size(many_readings):
    downtime_df = make_feed_df(
        many_readings.sparkSession,
        MACHINE_STATE,
        [make_state_period("Unplanned Downtime", 5, 9, line_id="L1")],
    )
    assert_task_rows_within_limit(
        features.time_since_failure(
            many_readings, silver.clean_machine_state(downtime_df)
        )
    )


def test_maintenance_interval_scales_partitions_with_input_size(many_readings):
    repair = {
        "line_id": "L1",
        "maintenance_type": "Corrective",
        "start_timestamp": at(5),
        "duration_hr": 1.0,
    }
    work_orders_df = silver.clean_maintenance(
        make_feed_df(many_readings.sparkSession, MAINTENANCE, [repair])
    )
    assert_task_rows_within_limit(
        features.maintenance_interval(many_readings, work_orders_df)
    )


def test_rolling_vibration_scales_partitions_with_input_size(many_readings):
    assert_task_rows_within_limit(features.rolling_vibration(many_readings))


@pytest.mark.parametrize("many_readings", [100_000], indirect=True)
def test_fill_gaps_by_date_scales_partitions_with_input_size(many_readings):
    fill_args = (
        many_readings.withColumn("date", F.to_date("timestamp")),
        ["date", "line_id"],
        "timestamp",
        INGEST_SEQ,
    )
    assert_task_rows_within_limit(
        fill_gaps(*fill_args, ["power_kw"], median=False, cluster_by="date")
    )


def test_oee_stream_shuffles_readings_only_for_cleaning(
    spark, layer, tmp_path, is_shuffled_to_be_saved
):
    readings_df = make_feed_df(spark, SENSOR, [reading(0)])
    states_df = make_feed_df(
        spark, MACHINE_STATE, [make_state_period("Running", 0, 60)]
    )
    assert (
        streaming.OeeDaily(layer)
        .replay(str(tmp_path / "inbox"), [readings_df], [states_df])
        .count()
        == 1
    )
    assert not is_shuffled_to_be_saved(Path(layer.folder, "oee_daily", "sensor"))


def test_deduplicated_readings_are_written_without_extra_shuffle(
    spark, layer, tmp_path, is_shuffled_to_be_saved
):
    batch_df = make_feed_df(
        spark,
        SENSOR,
        [reading(0), reading(0), reading(1, line_id=None), reading(1, line_id=None)],
    )
    deduplicated_df = streaming.SensorDedup(layer).replay(
        str(tmp_path / "inbox"), [batch_df]
    )
    assert sorted(row[INGEST_SEQ] for row in deduplicated_df.collect()) == [0, 2]
    assert not is_shuffled_to_be_saved(
        Path(layer.folder, "first_readings", "first_readings")
    )
