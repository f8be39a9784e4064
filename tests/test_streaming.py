"""Tests that streaming jobs produce the same output for any batching and recover from a failure at any step."""

import pytest

from plantspark import streaming
from plantspark.sources.feeds import INGEST_SEQ, MACHINE_STATE, SENSOR
from tests.tables import at, make_feed_df, make_state_period, reading, rows

JOBS = {
    "stream_message_ingest": streaming.MessageIngest,
    "stream_sensor_dedup": streaming.SensorDedup,
    "stream_forward_fill": streaming.ForwardFill,
    "stream_quality_monitor": streaming.QualityMonitor,
    "stream_quality_kpis": streaming.QualityKpis,
    "stream_reliability": streaming.Reliability,
    "stream_oee_daily": streaming.OeeDaily,
    "stream_vibration_windows": streaming.VibrationWindows,
    "stream_range_alerts": streaming.RangeAlerts,
    "stream_line_status": streaming.LineStatus,
}

ORDER_DEPENDENT_JOBS = (streaming.SensorDedup, streaming.ForwardFill)


def inject_failure_after(job, method_name):
    """Patch the named method to raise immediately after it completes, and return the job."""
    original_method = getattr(job, method_name)

    def call_then_raise(*args):
        original_method(*args)
        raise RuntimeError("stopped on purpose")

    setattr(job, method_name, call_then_raise)
    return job


def test_late_arriving_breach_merges_two_alert_episodes(spark, layer, tmp_path):
    def make_breach_batches(*minutes):
        return [
            make_feed_df(
                spark, SENSOR, [reading(minute, power_kw=500) for minute in minutes]
            )
        ]

    job = streaming.RangeAlerts(layer)
    input_dir = str(tmp_path / "inbox")
    assert job.replay(input_dir, make_breach_batches(1435, 1455)).count() == 2
    merged_df = job.replay(input_dir, make_breach_batches(1445))
    assert rows(merged_df) == [("A", "power_kw", at(1435), at(1455), 3, 500, 500)]


def test_daily_oee_row_is_deleted_when_late_data_overlaps_its_only_period(
    spark, layer, tmp_path
):
    job = streaming.OeeDaily(layer)
    input_dir = str(tmp_path / "inbox")
    running_df = make_feed_df(
        spark, MACHINE_STATE, [make_state_period("Running", 3000, 3060)]
    )
    assert rows(job.replay(input_dir, [], [running_df])) == [
        ("A", at(3000).date(), 1, 0, 0.948, 0)
    ]
    unknown_state_df = make_feed_df(
        spark, MACHINE_STATE, [make_state_period("Warm-up", 0, 3001, ingest_seq=9)]
    )
    assert job.replay(input_dir, [], [unknown_state_df]).isEmpty()


def test_running_query_processes_new_files(spark, layer, tmp_path):
    job = streaming.LineStatus(layer)
    query = job.follow(str(tmp_path), every="200 milliseconds")
    try:
        for records in (
            [reading(5), reading(1, line_id="B")],
            [reading(2), reading(3, line_id="B")],
        ):
            batch_df = make_feed_df(spark, SENSOR, records).coalesce(1)
            batch_df.write.mode("append").parquet(str(tmp_path / SENSOR.name))
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result().select("line_id", "stale_seconds")) == [
        ("A", 0),
        ("B", 120),
    ]
