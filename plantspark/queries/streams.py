"""Streaming jobs, run by replaying a feed's history as several deliveries.

Each job is stopped after a delivery and resumes from its checkpoint for the next.
"""

from pyspark.sql import DataFrame, SparkSession

from plantspark import streaming
from plantspark.functions.clock import period_index
from plantspark.queries.plant import Plant
from plantspark.sources import feeds
from plantspark.sources.layers import Layer
from plantspark.sources.loads import split_into_loads

DELIVERY_COUNT = 3


def _split_into_deliveries(plant: Plant, feed: feeds.Feed) -> list[DataFrame]:
    """Split a feed into deliveries by arrival order, or by event time if it has no sequence column."""
    if feed.sequenced:
        order_col = feeds.INGEST_SEQ
    else:
        order_col = (
            "message_seq" if feed is feeds.MESSAGES else period_index("timestamp", 1)
        )
    return split_into_loads(plant.raw(feed), order_col, DELIVERY_COUNT)


def _replay(
    spark: SparkSession, data_dir: str, job: type[streaming.StreamJob]
) -> DataFrame:
    plant = Plant(spark, data_dir)
    deliveries = [_split_into_deliveries(plant, feed) for feed in job.feeds]
    return job(Layer(spark, plant.lake.folder)).replay(
        f"{plant.lake.folder}/inbox", *deliveries
    )


def stream_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest gateway messages as typed readings with exactly-once semantics."""
    return _replay(spark, data_dir, streaming.MessageIngest)


def stream_sensor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate readings as they arrive."""
    return _replay(spark, data_dir, streaming.SensorDedup)


def stream_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing values per line as readings arrive."""
    return _replay(spark, data_dir, streaming.ForwardFill)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sensor data quality per line and hour, and flag the hours below a threshold."""
    return _replay(spark, data_dir, streaming.QualityMonitor)


def stream_quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily yield and scrap per line as inspections arrive."""
    return _replay(spark, data_dir, streaming.QualityKpis)


def stream_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update MTBF, MTTR and availability per line as state periods arrive."""
    return _replay(spark, data_dir, streaming.Reliability)


def stream_oee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily OEE per line from the sensor and machine-state streams."""
    return _replay(spark, data_dir, streaming.OeeDaily)


def stream_vibration_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vibration statistics per line over one-hour sliding windows to monitor equipment health."""
    return _replay(spark, data_dir, streaming.VibrationWindows)


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per episode of out-of-range values."""
    return _replay(spark, data_dir, streaming.RangeAlerts)


def stream_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each line and its staleness."""
    return _replay(spark, data_dir, streaming.LineStatus)
