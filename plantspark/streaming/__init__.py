"""Structured Streaming jobs that incrementally update stored tables."""

from plantspark.streaming.alerts import LineStatus, RangeAlerts
from plantspark.streaming.cleaning import ForwardFill, MessageIngest, SensorDedup
from plantspark.streaming.effectiveness import OeeDaily, Reliability
from plantspark.streaming.job import StreamJob
from plantspark.streaming.tallies import QualityKpis, QualityMonitor, VibrationWindows

# Registry of all streaming jobs, keyed by output table name.
STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.table.name: job
    for job in (
        MessageIngest,
        SensorDedup,
        ForwardFill,
        QualityMonitor,
        QualityKpis,
        VibrationWindows,
        Reliability,
        OeeDaily,
        RangeAlerts,
        LineStatus,
    )
}
