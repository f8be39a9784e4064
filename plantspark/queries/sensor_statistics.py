"""Distributions, outliers and control limits of sensor measurements."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import DEFAULT_CONFIG, RUNNING
from plantspark.plans import sensor_statistics
from plantspark.plans.gold import in_state
from plantspark.plans.silver import range_flag
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import INGEST_SEQ, SENSOR
from plantspark.sources.scratch import materialize


def _materialize_measurements(readings: DataFrame, *context: str) -> DataFrame:
    return materialize(readings.select(*context, *DEFAULT_CONFIG.measurements))


def dq_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers per sensor by the interquartile range (IQR) rule, pooled over all lines and states."""
    return sensor_statistics.pooled_outliers(
        _materialize_measurements(Plant(spark, data_dir).readings())
    )


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect pooled outliers per sensor using approximate quartiles, which saves a pass over the readings."""
    readings = _materialize_measurements(Plant(spark, data_dir).readings())
    return sensor_statistics.pooled_outliers(readings, exact=False)


def outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual values outside their sensor's pooled IQR bounds."""
    context = (INGEST_SEQ, "line_id", "timestamp", "machine_state")
    readings = _materialize_measurements(Plant(spark, data_dir).readings(), *context)
    return sensor_statistics.outlier_alerts(readings)


def outliers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers using separate IQR bounds for each line, machine state and sensor."""
    context = ("line_id", "machine_state", "_state_valid")
    readings = _materialize_measurements(Plant(spark, data_dir).readings(), *context)
    return sensor_statistics.outliers_by_state(readings)


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each line's raw measurements."""
    return sensor_statistics.approximate_profile(Plant(spark, data_dir).raw(SENSOR))


def sensor_control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control limits per line and sensor while running, using iterative three-sigma clipping."""
    running_readings = (
        Plant(spark, data_dir).readings(fill=False).filter(in_state(RUNNING))
    )
    range_flags = map(range_flag, DEFAULT_CONFIG.measurements)
    return sensor_statistics.control_limits(
        _materialize_measurements(
            running_readings, "line_id", "machine_state", *range_flags
        )
    )
