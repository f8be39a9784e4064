"""Queries that validate each feed, write its silver table and read it back."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.jobs.medallion import build_silver
from plantspark.queries.plant import Plant
from plantspark.sources import feeds


def _build_silver_table(plant: Plant, feed: feeds.Feed) -> DataFrame:
    return build_silver({feed.domain: plant.raw(feed)}, plant.lake.silver)[feed.domain]


def silver_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated readings with validation flags, imputed values and calendar columns."""
    return _build_silver_table(Plant(spark, data_dir), feeds.SENSOR)


def silver_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state periods, flagged for unknown labels and overlap with the previous period."""
    return _build_silver_table(Plant(spark, data_dir), feeds.MACHINE_STATE)


def silver_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections, flagged for inconsistent totals and out-of-range yields."""
    return _build_silver_table(Plant(spark, data_dir), feeds.QUALITY)


def silver_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return work orders, flagged for missing or non-positive durations."""
    return _build_silver_table(Plant(spark, data_dir), feeds.MAINTENANCE)


def silver_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production orders, flagged for out-of-range plan attainment."""
    return _build_silver_table(Plant(spark, data_dir), feeds.ERP)
