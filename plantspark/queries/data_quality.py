"""Data-quality queries for feed completeness, validity, consistency, uniqueness and freshness."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.operators.tables import union_by_name
from plantspark.plans import data_quality, diagnostics
from plantspark.queries.plant import Plant
from plantspark.sources import feeds


def dq_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data-quality scores for the cleaned sensor readings."""
    return Plant(spark, data_dir).scores(feeds.SENSOR)


def dq_machine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data-quality scores for the machine-state log."""
    return Plant(spark, data_dir).scores(feeds.MACHINE_STATE)


def dq_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data-quality scores for the inspections."""
    return Plant(spark, data_dir).scores(feeds.QUALITY)


def dq_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data-quality scores for the work orders."""
    return Plant(spark, data_dir).scores(feeds.MAINTENANCE)


def dq_erp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data-quality scores for the production orders."""
    return Plant(spark, data_dir).scores(feeds.ERP)


def dq_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every feed's scores against their thresholds, with a message for each failed check."""
    return data_quality.issues(Plant(spark, data_dir).scores(*feeds.FEEDS))


def dq_raw_sensor_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each line's raw readings to identify unreliable sources."""
    return data_quality.score_raw_readings(Plant(spark, data_dir).raw(feeds.SENSOR))


def dq_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required silver column, to diagnose a low completeness score."""
    return diagnostics.completeness_by_column(Plant(spark, data_dir).silver_tables())


def dq_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each silver validation rule, to explain what is excluded from gold."""
    return diagnostics.pass_rate_by_rule(Plant(spark, data_dir).silver_tables())


def dq_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw feed's duplicate keys, and how many of them have conflicting values."""
    plant = Plant(spark, data_dir)
    return union_by_name(
        diagnostics.duplicate_key_stats(plant.raw(feed), feed) for feed in feeds.FEEDS
    )


def imputed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sensor value in silver that was imputed rather than measured."""
    return diagnostics.imputed_values(Plant(spark, data_dir).raw(feeds.SENSOR))


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw feed's distinct key count, as a cheap check for duplicate loads."""
    plant = Plant(spark, data_dir)
    return union_by_name(
        diagnostics.estimate_key_uniqueness(plant.raw(feed), feed)
        for feed in feeds.FEEDS
    )
