"""Features for predictive maintenance."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import VIBRATION
from plantspark.plans import features
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import SENSOR
from plantspark.sources.scratch import materialize


def time_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds between each line's consecutive readings, to show sampling rate and outages."""
    return features.reading_intervals(Plant(spark, data_dir).raw(SENSOR))


def rolling_vibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 1-, 4- and 24-hour mean and standard deviation of vibration at each reading."""
    readings = Plant(spark, data_dir).readings(VIBRATION)
    return features.rolling_vibration(
        materialize(readings.select("line_id", "timestamp", VIBRATION))
    )


def time_since_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours since the line's latest failure at each reading."""
    plant = Plant(spark, data_dir)
    return features.time_since_failure(plant.raw(SENSOR), plant.states())


def maintenance_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days since the line's latest corrective work order at each reading."""
    plant = Plant(spark, data_dir)
    return features.maintenance_interval(plant.raw(SENSOR), plant.work_orders())


def cumulative_runtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's cumulative running hours at the end of each state period."""
    return features.cumulative_runtime(Plant(spark, data_dir).states())


def fpy_rolling_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day rolling mean of each line's daily first-pass yield."""
    return features.rolling_yield(Plant(spark, data_dir).quality_kpis())


def maintenance_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five feature groups per line and hour to the gold table `maintenance_features`."""
    plant = Plant(spark, data_dir)
    features_df = features.hourly_features(
        plant.readings(VIBRATION, fill=False),
        plant.states(),
        plant.work_orders(),
        plant.quality_kpis(),
    )
    return plant.lake.gold.write("maintenance_features", features_df)
