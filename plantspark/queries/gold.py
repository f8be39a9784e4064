"""Queries for the five gold tables. Each writes its table and reads it back."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.queries.plant import Plant


def oee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall equipment effectiveness and its three factors per line and day."""
    plant = Plant(spark, data_dir)
    return plant.lake.gold.write("oee_daily", plant.oee_daily())


def reliability_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure count, mean time between failures, mean time to repair and availability per line."""
    plant = Plant(spark, data_dir)
    return plant.lake.gold.write("reliability_kpis", plant.reliability_kpis())


def quality_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inspection totals, first-pass yield and scrap rate per line and day."""
    plant = Plant(spark, data_dir)
    return plant.lake.gold.write("quality_kpis", plant.quality_kpis())


def maintenance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate work order counts, durations and part replacements per line and type."""
    plant = Plant(spark, data_dir)
    return plant.lake.gold.write("maintenance_summary", plant.maintenance_summary())


def production_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned units, actual units and plan attainment per line and week."""
    plant = Plant(spark, data_dir)
    return plant.lake.gold.write("production_attainment", plant.production_attainment())
