"""KPI roll-ups and breakdowns per line."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import THROUGHPUT
from plantspark.plans import gold, kpis
from plantspark.plans.crews import crew_load
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import MACHINE_STATE, conform


def availability_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running time as a share of running time plus unplanned downtime, per line and day."""
    return gold.availability_daily(Plant(spark, data_dir).states())


def performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput while running as a share of the ideal rate, including lines with no state log."""
    return gold.performance_daily(Plant(spark, data_dir).readings(THROUGHPUT))


def oee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average OEE and its factors per line over the whole period."""
    return kpis.oee_summary(Plant(spark, data_dir).oee_daily())


def oee_measured_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OEE using the measured first-pass yield instead of the constant quality factor."""
    plant = Plant(spark, data_dir)
    return kpis.oee_measured_quality(plant.oee_daily(), plant.quality_kpis())


def oee_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute OEE per line, day and shift, splitting state periods at midnight and shift boundaries."""
    plant = Plant(spark, data_dir)
    return kpis.oee_by_shift(plant.readings(THROUGHPUT), plant.states())


def throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean throughput while running, per line and day."""
    return kpis.throughput_trend(Plant(spark, data_dir).readings(THROUGHPUT))


def downtime_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the minutes per line in each state other than Running."""
    return kpis.downtime_breakdown(
        conform(Plant(spark, data_dir).raw(MACHINE_STATE), MACHINE_STATE)
    )


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean yield and scrap rate, unit totals and the rework-to-scrap ratio per line."""
    return kpis.quality_summary(Plant(spark, data_dir).quality_kpis())


def fpy_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-pass yield per line and shift."""
    return kpis.fpy_by_shift(Plant(spark, data_dir).inspections())


def defect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed units per line, week and defect category."""
    return kpis.defect_trend(Plant(spark, data_dir).inspections())


def corrective_vs_preventive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each line's work orders by type, and compare corrective with preventive maintenance."""
    return kpis.corrective_vs_preventive(Plant(spark, data_dir).maintenance_summary())


def failure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work orders per line and failure category, with each category's share of the line total."""
    return kpis.failure_distribution(Plant(spark, data_dir).work_orders())


def production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total planned and actual units and mean weekly attainment per line."""
    return kpis.production_summary(Plant(spark, data_dir).production_attainment())


def attainment_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned units, actual units and plan attainment per line and day."""
    return kpis.attainment_daily(Plant(spark, data_dir).orders())


def maintenance_crew_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technician hours and peak concurrent technicians per day and shift, for crew allocation."""
    return crew_load(Plant(spark, data_dir).work_orders())
