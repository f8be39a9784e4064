"""Reporting queries for the plant dashboard."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.plans import reports
from plantspark.queries.kpis import downtime_breakdown
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import FEEDS, SENSOR


def operations_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level operations KPIs: OEE, availability, performance and plan attainment."""
    plant = Plant(spark, data_dir)
    return reports.operations_overview(plant.oee_daily(), plant.production_attainment())


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OEE, availability and attainment time series in long format, with targets."""
    plant = Plant(spark, data_dir)
    return reports.kpi_trends(plant.oee_daily(), plant.production_attainment())


def downtime_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum downtime hours per state across all lines, with each state's share."""
    return reports.downtime_by_category(downtime_breakdown(spark, data_dir))


def fleet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-level reliability KPIs: mean MTBF, MTTR and availability, and total failures."""
    return reports.fleet_reliability(Plant(spark, data_dir).reliability_kpis())


def reliability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliability table, with the lines that fail most often ranked first."""
    return reports.reliability_ranking(Plant(spark, data_dir).reliability_kpis())


def maintenance_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count work orders per type across all lines, with each type's share."""
    return reports.maintenance_mix(Plant(spark, data_dir).maintenance_summary())


def platform_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank feeds by data quality, check each against the target and add the overall score and status."""
    return reports.platform_quality(Plant(spark, data_dir).scores(*FEEDS))


def quality_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the sensor feed's five data-quality scores into rows for a radar chart."""
    return reports.quality_dimensions(
        Plant(spark, data_dir).scores(SENSOR), SENSOR.domain
    )
