"""Queries that join multiple feeds."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.config import DEFAULT_CONFIG, THROUGHPUT, VIBRATION
from plantspark.plans import cross_feed
from plantspark.plans.silver import filter_valid_rows
from plantspark.queries.plant import Plant
from plantspark.sources.scratch import materialize


def line_day_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sensor, state, inspection, maintenance and order metrics per line and day."""
    plant = Plant(spark, data_dir)
    return cross_feed.line_day_view(
        plant.readings(fill=False),
        plant.states(),
        plant.inspections(),
        plant.work_orders(),
        plant.orders(),
    )


def inspection_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inspection period's results to the process conditions measured during it."""
    plant = Plant(spark, data_dir)
    reading_cols = ("line_id", "timestamp", "_is_valid", *DEFAULT_CONFIG.measurements)
    readings = materialize(
        filter_valid_rows(plant.readings(fill=False)).select(*reading_cols)
    )
    return cross_feed.inspection_conditions(plant.inspections(), readings)


def defect_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sensor measurements with each line's defect rate to prioritize investigation."""
    return cross_feed.defect_correlation(inspection_conditions(spark, data_dir))


def output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the output reported by orders with metered and inspected units, per line and day."""
    plant = Plant(spark, data_dir)
    return cross_feed.output_reconciliation(
        plant.readings(THROUGHPUT, fill=False), plant.inspections(), plant.orders()
    )


def maintenance_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vibration and yield before and after each work order, and the time to the line's next repair."""
    plant = Plant(spark, data_dir)
    readings = plant.readings(VIBRATION, fill=False)
    return cross_feed.maintenance_effectiveness(
        plant.work_orders(), readings, plant.inspections()
    )
