"""Queries that join the machine-state log to other feeds, audit its coverage and model failures."""

from pyspark.sql import DataFrame, SparkSession

from plantspark.plans import state_log
from plantspark.queries.plant import Plant
from plantspark.sources.feeds import INGEST_SEQ, MACHINE_STATE, SENSOR
from plantspark.sources.scratch import materialize


def asof_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join raw readings to the state log and compare each reported state with the logged one."""
    plant = Plant(spark, data_dir)
    readings = plant.raw(SENSOR).select(
        INGEST_SEQ, "line_id", "timestamp", "machine_state"
    )
    return state_log.with_logged_state(readings, plant.raw(MACHINE_STATE))


def state_time_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's state on a one-minute time spine."""
    return state_log.state_series(Plant(spark, data_dir).raw(MACHINE_STATE))


def state_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the gaps and overlaps in each line's state log, including nested periods."""
    return state_log.audit_coverage(Plant(spark, data_dir).raw(MACHINE_STATE))


def failure_work_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each unplanned stop to overlapping repair orders and compute the response time."""
    plant = Plant(spark, data_dir)
    failures = materialize(state_log.filter_failures(plant.states()))
    return state_log.match_repairs(failures, plant.work_orders())


def failure_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull model to each line's time between failures, for setting preventive maintenance intervals."""
    return state_log.fit_failure_model(Plant(spark, data_dir).states())
