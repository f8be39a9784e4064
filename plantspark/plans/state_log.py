"""Time-series analysis of the machine-state log: alignment, coverage, repair matching and lifetimes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.config import CORRECTIVE, EMERGENCY, IDLE, RUNNING, UNPLANNED_DOWNTIME
from plantspark.functions.clock import MINUTE, elapsed_time
from plantspark.functions.flags import null_to_false, all_not_null
from plantspark.functions.numeric import total
from plantspark.operators.asof import asof_join, regular_series
from plantspark.operators.intervals import interval_coverage, match_overlaps
from plantspark.operators.timeline import Timeline, RunningSum
from plantspark.operators.weibull import fit_weibull
from plantspark.plans.gold import in_state
from plantspark.plans.silver import filter_valid_rows
from plantspark.sources.feeds import INGEST_SEQ


def filter_failures(states: DataFrame) -> DataFrame:
    """Filter silver states to valid unplanned stops with a non-null line and start time."""
    return filter_valid_rows(states, "line_id", "event_timestamp").filter(
        in_state(UNPLANNED_DOWNTIME)
    )


def build_state_timeline(states: DataFrame) -> Timeline:
    """Build a timeline of each line's periods ordered by start time, breaking ties by ingestion order."""
    keyed_states = states.filter(all_not_null("line_id", "event_timestamp"))
    return Timeline.by_time(keyed_states, ["line_id"], ["event_timestamp", INGEST_SEQ])


def with_logged_state(readings: DataFrame, states: DataFrame) -> DataFrame:
    """As-of join the logged state to each reading, and flag whether it matches the gateway's label.

    A state lasts until the next one starts. Readings with no logged state default to Idle.
    """
    state_cols = {"logged_state": "machine_state", "state_start": "event_timestamp"}
    return (
        asof_join(
            readings,
            states,
            ["line_id"],
            "timestamp",
            "event_timestamp",
            state_cols,
            INGEST_SEQ,
        )
        .fillna(IDLE, ["logged_state"])
        .withColumn("agrees", F.expr("machine_state <=> logged_state"))
    )


def state_series(states: DataFrame, step_seconds: int = MINUTE) -> DataFrame:
    """Resample each line's state every `step_seconds` over the time range of the log."""
    return (
        regular_series(
            states,
            ["line_id"],
            "event_timestamp",
            INGEST_SEQ,
            ["machine_state"],
            step_seconds,
        )
        .withColumnRenamed("event_timestamp", "timestamp")
        .fillna(IDLE, ["machine_state"])
    )


def audit_coverage(states: DataFrame) -> DataFrame:
    """Measure coverage, overlaps and gaps in each line's state log, regardless of state label."""
    coverage = interval_coverage(
        states.filter(all_not_null("line_id")),
        ["line_id"],
        "event_timestamp",
        "end_timestamp",
    )
    return coverage.selectExpr(
        "line_id",
        "period_count",
        "overlap_count",
        f"double(covered_seconds) / {MINUTE} AS covered_min",
        f"double(excess_seconds) / {MINUTE} AS excess_min",
        "gap_count",
        f"double(gap_seconds) / {MINUTE} AS gap_min",
    )


def match_repairs(states: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return each unplanned stop with the number of overlapping repair orders and the earliest match.

    `response_min` is the time from stop start to that order's start, and is negative if work began first.
    """
    stops = filter_failures(states).filter("end_timestamp > event_timestamp")
    repairs = filter_valid_rows(
        work_orders, "line_id", "start_timestamp", "end_timestamp"
    ).filter(F.col("maintenance_type").isin(CORRECTIVE, EMERGENCY))
    matches = match_overlaps(
        stops.selectExpr(
            "line_id",
            "event_timestamp AS start",
            "end_timestamp AS end",
            f"{INGEST_SEQ} AS id",
        ),
        repairs.selectExpr(
            "line_id",
            "start_timestamp AS start",
            "end_timestamp AS end",
            "work_order_id AS label",
        ),
        ["line_id"],
    )
    return stops.join(matches.withColumnRenamed("id", INGEST_SEQ), INGEST_SEQ).select(
        INGEST_SEQ,
        "event_id",
        "line_id",
        "event_timestamp",
        "match_count",
        F.col("first_label").alias("work_order_id"),
        elapsed_time("event_timestamp", "first_start", MINUTE).alias("response_min"),
    )


def compute_lifetimes(states: DataFrame) -> DataFrame:
    """Compute each line's running hours after each failure as `duration`, keeping only positive values.

    `observed` is true if the lifetime ended in another failure, and false if it is right-censored.
    """
    is_failure = null_to_false(in_state(UNPLANNED_DOWNTIME))
    return (
        build_state_timeline(filter_valid_rows(states))
        .scan({"earlier_failures": RunningSum(is_failure.cast("int"), exclusive=True)})
        .result()
        .filter("earlier_failures > 0")
        .groupBy("line_id", "earlier_failures")
        .agg(
            (total("duration_min", in_state(RUNNING)) / 60).alias("duration"),
            F.bool_or(is_failure).alias("observed"),
        )
        .filter("duration > 0")
    )


def fit_failure_model(states: DataFrame) -> DataFrame:
    """Fit a Weibull distribution to each line's running time between failures.

    A shape above 1 indicates wear-out, which preventive maintenance can address; near 1, failures
    are random. `b10_hr` is the B10 life, the time by which 10% of runs end in failure.
    """
    return fit_weibull(compute_lifetimes(states), ["line_id"]).selectExpr(
        "line_id",
        "lifetime_count",
        "shape",
        "scale AS scale_hr",
        f"scale * pow({-math.log(0.9)}, 1 / shape) AS b10_hr",
    )
