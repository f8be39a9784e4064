"""Point-in-time features for predictive maintenance. Each uses only events up to its own timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantspark.config import CORRECTIVE, RUNNING, VIBRATION
from plantspark.functions import moments
from plantspark.functions.clock import (
    DAY,
    HOUR,
    elapsed_time,
    next_period_index,
    period_index,
    period_start,
)
from plantspark.functions.flags import all_not_null
from plantspark.operators.asof import asof_join
from plantspark.operators.rolling import rolling_moments, trailing_hours_window
from plantspark.operators.tables import union_by_name
from plantspark.operators.timeline import RunningMax, Timeline, RunningSum
from plantspark.plans.gold import LINE_DAY_KEYS, in_state
from plantspark.plans.silver import range_flag, filter_valid_rows
from plantspark.plans.state_log import filter_failures, build_state_timeline
from plantspark.sources.feeds import INGEST_SEQ

# Rolling window sizes for the vibration statistics, in hours.
VIBRATION_SPANS = {"1h": 1, "4h": 4, "24h": 24}

YIELD_TREND_DAYS = 7


def _reading_times(readings: DataFrame) -> DataFrame:
    return readings.filter(all_not_null("line_id", "timestamp")).select(
        "line_id", "timestamp"
    )


def _corrective_orders(work_orders: DataFrame) -> DataFrame:
    valid_orders = filter_valid_rows(work_orders, "line_id", "start_timestamp")
    return valid_orders.filter(F.col("maintenance_type") == CORRECTIVE)


def _vibration_stat_columns() -> list[Column]:
    return [
        stat_fn(span).alias(f"vib_{name}_{span}")
        for span in VIBRATION_SPANS
        for name, stat_fn in (("mean", moments.mean), ("std", moments.sample_std))
    ]


def reading_intervals(readings: DataFrame) -> DataFrame:
    """Compute seconds since the previous reading per line and distinct timestamp; null for the first."""
    timeline = Timeline.by_time(
        _reading_times(readings),
        ["line_id"],
        ["timestamp"],
        collapse=lambda df: df.distinct(),
    )
    return (
        timeline.scan({"previous": RunningMax("timestamp", exclusive=True)})
        .result()
        .filter("NOT previous <=> timestamp")
        .select(
            "line_id",
            "timestamp",
            elapsed_time("previous", "timestamp").alias("delta_seconds"),
        )
    )


def rolling_vibration(readings: DataFrame) -> DataFrame:
    """Compute the rolling mean and standard deviation of gap-filled vibration at every silver reading."""
    keyed_readings = readings.filter(all_not_null("line_id", "timestamp"))
    rolling_stats = rolling_moments(
        keyed_readings, ["line_id"], "timestamp", VIBRATION, VIBRATION_SPANS
    )
    return rolling_stats.select("line_id", "timestamp", *_vibration_stat_columns())


def _join_latest_event(
    readings: DataFrame, events: DataFrame, event_time_col: str, output_col: str
) -> DataFrame:
    times = _reading_times(readings)
    right_cols = {output_col: event_time_col}
    return asof_join(
        times,
        events,
        ["line_id"],
        "timestamp",
        event_time_col,
        right_cols,
        distinct=True,
    )


def time_since_failure(readings: DataFrame, states: DataFrame) -> DataFrame:
    """Return the latest failure's start and the hours since, per line and distinct reading timestamp."""
    latest = _join_latest_event(
        readings, filter_failures(states), "event_timestamp", "last_failure_at"
    )
    return latest.withColumn(
        "hours_since_failure", elapsed_time("last_failure_at", "timestamp", HOUR)
    )


def maintenance_interval(readings: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Return the latest corrective order's start and the days since, per line and distinct reading timestamp."""
    orders = _corrective_orders(work_orders)
    latest = _join_latest_event(
        readings, orders, "start_timestamp", "last_corrective_at"
    )
    days = elapsed_time("last_corrective_at", "timestamp", DAY)
    return latest.withColumn("days_since_corrective", days)


def cumulative_runtime(states: DataFrame) -> DataFrame:
    """Compute each line's cumulative valid running hours at the end of each state period."""
    running_minutes = F.when(
        F.col("_is_valid") & in_state(RUNNING), F.col("duration_min")
    )
    return (
        build_state_timeline(states)
        .scan({"minutes": RunningSum(running_minutes)})
        .result()
        .select(
            INGEST_SEQ,
            "line_id",
            "event_timestamp",
            "machine_state",
            (F.zeroifnull("minutes") / 60).alias("runtime_hr"),
        )
    )


def rolling_yield(quality_kpis: DataFrame) -> DataFrame:
    """Compute the mean daily first-pass yield over each date and the six preceding calendar days."""
    date_window = Window.partitionBy("line_id").orderBy(F.unix_date("date"))
    trailing_week_window = date_window.rangeBetween(1 - YIELD_TREND_DAYS, 0)
    return quality_kpis.select(
        *LINE_DAY_KEYS,
        "first_pass_yield",
        F.count("first_pass_yield").over(trailing_week_window).alias("day_count"),
        F.avg("first_pass_yield").over(trailing_week_window).alias("fpy_7d"),
    )


def hourly_features(
    readings: DataFrame,
    states: DataFrame,
    work_orders: DataFrame,
    quality_kpis: DataFrame,
) -> DataFrame:
    """Build all feature groups per line, as of the end of each clock hour that contains a reading.

    Each source is pre-aggregated to the hour boundary at which its rows become available. The windows
    then process at most one row per source, line and hour, regardless of the sampling rate.
    """

    def aggregate_hourly(
        df: DataFrame, available_hour: Column, **metrics: Column
    ) -> DataFrame:
        grouped = df.groupBy("line_id", available_hour.alias("hour"))
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    valid_vibration = F.when(F.col(range_flag(VIBRATION)), F.col(VIBRATION))
    hourly_metrics = union_by_name(
        [
            aggregate_hourly(
                readings.filter(all_not_null("line_id", "timestamp")),
                period_index("timestamp", HOUR) + 1,
                reading_count=F.count("*"),
                vibration=moments.summarise(valid_vibration),
            ),
            aggregate_hourly(
                filter_failures(states),
                next_period_index("event_timestamp", HOUR),
                failed_at=F.max("event_timestamp"),
            ),
            aggregate_hourly(
                _corrective_orders(work_orders),
                next_period_index("start_timestamp", HOUR),
                repaired_at=F.max("start_timestamp"),
            ),
            aggregate_hourly(
                filter_valid_rows(states, "line_id", "end_timestamp").filter(
                    in_state(RUNNING)
                ),
                next_period_index("end_timestamp", HOUR),
                running_min=F.sum("duration_min"),
            ),
            aggregate_hourly(
                quality_kpis.withColumn("date", F.col("date").cast("timestamp_ntz")),
                period_index("date", HOUR) + 24,
                daily_yield=F.max("first_pass_yield"),
            ),
        ]
    )

    line_window = Window.partitionBy("line_id")
    cumulative_window = line_window.orderBy("hour").rangeBetween(
        Window.unboundedPreceding, 0
    )
    trailing_week_window = line_window.orderBy(F.expr("hour DIV 24")).rangeBetween(
        1 - YIELD_TREND_DAYS, 0
    )
    history = hourly_metrics.select(
        "line_id",
        "reading_count",
        period_start(F.col("hour"), HOUR).alias("as_of"),
        *(
            moments.merge_over_window(
                "vibration", trailing_hours_window(["line_id"], "hour", hours - 1, 0)
            ).alias(span)
            for span, hours in VIBRATION_SPANS.items()
        ),
        F.max("failed_at").over(cumulative_window).alias("last_failure_at"),
        F.max("repaired_at").over(cumulative_window).alias("last_corrective_at"),
        (F.zeroifnull(F.sum("running_min").over(cumulative_window)) / 60).alias(
            "runtime_hr"
        ),
        F.avg("daily_yield").over(trailing_week_window).alias("fpy_7d"),
    )
    return history.filter("reading_count > 0").select(
        "line_id",
        "as_of",
        *_vibration_stat_columns(),
        elapsed_time("last_failure_at", "as_of", HOUR).alias("hours_since_failure"),
        elapsed_time("last_corrective_at", "as_of", DAY).alias("days_since_corrective"),
        "runtime_hr",
        "fpy_7d",
    )
