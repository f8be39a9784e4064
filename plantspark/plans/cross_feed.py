"""Views that combine multiple feeds for root-cause analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.config import (
    CORRECTIVE,
    DEFAULT_CONFIG,
    EMERGENCY,
    RUNNING,
    THROUGHPUT,
    UNPLANNED_DOWNTIME,
    VIBRATION,
    PlantConfig,
)
from plantspark.functions.clock import HOUR, MINUTE, elapsed_time, seconds_interval
from plantspark.functions.flags import all_not_null
from plantspark.functions.numeric import total
from plantspark.operators.asof import asof_join
from plantspark.operators.intervals import split_by_time_of_day, sum_points_in_periods
from plantspark.operators.quantiles import melt
from plantspark.operators.tables import union_by_name
from plantspark.operators.timeline import RunningMin, Timeline
from plantspark.plans.gold import LINE_DAY_KEYS, attainment, in_state, quality_kpis
from plantspark.plans.silver import range_flag, filter_valid_rows
from plantspark.sources.scratch import materialize

INSPECTION_PERIOD = 30 * MINUTE

# Relative tolerance: smaller differences between means are treated as floating-point error.
_EPSILON = 1e-12


def line_day_view(
    readings: DataFrame,
    states: DataFrame,
    inspections: DataFrame,
    work_orders: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Aggregate the valid rows of all five silver tables into one row per line and date."""

    def aggregate_daily(
        silver_df: DataFrame, time_col: str, **metrics: Column
    ) -> DataFrame:
        grouped = filter_valid_rows(silver_df, "line_id", time_col).groupBy(
            "line_id", F.to_date(time_col).alias("date")
        )
        return grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))

    daily_metrics = union_by_name(
        [
            aggregate_daily(
                readings,
                "timestamp",
                reading_count=F.count("*"),
                avg_vibration=F.avg(VIBRATION),
            ),
            aggregate_daily(
                states,
                "event_timestamp",
                running_min=total("duration_min", in_state(RUNNING)),
                failure_count=F.count_if(in_state(UNPLANNED_DOWNTIME)),
            ),
            aggregate_daily(
                inspections,
                "timestamp",
                total_inspected=F.sum("total_inspected"),
                total_failed=F.sum("failed"),
            ),
            aggregate_daily(
                work_orders, "start_timestamp", maintenance_hr=F.sum("duration_hr")
            ),
            aggregate_daily(
                orders,
                "order_date",
                planned_units=F.sum("planned_units"),
                actual_units=F.sum("actual_units"),
            ),
        ]
    )
    # Each metric comes from a single source, so this only collapses each line-day into one row.
    return daily_metrics.groupBy(*LINE_DAY_KEYS).agg(
        *(
            (F.max(name) if name == "avg_vibration" else total(name)).alias(name)
            for name in daily_metrics.columns
            if name not in LINE_DAY_KEYS
        )
    )


def inspection_conditions(
    inspections: DataFrame, readings: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each line's inspection periods with the mean of the valid readings in each period."""
    keys = ["line_id", "timestamp"]
    periods = (
        filter_valid_rows(inspections, *keys)
        .groupBy(*keys)
        .agg(
            F.sum("total_inspected").alias("total_inspected"),
            F.sum("failed").alias("failed"),
        )
    )
    totals = sum_points_in_periods(
        periods,
        filter_valid_rows(readings, *keys),
        ["line_id"],
        "timestamp",
        INSPECTION_PERIOD,
        config.measurements,
    )
    return totals.selectExpr(
        *periods.columns,
        "point_count AS reading_count",
        *(f"try_divide({m}, point_count) AS avg_{m}" for m in config.measurements),
    )


def measured_periods(conditions: DataFrame) -> DataFrame:
    """Filter to periods with both readings and inspected units, and add `defect_rate`."""
    measured = conditions.filter("reading_count > 0 AND total_inspected > 0")
    return measured.withColumn("defect_rate", F.expr("failed / total_inspected"))


def defect_correlation(
    conditions: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the Pearson correlation of period means with the defect rate, per line and measurement.

    The correlation is null if there are fewer than three periods or either variable is constant.
    """
    periods = measured_periods(conditions).withColumnsRenamed(
        {f"avg_{m}": m for m in config.measurements}
    )
    is_defined_sql = f"""count(*) >= 3 AND max(defect_rate) > min(defect_rate)
                  AND max(value) - min(value) > {_EPSILON} * max(abs(value))"""
    pearson_sql = (
        "covar_pop(value, defect_rate) / (stddev_pop(value) * stddev_pop(defect_rate))"
    )
    return (
        melt(periods, ["line_id", "defect_rate"], config.measurements, "sensor")
        .groupBy("line_id", "sensor")
        .agg(
            F.count("*").alias("period_count"),
            F.expr(
                f"if({is_defined_sql}, greatest(-1, least(1, {pearson_sql})), NULL) AS correlation"
            ),
        )
    )


def metered_output(readings: DataFrame) -> DataFrame:
    """Compute minutes covered and units produced per line and date from valid throughput readings.

    Each reading applies until the line's next valid one, for at most a minute, and may span midnight.
    """
    valid_readings = readings.filter(
        all_not_null("line_id", "timestamp") & F.col(range_flag(THROUGHPUT))
    )
    intervals = (
        Timeline.by_time(
            materialize(valid_readings.select("line_id", "timestamp", THROUGHPUT)),
            ["line_id"],
            ["timestamp"],
        )
        .reversed()
        .scan({"next": RunningMin("timestamp", exclusive=True)})
        .result()
        .withColumn(
            "until", F.least("next", F.col("timestamp") + seconds_interval(MINUTE))
        )
    )
    return (
        split_by_time_of_day(intervals, "timestamp", "until", [("day", 0, 24)])
        .groupBy(*LINE_DAY_KEYS)
        .agg(
            F.expr(f"double(sum(seconds)) / {MINUTE} AS covered_min"),
            F.expr(f"sum({THROUGHPUT} * seconds) / {HOUR} AS metered_units"),
        )
    )


def output_reconciliation(
    readings: DataFrame, inspections: DataFrame, orders: DataFrame
) -> DataFrame:
    """Reconcile sensor-metered, ERP-reported and inspected units per line and date."""
    reported = attainment(orders, F.col("order_date").alias("date"))
    inspected = quality_kpis(inspections)
    return (
        metered_output(readings)
        .join(
            reported.selectExpr(*LINE_DAY_KEYS, "actual_units AS reported_units"),
            list(LINE_DAY_KEYS),
            "full",
        )
        .join(
            inspected.selectExpr(*LINE_DAY_KEYS, "total_inspected AS inspected_units"),
            list(LINE_DAY_KEYS),
            "full",
        )
        .fillna(0, ["covered_min"])
        .withColumn(
            "reported_to_metered", F.try_divide("reported_units", "metered_units")
        )
    )


def maintenance_effectiveness(
    work_orders: DataFrame,
    readings: DataFrame,
    inspections: DataFrame,
    window_hours: int = 4,
) -> DataFrame:
    """Compute running-state vibration and yield around each work order, and the time to the next repair.

    The "before" window ends when the order starts and the "after" window starts when it ends. Each
    lasts `window_hours`. A repair is a corrective or emergency work order.
    """
    order_cols = [
        "work_order_id",
        "line_id",
        "maintenance_type",
        "start_timestamp",
        "end_timestamp",
    ]
    valid_orders = filter_valid_rows(work_orders, "line_id", "start_timestamp")
    orders = materialize(
        valid_orders.filter("end_timestamp > start_timestamp")
        .select(order_cols)
        .distinct()
    )
    window_starts = {
        "before": F.col("start_timestamp") - seconds_interval(window_hours * HOUR),
        "after": F.col("end_timestamp"),
    }

    join_keys = ["line_id", "timestamp"]
    running_readings = readings.filter(
        all_not_null(*join_keys) & in_state(RUNNING) & F.col(range_flag(VIBRATION))
    )
    points = union_by_name(
        [
            running_readings.select(*join_keys, VIBRATION, F.lit(1).alias("readings")),
            filter_valid_rows(inspections, *join_keys).select(
                *join_keys, "passed", "total_inspected"
            ),
        ]
    )
    windows = orders.select(
        "line_id", F.explode(F.array(*window_starts.values())).alias("timestamp")
    ).distinct()
    totals = materialize(
        sum_points_in_periods(
            windows,
            materialize(points),
            ["line_id"],
            "timestamp",
            window_hours * HOUR,
            points.columns[2:],
        )
    )

    # The forward as-of join excludes exact matches, so search from 1 microsecond before the order ends.
    result = asof_join(
        orders.withColumn(
            "_from", F.expr("end_timestamp - INTERVAL '0.000001' SECOND")
        ),
        valid_orders.filter(F.col("maintenance_type").isin(CORRECTIVE, EMERGENCY)),
        ["line_id"],
        "_from",
        "start_timestamp",
        {"next_repair": "start_timestamp"},
        ahead=True,
    )
    for suffix, start in window_starts.items():
        metrics = totals.selectExpr(
            *join_keys,
            f"{VIBRATION} / readings AS vib_{suffix}",
            f"try_divide(passed, total_inspected) AS fpy_{suffix}",
        )
        result = result.withColumn("timestamp", start).join(metrics, join_keys)
    hours_to_next_repair = elapsed_time("end_timestamp", "next_repair", HOUR).alias(
        "hours_to_next_repair"
    )
    return result.select(
        *order_cols,
        "vib_before",
        "vib_after",
        "fpy_before",
        "fpy_after",
        hours_to_next_repair,
    )
