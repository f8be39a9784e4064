"""KPI roll-ups and breakdowns per line.

Averages are unweighted means of the published daily or weekly metrics, not ratios of sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, RUNNING, UNPLANNED_DOWNTIME, PlantConfig
from plantspark.functions.clock import MINUTE, week_start
from plantspark.functions.flags import all_not_null
from plantspark.functions.numeric import (
    mean_of_rounded,
    percent,
    round_half_even,
    total,
)
from plantspark.operators.intervals import split_by_time_of_day
from plantspark.plans import gold
from plantspark.plans.gold import LINE_DAY_KEYS, in_state
from plantspark.plans.silver import filter_valid_rows


def oee_summary(oee_daily: DataFrame) -> DataFrame:
    """Average OEE and its factors per line, also reporting OEE as a percentage."""
    metric_cols = ("oee", "availability", "performance", "quality")
    return oee_daily.groupBy("line_id").agg(
        *(mean_of_rounded(name, 4).alias(f"avg_{name}") for name in metric_cols),
        round_half_even(mean_of_rounded("oee", 4, to_places=3) * 100, 1).alias(
            "avg_oee_pct"
        ),
    )


def quality_summary(quality_kpis: DataFrame) -> DataFrame:
    """Compute mean yield, mean scrap rate, unit totals and the rework-to-scrap ratio per line."""
    return (
        quality_kpis.groupBy("line_id")
        .agg(
            mean_of_rounded("first_pass_yield", 4).alias("avg_fpy"),
            mean_of_rounded("scrap_rate", 4).alias("avg_scrap_rate"),
            *(
                F.sum(name).alias(name)
                for name in ("total_scrap", "total_rework", "total_inspected")
            ),
        )
        .withColumn("rework_scrap_ratio", F.try_divide("total_rework", "total_scrap"))
    )


def corrective_vs_preventive(
    maintenance_summary: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot each line's work order counts into one column per configured maintenance type.

    The percentages are shares of corrective plus preventive orders; emergency orders are excluded.
    """
    counts = maintenance_summary.groupBy("line_id").agg(
        *(
            total("work_order_count", F.col("maintenance_type") == type_name).alias(
                type_name.lower()
            )
            for type_name in config.maintenance_types
        )
    )
    combined_count = F.expr("corrective + preventive")
    return counts.withColumns(
        {
            f"{name}_pct": round_half_even(percent(name, combined_count), 2)
            for name in ("corrective", "preventive")
        }
    )


def production_summary(production_attainment: DataFrame) -> DataFrame:
    """Compute total units and mean weekly attainment per line."""
    return production_attainment.groupBy("line_id").agg(
        F.sum("planned_units").alias("total_planned"),
        F.sum("actual_units").alias("total_actual"),
        mean_of_rounded("attainment_pct", 2).alias("avg_attainment_pct"),
    )


def downtime_breakdown(
    states: DataFrame, config: PlantConfig = DEFAULT_CONFIG, valid_only: bool = False
) -> DataFrame:
    """Sum recorded minutes per line and downtime state. Overlapping periods are included by default."""
    return (
        (filter_valid_rows(states) if valid_only else states)
        .filter(
            all_not_null("line_id")
            & F.col("machine_state").isin(config.downtime_states)
        )
        .groupBy("line_id", "machine_state")
        .agg(total("duration_min").alias("total_downtime_min"))
    )


def line_summary(
    reliability: DataFrame,
    oee_daily: DataFrame,
    quality_kpis: DataFrame,
    maintenance_summary: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Combine reliability, OEE, yield and maintenance mix with a full outer join on `line_id`."""
    summaries = [
        reliability.select("line_id", "mtbf_hr", "mttr_hr", "availability"),
        oee_summary(oee_daily).drop("avg_oee_pct"),
        quality_summary(quality_kpis).select("line_id", "avg_fpy", "avg_scrap_rate"),
        corrective_vs_preventive(maintenance_summary, config),
    ]
    return reduce(lambda left, right: left.join(right, "line_id", "full"), summaries)


def fpy_by_shift(inspections: DataFrame) -> DataFrame:
    """Compute first-pass yield per line and recorded shift from valid inspections."""
    return (
        filter_valid_rows(inspections, "line_id", "shift")
        .groupBy("line_id", "shift")
        .agg(
            F.sum("total_inspected").alias("total_inspected"),
            F.sum("passed").alias("total_passed"),
        )
        .withColumn("first_pass_yield", F.try_divide("total_passed", "total_inspected"))
    )


def failure_distribution(work_orders: DataFrame) -> DataFrame:
    """Count valid work orders per line and failure category, with each category's share of the line total."""
    line_total = F.sum("work_order_count").over(Window.partitionBy("line_id"))
    return (
        filter_valid_rows(work_orders, "line_id", "failure_category")
        .groupBy("line_id", "failure_category")
        .agg(F.count("*").alias("work_order_count"))
        .withColumn("share", F.col("work_order_count") / line_total)
    )


def defect_trend(inspections: DataFrame) -> DataFrame:
    """Sum failed units per line, week and defect category from valid inspections."""
    return (
        filter_valid_rows(inspections, "line_id", "timestamp", "defect_category")
        .groupBy(
            "line_id", week_start("timestamp").alias("week_start"), "defect_category"
        )
        .agg(
            F.count("*").alias("inspection_count"),
            F.sum("failed").alias("failed_units"),
        )
    )


def attainment_daily(orders: DataFrame) -> DataFrame:
    """Compute plan attainment per line and order date."""
    return gold.attainment(orders, "order_date")


def throughput_trend(readings: DataFrame) -> DataFrame:
    """Compute mean throughput in the Running state per line and date."""
    return gold.running_throughput(readings, *LINE_DAY_KEYS)


def oee_measured_quality(oee_daily: DataFrame, quality_kpis: DataFrame) -> DataFrame:
    """Recompute daily OEE using measured first-pass yield as the quality factor, where available."""
    return (
        oee_daily.join(
            quality_kpis.select(*LINE_DAY_KEYS, "first_pass_yield"),
            list(LINE_DAY_KEYS),
            "left",
        )
        .withColumn("quality", F.coalesce("first_pass_yield", "quality"))
        .transform(gold.with_oee)
        .withColumn("is_measured", F.isnotnull("first_pass_yield"))
        .drop("first_pass_yield")
    )


def oee_by_shift(
    readings: DataFrame, states: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute unrounded OEE per line, date and shift, using each valid period's overlap with the shift."""
    keys = [*LINE_DAY_KEYS, "shift"]
    segments = split_by_time_of_day(
        filter_valid_rows(states, "line_id"),
        "event_timestamp",
        "end_timestamp",
        config.shifts,
    ).withColumnRenamed("stretch", "shift")
    state_minutes = segments.groupBy(*keys).agg(
        *(
            (total("seconds", in_state(state)).cast("double") / MINUTE).alias(name)
            for name, state in (
                ("running_min", RUNNING),
                ("unplanned_min", UNPLANNED_DOWNTIME),
            )
        )
    )
    return (
        state_minutes.join(gold.running_throughput(readings, *keys), keys, "left")
        .select(
            *state_minutes.columns,
            gold.availability_of().alias("availability"),
            gold.performance_ratio(config).alias("performance"),
        )
        .withColumn(
            "oee", F.expr("availability * performance") * config.baseline_quality
        )
    )
