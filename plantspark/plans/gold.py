"""Gold tables built from silver: OEE, reliability, yield, maintenance and attainment.

Rows with a null grouping key are excluded. Any duplicates remaining in silver are counted.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.config import (
    DEFAULT_CONFIG,
    MAINTENANCE_MODE,
    RUNNING,
    THROUGHPUT,
    UNPLANNED_DOWNTIME,
    PlantConfig,
)
from plantspark.functions.clock import elapsed_time
from plantspark.functions.flags import null_to_false, all_not_null
from plantspark.functions.numeric import (
    percent,
    round_half_even,
    total,
    availability_ratio,
)
from plantspark.operators.intervals import split_by_time_of_day
from plantspark.operators.tables import union_by_name
from plantspark.plans.silver import empty_silver, filter_valid_rows

LINE_DAY_KEYS = ("line_id", "date")

# Maps each daily inspection total to the source column it sums.
INSPECTION_TOTALS = {
    "total_inspected": "total_inspected",
    "total_passed": "passed",
    "total_failed": "failed",
    "total_scrap": "scrap_count",
    "total_rework": "rework_count",
}


def in_state(state: str) -> Column:
    return F.col("machine_state") == state


def state_totals(states: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count non-null states and failures, and sum running, unplanned and repair minutes, per group."""
    return states.groupBy(*group_cols).agg(
        F.count("machine_state").alias("period_count"),
        F.count_if(in_state(UNPLANNED_DOWNTIME)).alias("n_failure_events"),
        total("duration_min", in_state(RUNNING)).alias("running_min"),
        total("duration_min", in_state(UNPLANNED_DOWNTIME)).alias("unplanned_min"),
        total("duration_min", in_state(MAINTENANCE_MODE)).alias("repair_min"),
    )


def availability_of() -> Column:
    """Return running time as a fraction of running plus unplanned downtime in `state_totals`.

    Planned downtime is excluded from both the numerator and the denominator.
    """
    return availability_ratio(F.col("running_min"), F.col("unplanned_min"))


def running_throughput(readings: DataFrame, *group_cols: str) -> DataFrame:
    """Count Running readings, valid or not, and average their gap-filled throughput per group."""
    return (
        readings.filter(in_state(RUNNING) & all_not_null(*group_cols))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("reading_count"),
            F.avg(THROUGHPUT).alias("avg_throughput"),
        )
    )


def performance_ratio(config: PlantConfig) -> Column:
    """Return `running_throughput` as a fraction of the ideal rate, capped at 1, or 0 if it is null."""
    return F.least(F.zeroifnull("avg_throughput") / config.ideal_throughput, F.lit(1.0))


def availability_daily(states: DataFrame, split_at_midnight: bool = False) -> DataFrame:
    """Compute availability per line and date from valid state periods.

    By default, each period is attributed entirely to its start date. With `split_at_midnight`, its
    recorded duration is prorated across the dates it spans.
    """
    periods = filter_valid_rows(states, "line_id", "event_timestamp")
    dated_periods = periods.withColumn("date", F.to_date("event_timestamp"))
    if split_at_midnight:
        fraction = F.col("seconds") / elapsed_time("event_timestamp", "end_timestamp")
        segments = split_by_time_of_day(
            periods, "event_timestamp", "end_timestamp", [("day", 0, 24)]
        )
        dated_periods = union_by_name(
            [
                dated_periods.filter(
                    ~null_to_false(F.expr("end_timestamp > event_timestamp"))
                ),
                segments.withColumn("duration_min", F.col("duration_min") * fraction),
            ]
        )
    return availability_from_totals(state_totals(dated_periods, *LINE_DAY_KEYS))


def availability_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        *LINE_DAY_KEYS, round_half_even(availability_of(), 4).alias("availability")
    )


def performance_daily(
    readings: DataFrame, config: PlantConfig = DEFAULT_CONFIG, valid_only: bool = False
) -> DataFrame:
    """Compute performance for each line and date with at least one Running reading."""
    throughput = running_throughput(
        filter_valid_rows(readings) if valid_only else readings, *LINE_DAY_KEYS
    )
    performance = round_half_even(performance_ratio(config), 4)
    return throughput.select(*LINE_DAY_KEYS, performance.alias("performance"))


def with_oee(factors: DataFrame) -> DataFrame:
    """Add OEE as the product of the three published factors, so consumers can reproduce it."""
    product = F.expr("availability * performance * quality")
    return factors.withColumn("oee", round_half_even(product, 4))


def oee_from_factors(
    availability: DataFrame,
    performance: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Compute OEE for each line-day in `availability`. Missing performance defaults to 0."""
    return (
        availability.join(performance, list(LINE_DAY_KEYS), "left")
        .withColumn("performance", F.zeroifnull("performance"))
        .withColumn("quality", F.lit(float(config.baseline_quality)))
        .transform(with_oee)
    )


def oee_daily(
    readings: DataFrame, states: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute overall equipment effectiveness per line and date on which a valid state period starts."""
    return oee_from_factors(
        availability_daily(states), performance_daily(readings, config), config
    )


def reliability_kpis(states: DataFrame, valid_only: bool = True) -> DataFrame:
    """Compute failure count, mean time between failures, mean time to repair and availability per line."""
    periods = filter_valid_rows(states) if valid_only else states
    return reliability_from_totals(
        state_totals(periods.filter(all_not_null("line_id")), "line_id")
    )


def reliability_from_totals(totals: DataFrame) -> DataFrame:
    """Derive reliability KPIs from state totals. With no failures, MTBF is total runtime and MTTR is 0."""
    running_hours = F.expr("running_min / 60")
    repair_hours = F.expr("repair_min / 60")
    mtbf = F.coalesce(F.try_divide(running_hours, "n_failure_events"), running_hours)
    mttr = F.zeroifnull(F.try_divide(repair_hours, "n_failure_events"))
    return totals.select(
        "line_id",
        "n_failure_events",
        round_half_even(running_hours, 2).alias("total_running_hr"),
        round_half_even(repair_hours, 2).alias("total_repair_hr"),
        round_half_even(mtbf, 2).alias("mtbf_hr"),
        round_half_even(mttr, 2).alias("mttr_hr"),
        round_half_even(availability_ratio(mtbf, mttr), 4).alias("availability"),
    )


def quality_kpis(inspections: DataFrame) -> DataFrame:
    """Compute unit totals, first-pass yield and scrap rate per line and date from valid inspections."""
    return (
        filter_valid_rows(inspections, *LINE_DAY_KEYS)
        .groupBy(*LINE_DAY_KEYS)
        .agg(
            *(
                F.sum(source_col).alias(name)
                for name, source_col in INSPECTION_TOTALS.items()
            )
        )
        .transform(with_yield_rates)
    )


def with_yield_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "first_pass_yield": round_half_even(
                F.try_divide("total_passed", "total_inspected"), 4
            ),
            "scrap_rate": round_half_even(
                F.try_divide("total_scrap", "total_inspected"), 4
            ),
        }
    )


def work_order_totals(work_orders: DataFrame) -> DataFrame:
    """Aggregate counts and total duration of valid work orders per line and maintenance type."""
    return (
        filter_valid_rows(work_orders, "line_id", "maintenance_type")
        .groupBy("line_id", "maintenance_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count("work_order_id").alias("work_order_count"),
            F.sum("duration_hr").alias("duration_hr"),
            F.count_if("parts_replaced").alias("parts_replaced_count"),
        )
    )


def maintenance_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "line_id",
        "maintenance_type",
        "work_order_count",
        round_half_even(F.expr("duration_hr / row_count"), 2).alias("avg_duration_hr"),
        round_half_even(F.col("duration_hr"), 2).alias("total_duration_hr"),
        "parts_replaced_count",
    )


def maintenance_summary(work_orders: DataFrame) -> DataFrame:
    """Summarise valid work orders per line and maintenance type.

    Orders with a null ID contribute to the durations but not to `work_order_count`.
    """
    return maintenance_from_totals(work_order_totals(work_orders))


def with_attainment(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "attainment_pct", round_half_even(percent("actual_units", "planned_units"), 2)
    )


def attainment(orders: DataFrame, *period_cols: Column | str) -> DataFrame:
    """Compute planned units, actual units and plan attainment per line and period from valid orders."""
    return (
        filter_valid_rows(orders, "line_id", "order_date")
        .groupBy("line_id", *period_cols)
        .agg(*(total(name).alias(name) for name in ("planned_units", "actual_units")))
        .transform(with_attainment)
    )


def production_attainment(orders: DataFrame, iso_year: bool = False) -> DataFrame:
    """Compute plan attainment per line, calendar year and ISO week.

    Late-December dates can fall in ISO week 1 and are then grouped with early January of the same
    calendar year. Set `iso_year` to assign them to the following year instead.
    """
    year = (
        F.expr("extract(YEAROFWEEK FROM order_date)")
        if iso_year
        else F.year("order_date")
    )
    return attainment(
        orders, year.alias("year"), F.weekofyear("order_date").alias("week")
    )


class GoldTable(NamedTuple):
    """A gold table definition. `build` takes the silver tables for `domains`, followed by the config."""

    domains: tuple[str, ...]
    build: Callable[..., DataFrame]


GOLD_TABLES = {
    "oee_daily": GoldTable(("sensor", "machine_state"), oee_daily),
    "reliability_kpis": GoldTable(
        ("machine_state",), lambda df, _: reliability_kpis(df)
    ),
    "quality_kpis": GoldTable(("quality",), lambda df, _: quality_kpis(df)),
    "maintenance_summary": GoldTable(
        ("maintenance",), lambda df, _: maintenance_summary(df)
    ),
    "production_attainment": GoldTable(
        ("erp",), lambda df, _: production_attainment(df)
    ),
}


def empty_gold(spark: SparkSession, table_name: str) -> DataFrame:
    """Return an empty DataFrame with the given gold table's schema."""
    domains, build = GOLD_TABLES[table_name]
    return build(*(empty_silver(spark, domain) for domain in domains), DEFAULT_CONFIG)
