"""Data-quality scores from 0 to 100, computed over all rows of a table, including invalid ones."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, SCORE_WEIGHTS, PlantConfig
from plantspark.functions.flags import (
    sum_equals,
    all_in_range,
    null_to_false,
    in_range,
    is_one_of,
    is_positive,
    all_not_null,
)
from plantspark.functions.numeric import percent, round_half_even, format_decimal
from plantspark.operators.tables import union_by_name
from plantspark.operators.timeline import LastValue, Timeline
from plantspark.sources import feeds
from plantspark.sources.feeds import INGEST_SEQ, conform

DIMENSIONS = tuple(SCORE_WEIGHTS)

# Maps each dimension to its check: an aggregate expression that returns a percentage.
Checks = dict[str, Column]

# Columns included in each domain's completeness score. Readings also require the measurement columns.
_REQUIRED_COLUMNS = {
    "sensor": ("timestamp", "line_id", "machine_state"),
    "machine_state": (
        "event_id",
        "line_id",
        "machine_state",
        "event_timestamp",
        "duration_min",
    ),
    "quality": (
        "inspection_id",
        "line_id",
        "timestamp",
        "total_inspected",
        "passed",
        "failed",
    ),
    "maintenance": (
        "work_order_id",
        "line_id",
        "maintenance_type",
        "start_timestamp",
        "duration_hr",
    ),
    "erp": ("order_id", "line_id", "order_date", "planned_units", "actual_units"),
}


def score_column(dimension: str) -> str:
    return f"score_{dimension}"


def completeness(df: DataFrame, required_cols: Sequence[str]) -> Column:
    """Return the percentage of non-null values in the required columns, ignoring any not in `df`."""
    columns = [name for name in required_cols if name in df.columns]
    non_null_count_sql = " + ".join(f"count(`{name}`)" for name in columns) or "0"
    return F.expr(
        f"coalesce(try_divide({non_null_count_sql}, count(*) * {len(columns)}) * 100, 0)"
    )


def pass_rate(rule: Column) -> Column:
    """Return the percentage of rows that satisfy `rule`."""
    return percent(F.count_if(rule), F.count("*"))


def uniqueness(key_cols: Sequence[str]) -> Column:
    """Return the distinct key count as a percentage of rows. Null counts as a regular key value."""
    return percent(F.count_distinct(F.struct(*key_cols)), F.count("*"))


def required_columns(domain: str, config: PlantConfig) -> list[str]:
    return [
        *_REQUIRED_COLUMNS[domain],
        *(config.measurements if domain == feeds.SENSOR.domain else []),
    ]


def _sensor_checks(config: PlantConfig) -> Checks:
    """Build the checks for silver sensor readings.

    Cleaning deduplicates by line and timestamp, and each line's readings are evaluated in time order,
    so uniqueness and freshness always pass. `score_raw_readings` measures both before cleaning.
    """
    return {
        "validity": pass_rate(all_in_range(config.sensor_ranges)),
        "consistency": pass_rate(is_one_of("machine_state", config.machine_states)),
        "uniqueness": pass_rate(F.lit(True)),
        "freshness": pass_rate(F.lit(True)),
    }


def _machine_state_checks(config: PlantConfig) -> Checks:
    return {
        "validity": pass_rate(is_one_of("machine_state", config.machine_states)),
        "consistency": pass_rate(is_positive("duration_min")),
        "uniqueness": uniqueness(feeds.MACHINE_STATE.key),
        "freshness": pass_rate(F.expr("end_timestamp > event_timestamp")),
    }


def _quality_checks(config: PlantConfig) -> Checks:
    return {
        "validity": pass_rate(sum_equals("passed", "failed", "total_inspected")),
        "consistency": pass_rate(in_range("first_pass_yield", config.yield_range)),
        "uniqueness": uniqueness(feeds.QUALITY.key),
        "freshness": pass_rate(all_not_null("timestamp")),
    }


def _maintenance_checks(config: PlantConfig) -> Checks:
    return {
        "validity": pass_rate(is_one_of("maintenance_type", config.maintenance_types)),
        "consistency": pass_rate(is_positive("duration_hr")),
        "uniqueness": uniqueness(feeds.MAINTENANCE.key),
        "freshness": pass_rate(all_not_null("start_timestamp")),
    }


def _erp_checks(config: PlantConfig) -> Checks:
    return {
        "validity": pass_rate(is_positive("planned_units")),
        "consistency": pass_rate(in_range("attainment_pct", config.attainment_range)),
        "uniqueness": uniqueness(feeds.ERP.key),
        "freshness": pass_rate(all_not_null("order_date")),
    }


_CHECK_BUILDERS = {
    "sensor": _sensor_checks,
    "machine_state": _machine_state_checks,
    "quality": _quality_checks,
    "maintenance": _maintenance_checks,
    "erp": _erp_checks,
}


def domain_checks(
    domain: str, df: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> Checks:
    """Build a domain's five checks. Callers can extend or override them before passing them to `score`."""
    return {
        "completeness": completeness(df, required_columns(domain, config)),
        **_CHECK_BUILDERS[domain](config),
    }


def composite_score(
    dimensions: Sequence[str], weights: Mapping[str, float] | None = None
) -> Column:
    """Return the weighted mean of the dimensions' score columns.

    Weights are renormalised over the given dimensions. Dimensions without a weight are excluded, and
    if none remain the result is 0. The default weights apply when `weights` is None or empty.
    """
    weights = weights or SCORE_WEIGHTS
    active_weights = {
        dimension: weights[dimension]
        for dimension in dimensions
        if weights.get(dimension)
    }
    if not sum(active_weights.values()):
        return F.lit(0.0)
    weighted_sum_sql = " + ".join(
        f"`{score_column(name)}` * {weight}" for name, weight in active_weights.items()
    )
    return round_half_even(F.expr(weighted_sum_sql) / sum(active_weights.values()), 2)


def score(
    df: DataFrame,
    checks: Checks,
    weights: Mapping[str, float] | None = None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute `row_count`, each check's score and the composite in one scan, overall or per group."""
    scores = [
        round_half_even(check, 2).alias(score_column(name))
        for name, check in checks.items()
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("row_count"), *scores)
        .withColumn("composite_score", composite_score(list(checks), weights))
    )


def score_domains(
    silver_tables: Mapping[str, DataFrame], config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row of scores per silver table. `silver_tables` is keyed by domain."""
    return union_by_name(
        score(df, domain_checks(domain, df, config), config.score_weights).select(
            F.lit(domain).alias("domain"), "*"
        )
        for domain, df in silver_tables.items()
    )


def flag_out_of_order(readings: DataFrame) -> DataFrame:
    """Add `_out_of_order`, true when a reading is older than the line's previously ingested reading."""
    # Replace nulls with the minimum timestamp so a reading that follows a null timestamp is in order.
    event_time = F.expr("coalesce(timestamp, TIMESTAMP_NTZ '0001-01-01 00:00:00')")
    return (
        Timeline.by_number(
            readings.filter(all_not_null("line_id")), ["line_id"], INGEST_SEQ
        )
        .scan({"_previous": LastValue(event_time, exclusive=True)})
        .result()
        .select(
            *readings.columns,
            null_to_false(F.expr("timestamp < _previous")).alias("_out_of_order"),
        )
    )


def score_raw_readings(
    readings: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
    group_cols: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Score raw readings that have a `line_id`, including duplicates, nulls and out-of-order rows."""
    flagged = flag_out_of_order(conform(readings, feeds.SENSOR))
    checks = domain_checks(feeds.SENSOR.domain, flagged, config) | {
        "uniqueness": uniqueness(feeds.SENSOR.key),
        "freshness": pass_rate(~F.col("_out_of_order")),
    }
    return score(flagged, checks, config.score_weights, group_cols)


def issues(
    scores: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
    group_cols: Sequence[str] = ("domain",),
) -> DataFrame:
    """Compare each score with its threshold, adding the gap and a message when it is strictly below."""
    prefix = score_column("")
    dimensions = [
        name.removeprefix(prefix) for name in scores.columns if name.startswith(prefix)
    ]
    score_structs = [
        F.struct(
            F.lit(name).alias("dimension"),
            F.col(score_column(name)).alias("score"),
            F.lit(config.threshold(name)).alias("threshold"),
        )
        for name in dimensions
    ]
    is_issue = null_to_false(F.expr("score < threshold"))
    message = F.format_string(
        "%s below threshold (%s%% < %s%%; gap: %s%%)",
        F.initcap("dimension"),
        F.expr("string(bround(CAST(score AS DECIMAL(9, 2)), 1))"),
        format_decimal(F.col("threshold")),
        format_decimal(F.col("gap")),
    )
    return (
        scores.select(*group_cols, F.inline(F.array(*score_structs)))
        .withColumn("is_issue", is_issue)
        .withColumn(
            "gap", F.when(is_issue, round_half_even(F.expr("threshold - score"), 2))
        )
        .withColumn("message", F.when(is_issue, message))
    )
