"""Silver tables: typed, validated records.

Invalid rows are flagged rather than dropped, so downstream metrics can choose whether to include
them. Flags are never null, and columns not covered by the rules pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.config import DEFAULT_CONFIG, PlantConfig
from plantspark.functions.clock import shift_label
from plantspark.functions.flags import (
    sum_equals,
    null_to_false,
    in_range,
    is_one_of,
    is_positive,
    all_not_null,
)
from plantspark.operators.dedup import (
    deduplicate_by_timestamp,
    keep_first,
    duplicate_count,
)
from plantspark.operators.fill import fill_gaps, filled
from plantspark.operators.tables import empty_table, union_by_name
from plantspark.operators.timeline import RunningMax, LastValue, Timeline
from plantspark.sources import feeds
from plantspark.sources.added_columns import (
    has_masked_columns,
    mask_added_columns,
    rename_reserved_columns,
    unmask_added_columns,
)
from plantspark.sources.feeds import (
    INGEST_SEQ,
    Feed,
    conform,
    parse_times,
    require_arrival,
)


def range_flag(measurement: str) -> str:
    """Return the name of the flag column that marks a raw measurement as present and in range."""
    return f"_{measurement}_valid"


def with_validation_flags(df: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """Add the flag columns and `_is_valid`, which is true when all flags are true."""
    return df.withColumns(flags).withColumn("_is_valid", F.expr(" AND ".join(flags)))


def filter_valid_rows(silver_df: DataFrame, *required_cols: str) -> DataFrame:
    """Return the valid rows of a silver table that have no nulls in `required_cols`."""
    valid_df = silver_df.filter("_is_valid")
    return valid_df.filter(all_not_null(*required_cols)) if required_cols else valid_df


def flag_readings(
    readings: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag unknown machine states, and measurements that are missing or out of range."""
    range_checks = {
        range_flag(m): in_range(m, bounds) for m, bounds in config.sensor_ranges.items()
    }
    is_known_state = is_one_of("machine_state", config.machine_states)
    return with_validation_flags(
        readings, {"_state_valid": is_known_state, **range_checks}
    )


def with_calendar(
    readings: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add the date, hour, shift and ISO week of `timestamp`. A night shift spans two dates."""
    return readings.withColumns(
        {
            "date": F.to_date("timestamp"),
            "hour": F.hour("timestamp"),
            "shift": shift_label("timestamp", config.shifts),
            "week": F.weekofyear("timestamp"),
        }
    )


def _row_count(df: DataFrame) -> Column:
    return df.select(F.count("*")).scalar()


def clean_sensor(
    readings: DataFrame,
    config: PlantConfig = DEFAULT_CONFIG,
    fill: bool = True,
    by_date: bool = False,
) -> DataFrame:
    """Deduplicate readings, flag invalid ones, impute missing values and add calendar columns.

    Deduplication keeps the first reading ingested per line and timestamp, even if a later one is
    cleaner. Flags describe the raw values, so an imputed row remains invalid. Rows with a null line
    or timestamp are neither imputed nor used for imputation. Callers that read only valid values
    can skip imputation with `fill=False`. With `by_date`, each output partition holds few dates,
    so the result can be written partitioned by date without another shuffle.
    """
    readings = conform(require_arrival(readings, feeds.SENSOR), feeds.SENSOR)
    if by_date:
        readings = readings.withColumn("_date", F.to_date("timestamp"))
    has_key = all_not_null("line_id", "timestamp")
    series_args = (readings.filter(has_key), ["line_id"], "timestamp", INGEST_SEQ)
    fill_cols = config.measurements if fill else []
    if fill_cols:
        keyed_df = fill_gaps(
            *series_args,
            fill_cols,
            cluster_by="_date" if by_date else None,
            bulky=has_masked_columns(readings),
        )
    else:
        keyed_df = deduplicate_by_timestamp(*series_args, in_order=by_date).result()
    null_key_df = keep_first(readings.filter(~has_key), feeds.SENSOR.key, INGEST_SEQ)
    deduped_df = (
        union_by_name([null_key_df.hint("rebalance", "_date"), keyed_df]).drop("_date")
        if by_date
        else union_by_name([null_key_df, keyed_df])
    )
    # With `by_date`, large results come from an intermediate table, so counting rows avoids a shuffle by key.
    dropped_count = (
        _row_count(readings) - _row_count(deduped_df)
        if by_date
        else duplicate_count(readings, feeds.SENSOR.key)
    )
    return (
        deduped_df.withColumn("_duplicate_dropped", dropped_count)
        .transform(flag_readings, config)
        .withColumns({m: F.coalesce(m, filled(m)) for m in fill_cols})
        .drop(*map(filled, fill_cols))
        .transform(with_calendar, config)
    )


def clean_machine_state(
    states: DataFrame, config: PlantConfig = DEFAULT_CONFIG, nested: bool = False
) -> DataFrame:
    """Flag unknown labels, and periods that start before the line's previous period has ended.

    Only the immediately preceding period is checked, whether valid or not. With `nested`, all earlier
    periods are checked, which also catches the second of two short periods inside a long one.
    """
    states = conform(require_arrival(states, feeds.MACHINE_STATE), feeds.MACHINE_STATE)
    has_line_and_start = all_not_null("line_id", "event_timestamp")
    # Treat an open-ended period as zero-length so that later periods do not overlap it.
    period_end = F.coalesce("end_timestamp", "event_timestamp")
    timeline = Timeline.by_time(
        states.filter(has_line_and_start), ["line_id"], ["event_timestamp", INGEST_SEQ]
    ).scan(
        {
            "_previous_end": (RunningMax if nested else LastValue)(
                period_end, exclusive=True
            )
        }
    )
    return (
        union_by_name([states.filter(~has_line_and_start), timeline.result()])
        .withColumns(
            {
                "_state_valid": is_one_of("machine_state", config.machine_states),
                "_overlap": null_to_false(F.expr("event_timestamp < _previous_end")),
            }
        )
        .withColumn("_is_valid", F.expr("_state_valid AND NOT _overlap"))
        .drop("_previous_end")
    )


def clean_quality(
    inspections: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag inconsistent unit counts and out-of-range yields, and add the date and ISO week."""
    flags = {
        "_totals_consistent": sum_equals("passed", "failed", "total_inspected")
        & sum_equals("scrap_count", "rework_count", "failed"),
        "_fpy_valid": in_range("first_pass_yield", config.yield_range),
    }
    return with_validation_flags(
        conform(inspections, feeds.QUALITY), flags
    ).withColumns({"date": F.to_date("timestamp"), "week": F.weekofyear("timestamp")})


def clean_maintenance(
    work_orders: DataFrame, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag work orders without a positive duration."""
    flags = {"_duration_valid": is_positive("duration_hr")}
    return with_validation_flags(conform(work_orders, feeds.MAINTENANCE), flags)


def clean_erp(orders: DataFrame, config: PlantConfig = DEFAULT_CONFIG) -> DataFrame:
    """Flag production orders whose reported plan attainment is out of range."""
    flags = {"_attainment_valid": in_range("attainment_pct", config.attainment_range)}
    return with_validation_flags(conform(orders, feeds.ERP), flags)


CLEANERS: dict[str, Callable[[DataFrame, PlantConfig], DataFrame]] = {
    feeds.SENSOR.domain: clean_sensor,
    feeds.MACHINE_STATE.domain: clean_machine_state,
    feeds.QUALITY.domain: clean_quality,
    feeds.MAINTENANCE.domain: clean_maintenance,
    feeds.ERP.domain: clean_erp,
}


def derived_columns(feed: Feed, config: PlantConfig) -> list[str]:
    """Return the names of the columns that cleaning adds to a feed."""
    range_flags = map(range_flag, config.measurements)
    cols_by_domain = {
        feeds.SENSOR.domain: [
            "_duplicate_dropped",
            "_state_valid",
            *range_flags,
            "date",
            "hour",
            "shift",
            "week",
        ],
        feeds.MACHINE_STATE.domain: ["_state_valid", "_overlap"],
        feeds.QUALITY.domain: ["_totals_consistent", "_fpy_valid", "date", "week"],
        feeds.MAINTENANCE.domain: ["_duration_valid"],
        feeds.ERP.domain: ["_attainment_valid"],
    }
    return [*cols_by_domain[feed.domain], "_is_valid"]


def clean_feed(
    records: DataFrame, feed: Feed, config: PlantConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Clean a feed, preserving any extra columns added by its source.

    A source column whose name collides with a derived column is prefixed with `source_`. Sensor
    readings are returned clustered by date, with few dates per partition.
    """
    records = rename_reserved_columns(
        parse_times(records, feed), derived_columns(feed, config)
    )
    cleaner = (
        partial(clean_sensor, by_date=True)
        if feed.domain == feeds.SENSOR.domain
        else CLEANERS[feed.domain]
    )
    return unmask_added_columns(
        cleaner(
            mask_added_columns(records, [*feed.all_columns, *config.measurements]),
            config,
        )
    )


def empty_silver(spark: SparkSession, domain: str) -> DataFrame:
    """Return an empty DataFrame with the domain's silver schema."""
    return CLEANERS[domain](
        empty_table(spark, feeds.FEEDS_BY_DOMAIN[domain].schema), DEFAULT_CONFIG
    )
