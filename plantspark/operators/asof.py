"""As-of joins, and resampling of event logs to regular time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.functions.clock import next_period_index, period_index, period_start
from plantspark.functions.flags import all_not_null
from plantspark.operators.tables import union_by_name
from plantspark.operators.timeline import LastValue, Timeline
from plantspark.session import parallelism
from plantspark.sources.scratch import materialize

# Maximum number of grid points that one row explodes into in `regular_series`.
_TICKS_PER_CHUNK = 1440


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    event_time: str,
    column_map: Mapping[str, str],
    tiebreak: str | None = None,
    distinct: bool = False,
    ahead: bool = False,
) -> DataFrame:
    """Join each row of `df` to its key's latest event at or before its time, with no lookback limit.

    `column_map` maps output column names to columns of `events`. Among events at the same time, the
    one with the highest `tiebreak` is used. Null keys and times never match, and unmatched rows get
    nulls. `distinct` deduplicates `df` without an extra shuffle. `ahead` matches the first event
    strictly after the row instead.

    Both inputs are unioned and sorted, so the cost scales with the sum of their sizes, not the product.
    """
    payload = F.struct(
        *(F.col(source).alias(name) for name, source in column_map.items())
    )
    deduplicated_events = materialize(
        events.filter(all_not_null(*keys, event_time))
        .groupBy(*keys, F.col(event_time).alias(time))
        .agg(
            (F.max_by(payload, tiebreak) if tiebreak else F.max(payload)).alias(
                "_event"
            )
        )
    )
    is_joinable = all_not_null(*keys, time)
    timeline = Timeline.by_time(
        union_by_name([df.filter(is_joinable), deduplicated_events]).withColumn(
            "_is_point", F.isnull("_event")
        ),
        keys,
        [time, "_is_point"],
        collapse=(lambda rows: rows.distinct()) if distinct else None,
    )
    timeline = timeline.reversed() if ahead else timeline
    # With only key and time columns, duplicates are adjacent after sorting, so no task has to track every row seen.
    use_lag_dedup = distinct and set(df.columns) == {*keys, time}
    is_duplicate = (
        F.lag(F.when(F.col("_is_point"), F.col(time)))
        .over(timeline.window)
        .eqNullSafe(F.col(time))
    )
    output_filter = (
        F.col("_is_point") & ~is_duplicate if use_lag_dedup else F.col("_is_point")
    )
    scanned = timeline.scan(
        {"_match": LastValue("_event")},
        sources=F.isnotnull("_event"),
        keep=output_filter,
    )

    unjoinable = df.filter(~is_joinable)
    joined = scanned.rows.select("*", "_match.*").drop("_event", "_match")
    if distinct:
        unjoinable = unjoinable.distinct()
        joined = joined if use_lag_dedup else joined.distinct()
    return union_by_name([unjoinable, joined]).select(*df.columns, *column_map)


def regular_series(
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    tiebreak: str,
    value_columns: Sequence[str],
    step: int,
) -> DataFrame:
    """Resample each key's `value_columns` every `step` seconds by forward fill; null before its first event.

    All keys share one grid, from the earliest to the latest event, both floored to the step and
    both inclusive. The grid is generated last, by exploding each interval between two changes, so
    it is never shuffled or joined.
    """
    events = events.filter(all_not_null(*keys, time))
    tick = period_index(time, step)
    first_tick, last_tick = events.select(
        F.zeroifnull(F.min(tick)), F.zeroifnull(F.max(tick))
    ).first()
    chunk = F.expr(f"(_tick - {first_tick}) DIV {_TICKS_PER_CHUNK}")

    changes = (
        events.groupBy(*keys, next_period_index(time, step).alias("_tick"))
        .agg(
            F.max_by(F.struct(*value_columns), F.struct(time, tiebreak)).alias(
                "_change"
            )
        )
        .filter(f"_tick <= {last_tick}")
    )
    chunk_starts = (
        events.select(*keys)
        .distinct()
        .selectExpr(
            "*",
            f"explode(sequence({first_tick}L, {last_tick}L, {_TICKS_PER_CHUNK}L)) AS _tick",
        )
    )
    interval_starts = changes.join(chunk_starts, [*keys, "_tick"], "full")
    intervals = Timeline.of(interval_starts, keys, ["_tick"], chunk).scan(
        {"_held": LastValue("_change")}
    )

    next_start = F.lead("_tick").over(
        Window.partitionBy("_chunk", *keys).orderBy("_tick")
    )
    chunk_end = F.expr(
        f"least({first_tick} + (_chunk + 1) * {_TICKS_PER_CHUNK} - 1, {last_tick})"
    )
    return (
        intervals.result()
        .withColumn("_chunk", chunk)
        .repartition(parallelism(events.sparkSession), "_chunk", *keys)
        .withColumn("_until", F.coalesce(next_start - 1, chunk_end))
        .withColumn("_tick", F.explode(F.sequence("_tick", "_until")))
        .select(*keys, period_start(F.col("_tick"), step).alias(time), "_held.*")
    )
