"""Rolling means and standard deviations over time windows, computed in linear time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plantspark.functions import moments
from plantspark.functions.clock import HOUR, period_index, period_start
from plantspark.operators.tables import union_by_name
from plantspark.operators.timeline import (
    LastValue,
    Scan,
    Timeline,
    build_key_filter,
    sort_partition_count,
)
from plantspark.session import MAX_BLOCK_ROWS, MAX_KEY_ROWS
from plantspark.sources.scratch import materialize

# Length of the per-key time chunk sent to one task, as a multiple of the longest window.
_SPANS_PER_BLOCK = 8


class Moments(Scan):
    """The running count, mean and dispersion of a value."""

    def aggregate(self, value: Column | str) -> Column:
        return moments.summarise(value)

    def within_block(self, value_col: str, frame: WindowSpec) -> Column:
        return moments.summarise(value_col, frame)

    def across_blocks(self, summary_col: str, frame: WindowSpec) -> Column:
        return moments.merge_over_window(summary_col, frame)

    def merge(self, carry_col: str, local_col: str) -> Column:
        return moments.merge(carry_col, local_col)


def trailing_hours_window(
    keys: Sequence[str], hour_col: str, max_lag: int, min_lag: int
) -> WindowSpec:
    """Return a window from `max_lag` to `min_lag` hours ago, for a table with one row per key and hour index."""
    return Window.partitionBy(*keys).orderBy(hour_col).rangeBetween(-max_lag, -min_lag)


def rolling_moments(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_hours: Mapping[str, int],
) -> DataFrame:
    """Compute each row's moments of `value_col` over (time - hours, time] for each entry of `window_hours`.

    Timestamps must be unique per key. `df` is read twice.

    A sliding frame would aggregate each row once for every window that contains it. Instead, a window
    merges three partial aggregates: the suffix of the clock hour in which it starts, the full hours
    that follow, and the prefix of the current hour. Prefixes and suffixes are running aggregates within
    one hour. To align suffixes with the rows that need them, each row also emits an expiry event at the
    time it leaves the window.

    Rows are shuffled in multi-day chunks before events are generated, so only rows near the end of a
    chunk are replicated in the shuffle. Hot keys use one-hour chunks instead.
    """
    hour_index = period_index(time_col, HOUR).alias("_hour")
    block_keys = ["_hour", *keys]
    offsets = sorted({0, *window_hours.values()})
    max_block_rows = MAX_BLOCK_ROWS.of(df.sparkSession)
    hourly = materialize(
        df.groupBy(hour_index, *keys).agg(
            moments.summarise(value_col).alias("_summary"),
            (F.count("*") * len(offsets)).alias("_marks"),
        )
    )
    full_hours = {
        f"_whole_{name}": moments.merge_over_window(
            "_summary", trailing_hours_window(keys, "_hour", hours - 1, 1)
        )
        for name, hours in window_hours.items()
        if hours > 1
    }
    # Each hour gets a seed event that sorts before its rows and holds the summaries of the preceding full hours.
    seeds = hourly.withColumns(full_hours).select(
        *block_keys, *full_hours, period_start(F.col("_hour"), HOUR).alias(time_col)
    )
    seeded = union_by_name(
        [
            df.select(*keys, time_col, value_col, hour_index),
            seeds.withColumn("_leads", F.lit(True)),
        ]
    )
    row_offsets = F.when(F.col("_leads"), F.lit([0])).otherwise(F.lit(offsets))

    def explode_events(source_df: DataFrame) -> DataFrame:
        return source_df.withColumn("_age", F.explode(row_offsets)).withColumns(
            {
                time_col: F.expr(f"`{time_col}` + INTERVAL '1' HOUR * _age"),
                "_hour": F.expr("_hour + _age"),
                "_is_row": F.expr("_age = 0 AND _leads IS NULL"),
            }
        )

    max_hourly_events, total_events = hourly.select(
        F.zeroifnull(F.max("_marks")), F.zeroifnull(F.sum("_marks"))
    ).first()
    if max_hourly_events <= max_block_rows:
        chunk_hours = _SPANS_PER_BLOCK * offsets[-1]
        chunk_sizes = hourly.groupBy(*keys, F.expr(f"_hour DIV {chunk_hours}")).agg(
            F.sum("_marks").alias("_marks")
        )
        oversized_chunks = chunk_sizes.filter(
            F.col("_marks") > MAX_KEY_ROWS.of(df.sparkSession)
        )
        is_hot_key = build_key_filter(oversized_chunks.select(*keys).distinct(), keys)

        def get_chunk_id(hour: Column) -> Column:
            return F.when(F.lit(is_hot_key), hour).otherwise(
                F.floor(hour / chunk_hours)
            )

        target_chunks = F.array_distinct(
            F.array(*(get_chunk_id(F.col("_hour") + offset) for offset in offsets))
        )
        num_partitions = sort_partition_count(df.sparkSession, total_events)
        partitioned = seeded.withColumn(
            "_stretch", F.explode(target_chunks)
        ).repartition(num_partitions, "_stretch", *keys)
        chunk_events = explode_events(partitioned).filter(
            get_chunk_id(F.col("_hour")) == F.col("_stretch")
        )
        timeline = Timeline(
            chunk_events,
            [*block_keys, "_stretch"],
            [time_col, "_is_row"],
            split=False,
            gathered=True,
        )
    else:
        timeline = Timeline.in_blocks(
            explode_events(seeded), block_keys, [time_col, "_is_row"], crowded=True
        )

    suffix_scans = {
        name: Moments(F.expr(f"if(_age = {hours}, `{value_col}`, NULL)"))
        for name, hours in window_hours.items()
    }
    partial_moments = (
        timeline.reversed()
        .scan(suffix_scans)
        .transform(lambda scanned: scanned.filter("_age = 0"))
        .reversed()
        .scan(
            {
                "_head": Moments(value_col),
                **{name: LastValue(name) for name in full_hours},
            }
        )
        .result()
        .filter("_is_row")
    )
    merge_cols = {
        name: [f"_whole_{name}", "_head"] if hours > 1 else ["_head"]
        for name, hours in window_hours.items()
    }
    return moments.merge_summary_columns(partial_moments, [*keys, time_col], merge_cols)
