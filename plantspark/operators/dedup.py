"""Deduplication of records by arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantspark.functions.clock import HOUR, period_index
from plantspark.operators.timeline import Timeline


def keep_first(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the first row per key, sorted by `order`. Null keys compare equal.

    Spark also applies the rank filter before the shuffle, so each task shuffles only one row even
    for a heavily duplicated key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_by_timestamp(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    arrival: str,
    skewed: bool | None = None,
    in_order: bool = False,
    size: int = 0,
    bulky: bool = False,
) -> Timeline:
    """Keep the first row to arrive per non-null key and time, and return a timeline of hourly blocks.

    Later ordered steps reuse its single shuffle and sort. Passing `skewed` (whether any hourly block
    is oversized) and the row count `size` avoids a counting pass. If `in_order` is set and there is no
    skew, each task gets one contiguous time range. See `Timeline.gather` for `bulky`.
    """
    deduplicate = partial(keep_first, keys=[time, *keys], order=arrival)
    hour = period_index(time, HOUR)
    timeline = Timeline.in_blocks(
        df, keys, [time, arrival], hour, deduplicate, skewed, size
    )
    return deduplicate_timeline(timeline.gather(in_order, bulky))


def deduplicate_timeline(timeline: Timeline) -> Timeline:
    """Deduplicate each block on the leading sort column, keeping the first row."""
    time = timeline.order[0]
    is_first = ~F.lag(time).over(timeline.window).eqNullSafe(F.col(time))
    return timeline.with_columns({"_is_first": is_first}).transform(
        lambda rows: rows.filter("_is_first").drop("_is_first")
    )


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Count the rows that `keep_first` drops, as a scalar subquery. Reads only the keys and needs no sort."""
    return df.groupBy(*keys).count().select(F.sum(F.col("count") - 1)).scalar()
