"""Operators on time intervals. Intervals are half-open: [start, end)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.functions.clock import (
    DAY,
    exact_seconds,
    period_index,
    seconds_interval,
)
from plantspark.operators.tables import union_by_name
from plantspark.operators.timeline import RunningMax, RunningMin, Timeline, RunningSum


def split_by_time_of_day(
    intervals: DataFrame,
    start_col: str,
    end_col: str,
    hour_ranges: Sequence[tuple[str, int, int]],
) -> DataFrame:
    """Split intervals at midnight and at the boundaries of the named hour ranges that make up a day.

    Each segment has its `date`, its hour range name in `stretch`, its bounds `_from` and `_to`, and
    its exact duration in `seconds`.
    """
    range_structs = F.array(
        *(
            F.struct(
                F.lit(name).alias("stretch"),
                F.lit(start_hour).alias("_from"),
                F.lit(end_hour).alias("_to"),
            )
            for name, start_hour, end_hour in hour_ranges
        )
    )
    add_hours_sql = "CAST(date AS TIMESTAMP_NTZ) + INTERVAL '1' HOUR *"
    return (
        intervals.filter(F.col(end_col) > F.col(start_col))
        .withColumn(
            "date", F.explode(F.sequence(F.to_date(start_col), F.to_date(end_col)))
        )
        .select("*", F.inline(range_structs))
        .withColumns(
            {
                "_from": F.expr(f"greatest(`{start_col}`, {add_hours_sql} _from)"),
                "_to": F.expr(f"least(`{end_col}`, {add_hours_sql} _to)"),
            }
        )
        .filter("_to > _from")
        .withColumn("seconds", exact_seconds("_from", "_to"))
    )


def peak_load(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    weight_col: str,
) -> DataFrame:
    """Return each key's maximum total weight of concurrent intervals (`peak`) and when it first occurs (`peak_at`).

    Keys and timestamps must be non-null. Starts and ends are netted per timestamp, so adjacent
    intervals do not overlap.
    """
    deltas = intervals.selectExpr(
        *keys,
        f"stack(2, `{start_col}`, `{weight_col}`, `{end_col}`, -`{weight_col}`) AS (at, step)",
    )
    net_deltas = deltas.groupBy(*keys, "at").agg(F.sum("step").alias("step"))
    loads = (
        Timeline.by_time(net_deltas, keys, ["at"])
        .scan({"load": RunningSum("step")})
        .result()
    )
    return loads.groupBy(*keys).agg(
        F.max("load").alias("peak"), F.expr("min_by(at, struct(-load, at)) AS peak_at")
    )


def interval_coverage(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute coverage, overlap and gap metrics per key, from its first start to its last end.

    Only intervals of positive duration are included. `overlap_count` counts those that start before
    an earlier one ends, and `excess_seconds` is their redundant coverage. `covered_seconds` is the
    duration of the union, which has `gap_count` gaps totalling `gap_seconds`. Adjacent intervals
    neither overlap nor leave a gap.
    """
    # Intervals with the same start are all contained in the longest one.
    per_start = (
        intervals.filter(F.col(end_col) > F.col(start_col))
        .groupBy(*keys, F.col(start_col).alias("start"))
        .agg(
            F.max(end_col).alias("end"),
            F.count("*").alias("periods"),
            F.sum(exact_seconds(start_col, end_col)).alias("length"),
        )
    )
    with_prior_max_end = Timeline.by_time(per_start, keys, ["start"]).scan(
        {"reach": RunningMax("end", exclusive=True)}
    )
    segments = with_prior_max_end.result().selectExpr(
        "*",
        "greatest(start, reach) AS new_from",
        "greatest(end, reach) AS new_to",
        "least(start, reach) AS gap_from",
    )
    covered_seconds = F.sum(exact_seconds("new_from", "new_to"))
    return segments.groupBy(*keys).agg(
        F.sum("periods").alias("period_count"),
        F.expr("sum(if(start < reach, periods, periods - 1)) AS overlap_count"),
        covered_seconds.alias("covered_seconds"),
        (F.sum("length") - covered_seconds).alias("excess_seconds"),
        F.expr("count_if(start > reach) AS gap_count"),
        F.sum(exact_seconds("gap_from", "start")).alias("gap_seconds"),
    )


def match_overlaps(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the candidates that overlap each probe interval, and find the earliest match.

    A candidate matches if it starts before the probe ends and ends after the probe starts.

    Both inputs need non-null keys, `start` and `end`. Probes have a unique `id` and a positive
    duration; candidates have a `label`, which breaks ties with nulls last. The result has `id`,
    `match_count`, `first_start` and `first_label`.

    A reverse sweep line avoids a pairwise join. The match count is the number of candidates that
    end after the probe's start, minus the number that start at or after its end.
    """
    events = union_by_name(
        [
            candidates.selectExpr(
                *keys, "start AS at", "2 AS turn", "int(start <= end) AS starts"
            ),
            probes.selectExpr(*keys, "end AS at", "1 AS turn", "id", "false AS opens"),
            probes.selectExpr(
                *keys, "start AS at", "1 AS turn", "id", "true AS opens", "end"
            ),
            candidates.selectExpr(
                *keys,
                "end AS at",
                "0 AS turn",
                "int(start <= end) AS ends",
                "struct(start, label IS NULL AS unlabelled, label) AS other",
            ),
        ]
    )
    sweep_counts = (
        Timeline.by_time(events, keys, ["at", "turn"])
        .reversed()
        .scan(
            {
                "starting": RunningSum("starts"),
                "ending": RunningSum("ends"),
                "earliest": RunningMin("other"),
            }
        )
        .result()
        .filter("turn = 1")
        .selectExpr(
            "id",
            "if(opens, ending, -starting) AS matches",
            "if(earliest.start < end, earliest, NULL) AS earliest",
        )
    )
    return (
        union_by_name([sweep_counts, _count_inverted_matches(probes, candidates, keys)])
        .groupBy("id")
        .agg(
            F.zeroifnull(F.sum("matches")).alias("match_count"),
            F.min("earliest").alias("first"),
        )
        .selectExpr(
            "id",
            "match_count",
            "first.start AS first_start",
            "first.label AS first_label",
        )
    )


def _count_inverted_matches(
    probes: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count matches for malformed candidates (end before start), which the sweep does not count.

    They match only when strictly contained in a probe, so they are found with a range join binned by day.
    """
    inverted = (
        candidates.filter("end < start")
        .groupBy(*keys, F.col("end").alias("low"), F.col("start").alias("high"))
        .agg(F.count("*").alias("matches"))
        .withColumn("day", period_index("low", DAY))
    )
    days = F.explode(F.sequence(period_index("start", DAY), period_index("end", DAY)))
    return (
        probes.withColumn("day", days)
        .join(inverted, [*keys, "day"])
        .filter("start < low AND high < end")
        .select("id", "matches")
    )


def sum_points_in_periods(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    duration: int,
    columns: Sequence[str],
) -> DataFrame:
    """Add `point_count` and the sums of `columns` over the points in each interval.

    Intervals start at `time_col`, last `duration` seconds and may overlap. Keys and timestamps must
    be non-null.

    Each point is read once, however many intervals contain it. Time is divided into bins of
    `duration` seconds, which are split into segments at every interval boundary. An interval's total
    combines the segments from its start to the end of that bin with those of the next bin up to its end.
    """
    bounds = F.explode(
        F.array(time_col, F.col(time_col) + seconds_interval(duration))
    ).alias(time_col)
    events = union_by_name(
        [
            intervals.select(*keys, bounds).withColumn("point_count", F.lit(0)),
            points.select(*keys, time_col, *columns, F.lit(1).alias("point_count")),
        ]
    ).withColumn("_slot", period_index(time_col, duration))

    bin_keys = ["_slot", *keys]
    sum_cols = ["point_count", *columns]
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    segments = (
        Timeline.in_blocks(events, bin_keys, [time_col, "point_count"])
        .scan({"_cut": RunningMax(F.expr(f"if(point_count = 0, `{time_col}`, NULL)"))})
        .result()
        .groupBy(*bin_keys, "_cut")
        .agg(*sum_exprs)
    )

    bin_window = Window.partitionBy(*bin_keys)
    suffix_frame = bin_window.orderBy(F.desc("_cut")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_frame = bin_window.orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    partial_sums = [
        F.struct(
            start.alias(time_col),
            *(F.sum(name).over(frame).alias(name) for name in sum_cols),
        )
        for start, frame in (
            (F.col("_cut"), suffix_frame),
            (F.col("_cut") - seconds_interval(duration), prefix_frame),
        )
    ]
    totals_by_start = (
        segments.withColumn("_halves", F.array(*partial_sums))
        .filter("_cut IS NOT NULL")
        .select(*keys, F.inline("_halves"))
        .groupBy(*keys, time_col)
        .agg(*sum_exprs)
    )
    return intervals.join(totals_by_start, [*keys, time_col])


def assign_episode_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Sessionize each key's intervals: those at most `max_gap_seconds` apart share an `episode` ID.

    Pre-aggregate points into one interval per tumbling window of `max_gap_seconds`. The number of
    rows per key is then bounded by the time range, regardless of the number of points.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prior_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_after_gap",
            F.col(start_col) > prior_max_end + seconds_interval(max_gap_seconds),
        )
        .withColumn("episode", F.count_if("_after_gap").over(window))
        .drop("_after_gap")
    )
