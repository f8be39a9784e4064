"""Maximum-likelihood Weibull fits of many groups at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantspark.functions.numeric import log_histogram_bin
from plantspark.operators.tables import aggregate_joined
from plantspark.sources.scratch import materialize

# Values in a histogram bin are replaced by their mean, which adds a relative error below 1e-8 to the fit.
_RESOLUTION = 4096

# Relative tolerance below which a difference between sums is treated as rounding error.
_EPSILON = 1e-12

_BISECTION_STEPS = 56

_WEIGHT_SUM_SQL = (
    "aggregate(cells, 0D, (total, c) -> total + c.n * exp(-{shape} * c.depth))"
)
_WEIGHTED_DEPTH_SUM_SQL = "aggregate(cells, 0D, (total, c) -> total + c.n * c.depth * exp(-{shape} * c.depth))"


def fit_weibull(
    lifetimes: DataFrame, keys: Sequence[str], min_observed: int = 3
) -> DataFrame:
    """Fit a two-parameter Weibull distribution per group, returning `lifetime_count`, `shape` and `scale`.

    `lifetimes` has a positive `duration`, which is right-censored unless `observed`. Groups with
    fewer than `min_observed` observed lifetimes, or whose observed lifetimes are all equal, are omitted.

    `depth` is the log ratio of the group's longest duration to a row's duration. The likelihood is
    maximized where `1 / shape` plus the mean depth, weighted by `exp(-shape * depth)`, equals the
    mean observed depth. Each group is reduced to a bounded-size histogram of depths, on which
    that equation is solved by bisection.
    """
    observed_sql = "if(observed, duration, NULL)"
    group_stats = materialize(
        lifetimes.groupBy(*keys)
        .agg(
            F.max("duration").alias("longest"),
            F.count_if("observed").alias("lifetime_count"),
            F.expr(f"max({observed_sql}) / min({observed_sql}) - 1 AS spread"),
        )
        .filter(f"lifetime_count >= {min_observed} AND spread > {_EPSILON}")
    )
    group_cols = [*keys, "longest", "lifetime_count"]
    log_ratios = (
        lifetimes.join(group_stats, list(keys))
        .withColumn("depth", F.expr("ln(longest / duration)"))
        .withColumn("_cell", log_histogram_bin("depth", _RESOLUTION))
    )
    bins = aggregate_joined(
        log_ratios,
        [*group_cols, "_cell"],
        F.expr("struct(avg(depth) AS depth, count(*) AS n) AS cell"),
        F.expr("sum(if(observed, depth, 0)) AS observed_depth"),
    )
    histograms = bins.groupBy(*group_cols).agg(
        F.expr("sort_array(collect_list(cell)) AS cells"),
        F.expr("sum(cell.n) AS size"),
        F.expr("sum(observed_depth) / lifetime_count AS mean_depth"),
    )

    # The weighted mean depth lies between 0 and ln(size) / shape, which brackets the solution.
    bracket = "struct(1 / mean_depth AS low, (1 + ln(size)) / mean_depth AS high)"
    midpoint = "((b.low + b.high) / 2)"
    weighted_mean = f"{_WEIGHTED_DEPTH_SUM_SQL} / {_WEIGHT_SUM_SQL}".format(
        shape=midpoint
    )
    bisection_step = f"""if(1 / {midpoint} + {weighted_mean} > mean_depth,
                   struct({midpoint} AS low, b.high AS high), struct(b.low AS low, {midpoint} AS high))"""
    shape = f"aggregate(sequence(1, {_BISECTION_STEPS}), {bracket}, (b, step) -> {bisection_step}, b -> {midpoint})"
    scale = f"longest * pow({_WEIGHT_SUM_SQL.format(shape='shape')} / lifetime_count, 1 / shape)"
    return histograms.withColumn("shape", F.expr(shape)).selectExpr(
        *keys, "lifetime_count", "shape", f"{scale} AS scale"
    )
