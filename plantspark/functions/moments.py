"""Mergeable summary statistics for computing means and standard deviations.

A summary is a struct of the count `n`, the `mean` and the sum of squared deviations `m2`, or null
for empty input. Merging uses the pairwise algorithm of Chan, Golub and LeVeque (1983). Unlike sums
of squares, it is numerically stable on low-variance signals and gives exactly 0 for equal values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

_FIELDS = ("n", "mean", "m2")


def summarise(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Aggregate the values of a group or window frame into a summary."""
    aggregates = [F.count(value), F.sum(value), F.max(value), F.var_pop(value)]
    count, total, any_value, variance = (
        [agg.over(window) for agg in aggregates] if window else aggregates
    )
    mean_value = F.when(variance == 0, any_value).otherwise(total / count)
    return _build_summary(count, mean_value, variance * count)


def merge(left_col: str, right_col: str) -> Column:
    """Merge the summaries of two disjoint sets."""
    a, b = f"`{left_col}`", f"`{right_col}`"
    count = f"({a}.n + {b}.n)"
    delta = f"({a}.mean - {b}.mean)"
    return F.expr(f"""
        CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE named_struct(
            'n', {count},
            'mean', if({delta} = 0, {a}.mean, ({a}.mean * {a}.n + {b}.mean * {b}.n) / {count}),
            'm2', {a}.m2 + {b}.m2 + {delta} * {delta} * {a}.n * {b}.n / {count})
        END""")


def merge_summary_columns(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    sources_by_target: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return `passthrough_cols` and each target summary merged with its source summaries, in order.

    Several struct merges in one stage generate a method that is too large for the JVM to compile,
    so the summaries are flattened into scalar columns first.
    """

    def get_flat_names(summary: str) -> list[str]:
        return [f"_{field}_{summary}" for field in _FIELDS]

    summaries = chain(sources_by_target, *sources_by_target.values())
    fields = {
        name: F.col(summary)[field]
        for summary in summaries
        for name, field in zip(get_flat_names(summary), _FIELDS)
    }
    flat_df = df.select(
        *passthrough_cols,
        *(F.coalesce(field, F.lit(0.0)).alias(name) for name, field in fields.items()),
    )
    for summary, sources in sources_by_target.items():
        for source in sources:
            (a_n, a_mean, a_m2), (b_n, b_mean, b_m2) = (
                map(F.col, get_flat_names(name)) for name in (summary, source)
            )
            count, delta = a_n + b_n, a_mean - b_mean
            weighted_mean = (a_mean * a_n + b_mean * b_n) / count
            merged_mean = (
                F.when(a_n == 0, b_mean)
                .when((b_n == 0) | (delta == 0), a_mean)
                .otherwise(weighted_mean)
            )
            m2 = (
                a_m2
                + b_m2
                + F.when(a_n * b_n == 0, 0.0).otherwise(
                    delta * delta * a_n * b_n / count
                )
            )
            flat_df = flat_df.withColumns(
                dict(zip(get_flat_names(summary), (count, merged_mean, m2)))
            )
    return flat_df.select(
        *passthrough_cols,
        *(
            _build_summary(*map(F.col, get_flat_names(summary))).alias(summary)
            for summary in sources_by_target
        ),
    )


def merge_over_window(summary: str, window: WindowSpec) -> Column:
    """Merge the summaries of disjoint sets over a window frame, which should be reasonably small."""

    def window_agg(template: str) -> Column:
        return F.expr(template.format(s=f"`{summary}`")).over(window)

    count = window_agg("sum({s}.n)")
    min_mean = window_agg("min({s}.mean)")
    max_mean = window_agg("max({s}.mean)")
    merged_mean = F.when(min_mean == max_mean, min_mean).otherwise(
        window_agg("sum({s}.mean * {s}.n)") / count
    )
    m2 = F.aggregate(
        window_agg("collect_list({s})"),
        window_agg("sum({s}.m2)"),
        lambda acc, x: acc + F.pow(x["mean"] - merged_mean, 2) * x["n"],
    )
    return _build_summary(count, merged_mean, m2)


def size(summary: str) -> Column:
    return F.expr(f"bigint(`{summary}`.n)")


def mean(summary: str) -> Column:
    return F.expr(f"`{summary}`.mean")


def sample_std(summary: str) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    return F.expr(f"sqrt(try_divide(`{summary}`.m2, `{summary}`.n - 1))")


def _build_summary(count: Column, mean_value: Column, m2: Column) -> Column:
    fields = count.cast("double").alias("n"), mean_value.alias("mean"), m2.alias("m2")
    return F.when(count > 0, F.struct(*fields))
