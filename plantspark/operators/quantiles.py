"""Quantiles for groups of any size.

Spark's exact `percentile` holds every distinct value of a group in one task's memory. This module
first uses a histogram to find the few narrow bins that contain the target ranks, then shuffles and
sorts only their values. Bins that are still too large are refined with a finer histogram.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.functions.numeric import log_histogram_bin
from plantspark.session import MAX_BLOCK_ROWS
from plantspark.sources.scratch import materialize

# Histogram resolution for each refinement pass. The finest bins span at most a few thousand doubles.
_RESOLUTIONS = (2**8, 2**20, 2**32, 2**42)


def melt(
    df: DataFrame, id_cols: Sequence[str], columns: Sequence[str], label_col: str
) -> DataFrame:
    """Unpivot `columns` to one row per non-null `value`, with the source column name in `label_col`."""
    return df.unpivot(list(id_cols), list(columns), label_col, "value").filter(
        "value IS NOT NULL"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    count_col: str | None = None,
) -> DataFrame:
    """Compute each group's `value_count` and one linearly interpolated quantile per entry of `probabilities`.

    `df` must have non-null keys and a non-null `value`. It is read at least twice. `count_col`
    optionally names a column with the frequency of each row's value.
    """
    max_bin_rows = MAX_BLOCK_ROWS.of(df.sparkSession)
    positions = {
        name: f"((value_count - 1) * {float(p)}D)" for name, p in probabilities.items()
    }
    ranks = [
        f"{round_fn}({position})"
        for position in positions.values()
        for round_fn in ("floor", "ceil")
    ]

    candidates = df.selectExpr(*keys, "value", f"{count_col or 1} AS _count")
    parent_cols = []
    for resolution in _RESOLUTIONS:
        binned = candidates.withColumn("cell", log_histogram_bin("value", resolution))
        target_bins = materialize(
            _ranked(binned, keys, parent_cols, "cell").filter(
                " OR ".join(map(_contains_rank_sql, ranks))
            )
        )
        candidates = binned.drop(*parent_cols).join(
            target_bins.select(
                *keys, "cell", "value_count", F.col("below").alias("parent_below")
            ),
            [*keys, "cell"],
        )
        parent_cols = ["value_count", "parent_below"]
        if target_bins.filter(f"size > {max_bin_rows} AND varied").isEmpty():
            break

    def value_at_rank_sql(rank: str) -> str:
        return f"max(if({_contains_rank_sql(rank)}, value, NULL))"

    def interpolation_sql(position: str) -> str:
        low = value_at_rank_sql(f"floor({position})")
        high = value_at_rank_sql(f"ceil({position})")
        weight = f"({position} - floor({position}))"
        return f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"

    return (
        _ranked(candidates, keys, parent_cols, "value")
        .groupBy(*keys, "value_count")
        .agg(
            *(
                F.expr(interpolation_sql(position)).alias(name)
                for name, position in positions.items()
            )
        )
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    probabilities: Mapping[str, float],
    accuracy: int = 4000,
) -> DataFrame:
    """Approximate `exact_quantiles` of the unpivoted columns in one pass.

    The relative rank error is about `1 / accuracy`.
    """
    sketches = (
        F.struct(
            F.count(c).alias("count"),
            F.percentile_approx(c, list(probabilities.values()), accuracy).alias(
                "found"
            ),
        ).alias(c)
        for c in columns
    )
    quantile_exprs = [
        f"value.found[{index}] AS `{name}`" for index, name in enumerate(probabilities)
    ]
    return (
        melt(df.groupBy(*keys).agg(*sketches), keys, columns, label_col)
        .filter("value.count > 0")
        .selectExpr(*keys, label_col, "value.count AS value_count", *quantile_exprs)
    )


def _contains_rank_sql(rank: str) -> str:
    return f"(below <= {rank} AND {rank} < below + size)"


def _ranked(
    df: DataFrame, keys: Sequence[str], parent_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Count the values at (`size`) and before (`below`) each distinct `order_col` in a group.

    With `parent_cols`, `df` holds only the rows of selected coarser bins, whose rank offsets are known.
    """
    counts = df.groupBy(*keys, *parent_cols, order_col).agg(
        F.sum("_count").alias("size"), F.expr("min(value) < max(value) AS varied")
    )
    counts = counts.repartition(*keys)
    group_window = Window.partitionBy(*keys, *parent_cols)
    preceding_frame = group_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    count_below = F.zeroifnull(F.sum("size").over(preceding_frame))
    if parent_cols:
        return counts.withColumn("below", count_below + F.col("parent_below"))
    return counts.withColumns(
        {"below": count_below, "value_count": F.sum("size").over(group_window)}
    )
