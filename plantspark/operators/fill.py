"""Imputation of missing values in time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantspark.functions.clock import HOUR, period_index
from plantspark.functions.flags import all_not_null
from plantspark.operators.dedup import deduplicate_by_timestamp, deduplicate_timeline
from plantspark.operators.quantiles import exact_quantiles, melt
from plantspark.operators.tables import aggregate_joined, empty_table
from plantspark.operators.timeline import (
    BLOCK,
    PARTITION_COLUMNS,
    Timeline,
    build_key_filter,
)
from plantspark.session import MAX_BLOCK_ROWS, MAX_KEY_ROWS
from plantspark.sources.scratch import materialize


def filled(column: str) -> str:
    """Return the name of the `fill_gaps` output column that holds the filled values of `column`."""
    return f"_filled_{column}"


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time: str,
    arrival: str,
    columns: Sequence[str],
    median: bool = True,
    cluster_by: str | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Keep the first row to arrive per non-null key and time, and add a filled copy of each column.

    Nulls are forward-filled within each key, with no lookback limit. If `median` is set, leading
    nulls are filled with the median of the key's values, provided it has any.

    A small key is sorted and filled in a single task. Large keys are split into blocks across the
    cluster, and need extra passes to carry values between blocks and to compute their medians.

    `cluster_by` may name a column that increases with time, such as the date. Each output partition then
    holds few of its values. This needs no extra shuffle for large keys, or if it is the first key.
    Set `bulky` for wide rows with extra columns, so that large inputs use a bucketed table instead of a shuffle.
    """

    def rebalance(rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", cluster_by) if cluster_by else rows

    def fill_by_key(rows: DataFrame, size: int) -> DataFrame:
        in_order = cluster_by in keys[:1]
        small_keys = key_sizes.filter(F.col("_rows") <= key_row_limit)
        timeline = Timeline(rows, keys, [time, arrival], split=False, size=size).gather(
            in_order, bulky, small_keys
        )
        result = _fill_unsplit_keys(timeline, columns, median)
        return result if in_order else rebalance(result)

    key_sizes = materialize(
        df.groupBy(*keys, period_index(time, HOUR))
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("_rows"), F.max("count").alias("_peak"))
    )
    key_row_limit = MAX_KEY_ROWS.of(df.sparkSession)
    total_rows, large_key_rows, max_rows_per_key, max_rows_per_hour = (
        key_sizes.selectExpr(
            "zeroifnull(sum(_rows))",
            f"sum(_rows) FILTER (WHERE _rows > {key_row_limit})",
            "max(_rows)",
            "max(_peak)",
        ).first()
    )

    def fill_by_block(rows: DataFrame, size: int) -> DataFrame:
        skewed = max_rows_per_hour > MAX_BLOCK_ROWS.of(df.sparkSession)
        in_order = bool(cluster_by) and not skewed
        timeline = deduplicate_by_timestamp(
            rows, keys, time, arrival, skewed, in_order, size, bulky
        )
        interior_rows, boundary_rows = _fill_blocks(
            timeline, columns, median, max_rows_per_key
        )
        return (
            interior_rows.unionByName(rebalance(boundary_rows))
            if in_order
            else rebalance(interior_rows.unionByName(boundary_rows))
        )

    # Sorting unsplit keys would shuffle every row twice, first by key and then by time.
    if (
        bulky
        and cluster_by
        and cluster_by not in keys[:1]
        and total_rows > MAX_BLOCK_ROWS.of(df.sparkSession)
    ):
        return fill_by_block(df, total_rows)
    if not large_key_rows:
        return fill_by_key(df, total_rows)
    is_large = build_key_filter(key_sizes.filter(F.col("_rows") > key_row_limit), keys)
    # A separate plan for small keys costs an extra scan, which is only worthwhile if they hold most rows.
    if is_large is True or 2 * large_key_rows > total_rows:
        return fill_by_block(df, total_rows)
    return fill_by_key(df.filter(~is_large), total_rows - large_key_rows).unionByName(
        fill_by_block(df.filter(is_large), large_key_rows)
    )


def exact_medians(
    value_counts: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_rows_per_key: int,
) -> DataFrame:
    """Compute exact medians per key and column, from rows with a `column_name`, a `value` and its `count`.

    `max_rows_per_key` is an upper bound that determines whether a median can be computed in a single task.
    """
    group_keys = [*keys, "column_name"]
    if max_rows_per_key <= MAX_BLOCK_ROWS.of(value_counts.sparkSession):
        medians = aggregate_joined(
            value_counts, group_keys, F.expr("percentile(value, 0.5, count) AS median")
        )
    else:
        medians = exact_quantiles(value_counts, group_keys, {"median": 0.5}, "count")
    return medians.groupBy(*keys).agg(
        *(
            F.expr(f"max(if(column_name = '{c}', median, NULL)) AS `{c}`")
            for c in columns
        )
    )


def _forward_fill_columns(
    timeline: Timeline, columns: Sequence[str]
) -> dict[str, Column]:
    running_frame = timeline.so_far()
    return {c: F.last(c, ignorenulls=True).over(running_frame) for c in columns}


def _fill_unsplit_keys(
    timeline: Timeline, columns: Sequence[str], median: bool
) -> DataFrame:
    """Fill keys that are not split into blocks. Medians are computed only for keys with leading nulls."""
    full_frame = timeline.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_values = {f"_opening_{c}": F.first(c).over(full_frame) for c in columns}
    filled_columns = {}
    for c, last_value in _forward_fill_columns(timeline, columns).items():
        fallback = F.expr(
            f"percentile(if(`_opening_{c}` IS NULL, `{c}`, NULL), 0.5)"
        ).over(full_frame)
        filled_columns[filled(c)] = (
            F.coalesce(last_value, fallback) if median else last_value
        )
    return (
        deduplicate_timeline(timeline.with_columns(first_values))
        .rows.withColumns(filled_columns)
        .drop(*first_values, *PARTITION_COLUMNS)
    )


def _fill_blocks(
    timeline: Timeline, columns: Sequence[str], median: bool, max_rows_per_key: int
) -> tuple[DataFrame, DataFrame]:
    """Forward-fill each block, and return its interior rows and boundary rows separately.

    A block's leading nulls are filled with a seed: the last value from earlier blocks, falling back
    to the key's median if `median` is set.
    """
    keys = list(timeline.keys)
    time = timeline.order[0]
    block_filled = timeline.rows.withColumns(
        {
            filled(c): last_value
            for c, last_value in _forward_fill_columns(timeline, columns).items()
        }
    )
    # Write the few rows that need a seed or end a block to separate files, so that the other rows
    # are neither scanned for seeds nor shuffled again.
    is_boundary = ~all_not_null(*map(filled, columns)) | F.isnull(
        F.lead(time).over(timeline.window)
    )
    # Storing a filled value only where it differs from the original halves the intermediate table.
    sparse_fills = {filled(c): F.when(F.isnull(c), F.col(filled(c))) for c in columns}
    flagged = block_filled.withColumns({"_at_edge": is_boundary, **sparse_fills}).drop(
        *PARTITION_COLUMNS
    )
    if timeline.is_saved:
        boundary_rows = materialize(flagged.filter("_at_edge"), bulky=True)
    else:
        flagged = materialize(flagged, "_at_edge", bulky=True)
        boundary_rows = flagged.filter("_at_edge")
    rows, boundary_rows = (
        df.withColumns({filled(c): F.coalesce(c, filled(c)) for c in columns})
        for df in (flagged, boundary_rows)
    )

    block_summaries = boundary_rows.groupBy(*timeline.partition).agg(
        *(F.max_by(filled(c), time).alias(f"_closing_{c}") for c in columns),
        *(F.bool_or(F.isnull(filled(c))).alias(f"_gap_{c}") for c in columns),
    )
    frame = timeline.earlier_blocks
    seeds = {
        f"_seed_{c}": F.last(f"_closing_{c}", ignorenulls=True).over(frame)
        for c in columns
    }
    block_seeds = block_summaries.withColumns(seeds).filter(
        " OR ".join(f"`_gap_{c}`" for c in columns)
    )
    if median:
        leading_gaps = block_summaries.groupBy(*keys).agg(
            *(F.min_by(f"_gap_{c}", BLOCK).alias(f"_gap_{c}") for c in columns)
        )
        fallbacks = _leading_gap_medians(
            rows, leading_gaps, keys, columns, max_rows_per_key, save=timeline.is_saved
        )
        block_seeds = block_seeds.join(fallbacks, keys, "left").withColumns(
            {f"_seed_{c}": F.coalesce(f"_seed_{c}", c) for c in columns}
        )

    seeded = (
        boundary_rows.join(
            materialize(block_seeds.select(*timeline.partition, *seeds)),
            timeline.partition,
            "left",
        )
        .withColumns({filled(c): F.coalesce(filled(c), f"_seed_{c}") for c in columns})
        .drop(*seeds)
    )
    return rows.filter("NOT _at_edge").drop(BLOCK, "_at_edge"), seeded.drop(
        BLOCK, "_at_edge"
    )


def _leading_gap_medians(
    rows: DataFrame,
    leading_gaps: DataFrame,
    keys: list[str],
    columns: Sequence[str],
    max_rows_per_key: int,
    save: bool,
) -> DataFrame:
    """Compute medians only for keys and columns with leading nulls. With `save`, `rows` is scanned only once."""
    keys_with_gaps = materialize(
        leading_gaps.filter(" OR ".join(f"`_gap_{c}`" for c in columns))
    )
    masked = rows.join(keys_with_gaps, keys).selectExpr(
        *keys, *(f"if(`_gap_{c}`, `{c}`, NULL) AS `{c}`" for c in columns)
    )
    if keys_with_gaps.isEmpty():
        return empty_table(rows.sparkSession, masked.schema)
    if save:
        masked = materialize(masked, bulky=True)
    return exact_medians(
        melt(masked, keys, columns, "column_name").withColumn("count", F.lit(1)),
        keys,
        columns,
        max_rows_per_key,
    )
