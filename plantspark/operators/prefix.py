"""Global prefix sums that avoid a single-partition sort."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantspark.session import parallelism
from plantspark.sources.scratch import materialize


def prefix_sums(
    df: DataFrame, order: str, value_col: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add `before`: `start` plus the exclusive prefix sum of `value_col`, ordered by the unique column `order`.

    Each range partition is summed in its own task, and only one total per partition is collected.
    Returns the DataFrame and `start` plus the grand total.
    """
    partitioned = df.repartitionByRange(parallelism(df.sparkSession), order)
    # Materialize so that both reads see the same partition boundaries.
    materialized = materialize(partitioned.withColumn("_range", F.spark_partition_id()))
    totals = dict(materialized.groupBy("_range").sum(value_col).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0) + 1)),
            initial=start,
        )
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
    running_sum = F.sum(value_col).over(
        Window.partitionBy("_range")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        materialized.withColumn("before", offset + running_sum - F.col(value_col)).drop(
            "_range"
        ),
        offsets[-1],
    )
