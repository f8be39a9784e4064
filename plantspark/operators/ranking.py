"""Global ranks and shares of a total, without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.functions.numeric import log_histogram_bin
from plantspark.operators.timeline import BLOCK, Timeline, RunningSum


def value_ranks(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct non-null numeric value with its `rank`: 1 plus the count of rows with a lower value."""
    counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    binned = counts.withColumn(BLOCK, log_histogram_bin(column, 64))
    cumulative = Timeline(binned, [], [column], split=True).scan(
        {"lower": RunningSum("count", exclusive=True)}
    )
    return cumulative.result().select(column, (F.zeroifnull("lower") + 1).alias("rank"))


def share_of_total(df: DataFrame, column: str) -> Column:
    """Return each row's fraction of the column total, or null if the total is 0."""
    return F.try_divide(column, df.select(F.sum(column)).scalar())
