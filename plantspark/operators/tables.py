"""DataFrame helpers for unions and null-safe semi and anti joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return f"`{name.replace('`', '``')}`"


def join_condition(left_alias: str, right_alias: str, keys: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition for two aliased DataFrames."""
    return F.expr(
        " AND ".join(f"{left_alias}.`{key}` <=> {right_alias}.`{key}`" for key in keys)
    )


def _filter_by_keys(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = other.select(*keys).alias("listed")
    return df.alias("given").join(
        other_keys, join_condition("given", "listed", keys), how
    )


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys occur in `other`, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose keys do not occur in `other`, using null-safe equality."""
    return _filter_by_keys(df, other, keys, "left_anti")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).filter("false")


def aggregate_joined(
    joined: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply `groupBy(*keys).agg(...)` to rows that were just joined on a subset of these keys.

    Spark would normally reuse the join's partitioning for the aggregation, which prevents it from
    splitting skewed keys in the join. Grouping by a struct of the keys forces a separate shuffle of
    the partial aggregates.
    """
    grouped = joined.groupBy(F.struct(*keys).alias("_keys")).agg(*aggregates)
    return grouped.select("_keys.*", "*").drop("_keys")
