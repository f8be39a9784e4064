"""Skew-resistant running aggregates over each key's ordered rows.

A window partitioned by key sorts all of that key's rows in one task, and adaptive query execution
(AQE) cannot split it. A `Timeline` counts rows first and picks the cheapest safe partitioning:

1. If every key is small, rows are partitioned by key alone.
2. Otherwise keys are split into natural blocks, such as clock hours. Each block is scanned
   independently and reduced to one summary row. A scan over the summaries gives each block's
   carry-in value.
3. If any block is still oversized, because of a burst or duplicate records, rows are range
   partitioned on the sort order into equal-sized blocks instead. This costs an extra shuffle.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from plantspark.functions.clock import HOUR, period_index
from plantspark.session import (
    MAX_BLOCK_ROWS,
    MAX_KEY_ROWS,
    MAX_LISTED_KEYS,
    parallelism,
)
from plantspark.sources.buckets import BUCKET_LABEL, materialize_bucketed
from plantspark.sources.scratch import materialize

BLOCK = "_block"

# Leading sort key that makes block comparisons cheap when a partition holds few distinct periods.
_BLOCK_HASH = "_block_hash"

# Helper columns that `Timeline.gather` may add.
PARTITION_COLUMNS = (BUCKET_LABEL, _BLOCK_HASH)

# Blocks are hash partitioned, so each task needs several to balance the load.
_BLOCKS_PER_TASK = 8

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Scan(ABC):
    """A running aggregate that ignores nulls, and is null until the first non-null value.

    An `exclusive` scan excludes the current row.
    """

    value: Column | str
    exclusive: bool = False

    @property
    def column(self) -> Column:
        return F.col(self.value) if isinstance(self.value, str) else self.value

    @abstractmethod
    def aggregate(self, value: Column | str) -> Column:
        """Return the aggregate expression for `value`."""

    @abstractmethod
    def merge(self, carry_col: str, local_col: str) -> Column:
        """Merge the carry-in from all earlier blocks with the running result in the current block."""

    def within_block(self, value_col: str, frame: WindowSpec) -> Column:
        return self.aggregate(value_col).over(frame)

    def summarise_block(self, timeline: Timeline) -> Column:
        return self.aggregate(self.value)

    def across_blocks(self, summary_col: str, frame: WindowSpec) -> Column:
        return self.aggregate(summary_col).over(frame)


class RunningSum(Scan):
    def aggregate(self, value: Column | str) -> Column:
        return F.sum(value)

    def merge(self, carry_col: str, local_col: str) -> Column:
        return F.coalesce(F.col(carry_col) + F.col(local_col), carry_col, local_col)


class RunningMax(Scan):
    def aggregate(self, value: Column | str) -> Column:
        return F.max(value)

    def merge(self, carry_col: str, local_col: str) -> Column:
        return F.greatest(carry_col, local_col)


class RunningMin(Scan):
    def aggregate(self, value: Column | str) -> Column:
        return F.min(value)

    def merge(self, carry_col: str, local_col: str) -> Column:
        return F.least(carry_col, local_col)


class LastValue(Scan):
    def aggregate(self, value: Column | str) -> Column:
        return F.last(value, ignorenulls=True)

    def merge(self, carry_col: str, local_col: str) -> Column:
        return F.coalesce(local_col, carry_col)

    def summarise_block(self, timeline: Timeline) -> Column:
        order = timeline.order
        sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
        last_by = F.min_by if timeline.descending else F.max_by
        return last_by(self.value, F.when(F.isnotnull(self.value), sort_key))


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by `order` within each key. If `split`, they have a block ID column.

    `gathered` means each block's rows are already co-located in one partition. `size` is the approximate
    row count, if known. `is_saved` means the co-located rows were materialized to a scratch table, so
    reading them again does not repeat the shuffle.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    split: bool
    descending: bool = False
    gathered: bool = False
    size: int = 0
    is_saved: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_id: Column,
        collapse: Step | None = None,
    ) -> Timeline:
        """Build a timeline with the cheapest safe partitioning. Keys and the first order column must be non-null.

        `block_id` identifies the natural blocks, and must be non-decreasing in `order`. `collapse` removes
        duplicates that the caller would drop anyway, and is applied only if a block is oversized.
        """
        max_group_size, size = _group_sizes(df, keys)
        if max_group_size <= MAX_KEY_ROWS.of(df.sparkSession):
            return cls(df, keys, order, split=False, size=size)
        return cls.in_blocks(df, keys, order, block_id, collapse)

    @classmethod
    def in_blocks(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        block_id: Column | None = None,
        collapse: Step | None = None,
        crowded: bool | None = None,
        size: int = 0,
    ) -> Timeline:
        """Build a timeline like `of`, but always use blocks. Without `block_id`, each key is a natural block.

        To skip counting rows, pass `crowded` (whether any block is oversized) and `size` (the total row count).
        """
        if block_id is None:
            timeline = cls(df, keys, order, split=False)
        else:
            timeline = cls(df.withColumn(BLOCK, block_id), keys, order, split=True)
        if crowded is None:
            max_group_size, size = _group_sizes(timeline.rows, timeline.partition)
            crowded = max_group_size > MAX_BLOCK_ROWS.of(df.sparkSession)
        if not crowded:
            return replace(timeline, size=size)
        range_partitioned = _assign_range_blocks(
            collapse(df) if collapse else df, [*keys, *order]
        )
        return cls(range_partitioned, keys, order, split=True, size=size)

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        collapse: Step | None = None,
    ) -> Timeline:
        """Build a timeline whose first order column is a timestamp, with clock hours as natural blocks."""
        return cls.of(df, keys, order, period_index(order[0], HOUR), collapse)

    @classmethod
    def by_number(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> Timeline:
        """Build a timeline ordered by a numeric column, with equal-width ranges as natural blocks."""
        value = F.col(order_col).cast("double")
        value_range = df.select(F.max(value) - F.min(value) + 1).scalar()
        block_id = F.floor(
            value / value_range * _BLOCKS_PER_TASK * parallelism(df.sparkSession)
        )
        return cls.of(df, keys, [order_col], block_id)

    @property
    def partition(self) -> list[str]:
        # The block ID comes first because Spark sorts fastest on a numeric leading column.
        return [BLOCK, *self.keys] if self.split else list(self.keys)

    @cached_property
    def window(self) -> WindowSpec:
        """The ordered window over one block's rows."""
        partition_cols = (
            [_BLOCK_HASH, *self.partition, BUCKET_LABEL]
            if BUCKET_LABEL in self.rows.columns
            else self.partition
        )
        return Window.partitionBy(*partition_cols).orderBy(
            *map(self._direction, self.order)
        )

    def so_far(self, exclusive: bool = False) -> WindowSpec:
        """Return the frame from the start of the block to the current row, which is omitted if `exclusive`."""
        return self.window.rowsBetween(
            Window.unboundedPreceding, -1 if exclusive else 0
        )

    @property
    def earlier_blocks(self) -> WindowSpec:
        """The frame over a key's preceding blocks, for a table with one row per block."""
        key_window = Window.partitionBy(*self.keys).orderBy(self._direction(BLOCK))
        return key_window.rowsBetween(Window.unboundedPreceding, -1)

    def reversed(self) -> Timeline:
        return replace(self, descending=not self.descending)

    def transform(self, func: Step) -> Timeline:
        """Apply a filter or join to the rows, keeping the block layout."""
        return replace(self, rows=func(self.rows))

    def with_columns(self, columns: dict[str, Column]) -> Timeline:
        return replace(self, rows=self.rows.withColumns(columns))

    def gather(
        self,
        by_range: bool = False,
        wide_rows: bool = False,
        block_sizes: DataFrame | None = None,
    ) -> Timeline:
        """Repartition to co-locate each block's rows. If `by_range`, each partition gets adjacent blocks.

        With `by_range` and `wide_rows`, a large input is materialized as a bucketed table, provided its
        leading partition column is a period index or date. If `block_sizes` gives each block's row count
        in `_rows`, blocks are assigned to partitions without reading the input.
        """
        if self.gathered or not self.partition:
            return self
        repartition = (
            self.rows.repartitionByRange if by_range else self.rows.repartition
        )
        spark = self.rows.sparkSession
        # AQE coalesces the partitions of a small table, but never adds partitions for a large one.
        partition_args = (
            [sort_partition_count(spark, self.size)]
            if self.size > MAX_BLOCK_ROWS.of(spark)
            else []
        )
        by_period = by_range and dict(self.rows.dtypes).get(self.partition[0]) in (
            "date",
            "bigint",
        )
        if partition_args and by_period and (wide_rows or block_sizes is not None):
            return self._gather_by_period(*partition_args, wide_rows, block_sizes)
        return replace(
            self, rows=repartition(*partition_args, *self.partition), gathered=True
        )

    def scan(
        self,
        scans: Mapping[str, Scan],
        sources: Column | None = None,
        keep: Column | None = None,
    ) -> Timeline:
        """Add one running aggregate column per scan.

        For sparse values, the `sources` predicate can limit block summaries to the rows that have a value.
        All rows are scanned, but only those matching `keep` are returned. `keep` may use window functions
        over `window`.
        """
        inputs = {name: scan.column for name, scan in scans.items()}
        results = {
            name: scan.within_block(name, self.so_far(scan.exclusive))
            for name, scan in scans.items()
        }
        # Repartition first to keep the derived input columns out of the shuffle.
        local = self.gather().with_columns(inputs)
        if keep is None:
            local = local.with_columns(results)
        else:
            local = local.with_columns({**results, "_keep": keep}).transform(
                lambda df: df.filter("_keep").drop("_keep")
            )
        if not self.split:
            return local

        carry_scans = {f"_carried_{name}": scan for name, scan in scans.items()}
        merged = local.rows.join(
            self._carry(carry_scans, sources), self.partition, "left"
        ).withColumns(
            {name: scan.merge(f"_carried_{name}", name) for name, scan in scans.items()}
        )
        return replace(local, rows=merged.drop(*carry_scans))

    def result(self) -> DataFrame:
        """Return the rows without the partitioning helper columns. Column order is not guaranteed."""
        return self.rows.drop(BLOCK, *PARTITION_COLUMNS)

    def _gather_by_period(
        self, num_partitions: int, wide_rows: bool, block_sizes: DataFrame | None
    ) -> Timeline:
        """Assign consecutive periods to each partition, or split periods by key hash if any is too large for one."""
        period_col = self.partition[0]
        period = (
            F.unix_date(period_col)
            if dict(self.rows.dtypes)[period_col] == "date"
            else F.col(period_col)
        ).cast("long")
        row_counts = (
            self.rows.withColumn("_rows", F.lit(1))
            if block_sizes is None
            else block_sizes
        )
        period_sizes = row_counts.groupBy(period_col).agg(F.sum("_rows").alias("_rows"))
        max_period_rows, num_periods = period_sizes.select(
            F.max("_rows"), F.count("*")
        ).first()
        target_rows = math.ceil(self.size / num_partitions)
        periods_per_bucket = max(target_rows // max_period_rows, 1)
        num_shards = math.ceil(max_period_rows / target_rows)
        bucket_id = F.floor(period / periods_per_bucket) * num_shards + F.pmod(
            F.xxhash64(*self.keys), num_shards
        )
        num_buckets = (
            _next_prime(math.ceil(num_periods / periods_per_bucket)) * num_shards
        )
        df = bucketed = (
            materialize_bucketed(self.rows, bucket_id, num_buckets, self.size)
            if wide_rows
            else None
        )
        if bucketed is None:
            df = self.rows.withColumn(
                BUCKET_LABEL, F.pmod(bucket_id, num_buckets).cast("int")
            ).repartitionById(num_buckets, BUCKET_LABEL)
        df = df.withColumn(_BLOCK_HASH, F.xxhash64(*self.partition))
        return replace(self, rows=df, gathered=True, is_saved=bucketed is not None)

    def _carry(self, scans: Mapping[str, Scan], sources: Column | None) -> DataFrame:
        """Compute each block's carry-in: every scan's result over all earlier blocks of the same key."""
        summaries = (
            (self.rows if sources is None else self.rows.filter(sources))
            .groupBy(*self.partition)
            .agg(
                *(
                    scan.summarise_block(self).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        if sources is not None:
            blocks = self.rows.select(*self.partition).distinct()
            summaries = blocks.join(summaries, self.partition, "left")
        frame = self.earlier_blocks
        return summaries.withColumns(
            {name: scan.across_blocks(name, frame) for name, scan in scans.items()}
        )

    def _direction(self, name: str) -> Column:
        return F.desc(name) if self.descending else F.asc(name)


def sort_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that saturates the cluster, with at most about half of `MAX_BLOCK_ROWS` in each."""
    return max(math.ceil(2 * row_count / MAX_BLOCK_ROWS.of(spark)), parallelism(spark))


def _next_prime(number: int) -> int:
    """Return the smallest prime greater than `number`.

    Round-robin assignment to a prime number of partitions spreads periods evenly even when the data
    is cyclic, such as when only every seventh period has rows.
    """
    candidates = range(number + 1, 2 * number + 2)
    return next(
        n
        for n in candidates
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def _group_sizes(df: DataFrame, keys: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    return (
        df.groupBy(*keys)
        .count()
        .select(F.zeroifnull(F.max("count")), F.zeroifnull(F.sum("count")))
        .first()
    )


def build_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column | bool:
    """Build a predicate for rows whose keys are in `keys_df`. Hash collisions may cause false positives.

    Returns the Python bool False if there are no keys, and True if there are too many for an IN list.
    """
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in keys)})"
    max_keys = MAX_LISTED_KEYS.of(keys_df.sparkSession)
    key_hashes = keys_df.selectExpr(hash_sql).take(max_keys + 1)
    if not 0 < len(key_hashes) <= max_keys:
        return bool(key_hashes)
    return F.expr(f"{hash_sql} IN ({', '.join(str(row[0]) for row in key_hashes)})")


def _assign_range_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign block IDs by range partitioning on `order`, and materialize so later reads see the same boundaries."""
    spark = df.sparkSession
    min_blocks = math.ceil(2 * df.count() / MAX_BLOCK_ROWS.of(spark))
    num_blocks = max(min_blocks, _BLOCKS_PER_TASK * parallelism(spark))
    partitioned = df.repartitionByRange(
        num_blocks, *order, F.xxhash64(*(f"`{c}`" for c in df.columns))
    )
    return materialize(partitioned.withColumn(BLOCK, F.spark_partition_id()))
