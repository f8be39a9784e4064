"""Copy-on-write merges into Parquet tables, run as Spark jobs over the affected partitions.

A merge writes incoming rows to a new folder and uses an anti-join to copy the remaining rows of the
affected partitions. The commit then replaces those partitions with both outputs. Data files are
immutable, and readers scan plain Parquet.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantspark.operators.tables import (
    empty_table,
    quoted,
    union_by_name,
    semi_join,
    anti_join,
)
from plantspark.parallel import run_concurrently
from plantspark.session import BUCKET_BYTES
from plantspark.sources.buckets import min_splits
from plantspark.sources.commits import Commits, Folders
from plantspark.sources.files import escape_pattern
from plantspark.sources.scratch import (
    CODEC_OPTIONS,
    PARQUET_CODEC,
    cleanup_shuffle_files,
)

BUCKET = "_bucket"

# The directory name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Once appends spread a partition over this many folders, the smaller half of them are compacted into one.
_MAX_FOLDERS = 32

# Multiplier applied to BUCKET_BYTES when sizing the buckets of a table that also has a partition column.
_PARTITION_UNITS = 1024

# Minimum average folder size, in multiples of BUCKET_BYTES, for a rewrite to skip the shuffle.
# Smaller folders are shuffled into larger files.
_FULL_FOLDER_UNITS = 16

# Sentinel bucket for the rows a staged write holds back. It is never committed to a table.
_HELD_BACK_MARKER = -1

# A row group is the smallest unit a task can read, so it must fit in that task's sort memory.
_ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class Table:
    """Definition of a table in a store. Rows with the same `keys` values are replaced together.

    Files are partitioned by the `partition` column and bucketed by a hash of the `bucket_by` columns.
    If the table has keys, they must include both. An `open_ended` table allows schema evolution: writes
    may add or omit columns, and missing values are null. Files are sorted by `bucket_by`, so a filter
    on the first of those columns can skip Parquet pages of `page_rows` rows.
    """

    name: str
    keys: Sequence[str] = ()
    partition: str | None = None
    bucket_by: Sequence[str] = ()
    open_ended: bool = False
    page_rows: int = 20_000

    def layout(self, buckets: int) -> dict[str, Column]:
        """Return the columns used to partition the table's files."""
        columns = {self.partition: F.col(self.partition)} if self.partition else {}
        if self.bucket_by:
            columns[BUCKET] = F.pmod(F.xxhash64(*self.bucket_by), F.lit(buckets))
        return columns


@dataclass(frozen=True)
class StagedWrite:
    """Rows written but not yet added to a table. `folders` contains all `rows` except those `held_back`."""

    rows: DataFrame
    held_back: DataFrame
    folders: Folders
    working_folders: Folders


def _merge_folders(left: Folders, right: Folders) -> Folders:
    return {
        partition: left.get(partition, {}) | right.get(partition, {})
        for partition in left | right
    }


def _parse_partition_values(partition: str) -> tuple[str | None, ...]:
    raw_values = (segment.partition("=")[2] for segment in partition.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in raw_values
    )


def _total_bytes(folders: Folders) -> int:
    return sum(sum(versions.values()) for versions in folders.values())


class TableStore(Commits):
    """Manages the tables under one folder. Writes run inside `commit`, which has read-your-writes semantics."""

    def read(
        self,
        name: str,
        like: DataFrame | None = None,
        partitions: Sequence[str | None] | None = None,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `like` if it does not exist.

        Pass partition values as strings in `partitions` to prune the scan. Other files are not even listed.
        """
        if name not in self:
            if like is None:
                raise KeyError(f"{self.folder} has no table {name}")
            return empty_table(self.spark, like.schema)
        existing = self.tables[name]["folders"]
        return self._scan(
            name,
            {
                p: existing[p]
                for p in existing
                if partitions is None or _parse_partition_values(p)[0] in partitions
            },
        )

    def near(
        self, table: Table, rows: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Read all existing rows in the partitions that `rows` map to.

        If the table does not exist, return an empty DataFrame with the schema of `like`, defaulting to `rows`.
        """
        if table.name not in self:
            return self.read(table.name, rows if like is None else like)
        return self._scan(table.name, self._folders_of(table, rows))

    def look_up(
        self,
        table: Table,
        rows: DataFrame,
        keys: Sequence[str] = (),
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return existing rows matching `rows` on `keys` (default: the table's), reading only their partitions."""
        return semi_join(self.near(table, rows, like), rows, keys or table.keys)

    def append(
        self, table: Table, rows: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Append `rows` and, like the other write methods, return them as read from the new files.

        Set `clustered` to skip the shuffle when each task holds only a few values of the partition column.
        """
        return self._add(table, self._write(table, rows, clustered))

    def upsert(self, table: Table, rows: DataFrame) -> DataFrame:
        """Insert `rows`, replacing all existing rows with the same keys."""
        new = self._write(table, rows)
        existing = self.tables[table.name]["folders"]
        if affected := {
            partition: existing[partition] for partition in new if partition in existing
        }:
            self._rewrite(table, affected, self._scan(table.name, new))
        return self._add(table, new)

    def replace(
        self, table: Table, keys: DataFrame, rows: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Delete all existing rows that match `keys` and insert `rows`."""
        return self._add(table, self._write_instead(table, keys, rows, clustered))

    def draft(self, table: Table, rows: DataFrame, hold_back: Column) -> StagedWrite:
        """Stage clustered rows for a bucketed table, holding back those that match `hold_back` for a later update.

        The other rows are written only once, even if that update depends on them.
        """
        new = self._write(table, rows, clustered=True, hold_back=hold_back)
        held_back = {
            partition: new[partition]
            for partition in new
            if _parse_partition_values(partition)[-1] == str(_HELD_BACK_MARKER)
        }
        final = {
            partition: new[partition] for partition in new if partition not in held_back
        }
        return StagedWrite(
            self._scan(table.name, new),
            self._scan(table.name, held_back),
            final,
            held_back,
        )

    def finish(
        self, table: Table, staged: StagedWrite, keys: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Like `replace` with clustered `rows`, but also add the staged rows that were not held back."""
        new = self._write_instead(table, keys, rows, clustered=True)
        self._discard(table.name, staged.working_folders)
        return self._add(table, _merge_folders(staged.folders, new))

    def overwrite(
        self, table: Table, rows: DataFrame, clustered: bool = False
    ) -> DataFrame:
        """Overwrite the entire table with `rows`."""
        self.drop(table.name)
        return self.append(table, rows, clustered)

    def compact(self) -> None:
        """Compact each table into a single folder that other tools can read directly by path."""
        with self.commit():
            for metadata in self.tables.values():
                self._rewrite(Table(**metadata["table"]), metadata["folders"])

    def _scan(self, name: str, folders: Folders) -> DataFrame:
        schema = StructType.fromJson(self.tables[name]["schema"])
        if not (paths := self._paths(name, folders)):
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{name}"
        )
        return reader.parquet(*map(escape_pattern, paths)).select(
            *map(quoted, schema.names)
        )

    def _folders_of(self, table: Table, rows: DataFrame) -> Folders:
        existing, buckets = (
            self.tables[table.name][field] for field in ("folders", "buckets")
        )
        if not existing or (buckets == 1 and not table.partition):
            return existing
        partition_columns = (
            column.cast("string") for column in table.layout(buckets).values()
        )
        target_values = set(
            map(tuple, rows.select(*partition_columns).distinct().collect())
        )
        return {
            partition: existing[partition]
            for partition in existing
            if _parse_partition_values(partition) in target_values
        }

    def _declare(self, table: Table, rows: DataFrame) -> DataFrame:
        """Register the table and any new columns, and return `rows` aligned to the table schema."""
        self._check_writable()
        initial_metadata = {
            "table": asdict(table),
            "schema": rows.schema.jsonValue(),
            "buckets": 1,
            "folders": {},
        }
        metadata = self.tables.setdefault(table.name, initial_metadata)
        old_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(metadata["schema"])
        }
        if old_types == (new_types := dict(rows.dtypes)):
            return rows
        columns_to_check = (
            old_types.keys() & new_types
            if table.open_ended
            else old_types.keys() | new_types
        )
        if mismatched := sorted(
            name
            for name in columns_to_check
            if old_types.get(name) != new_types.get(name)
        ):
            raise ValueError(
                f"the new rows and the table {table.name} differ in {mismatched}"
            )
        rows = union_by_name([self._scan(table.name, {}), rows])
        metadata["schema"] = rows.schema.jsonValue()
        return rows

    def _write_instead(
        self, table: Table, keys: DataFrame, rows: DataFrame, clustered: bool
    ) -> Folders:
        steps = {
            "new": partial(self._write, table, self._declare(table, rows), clustered),
            "remaining": lambda: self._rewrite(
                table, self._folders_of(table, keys), keys
            ),
        }
        return run_concurrently(self.spark, steps)["new"]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        clustered: bool = False,
        hold_back: Column | None = None,
    ) -> Folders:
        rows = self._declare(table, rows)
        if layout := table.layout(buckets := self.tables[table.name]["buckets"]):
            if hold_back is not None:
                layout[BUCKET] = F.when(hold_back, _HELD_BACK_MARKER).otherwise(
                    layout[BUCKET]
                )
            rows = rows.withColumns(layout)
            if not clustered or (buckets > 1 and not table.partition):
                # Rebalance to avoid small files while still splitting large partitions across tasks.
                rows = rows.hint("rebalance", *layout)
            rows = rows.sortWithinPartitions(*layout, *table.bucket_by)
        writer = (
            rows.write.mode("append")
            .partitionBy(*layout)
            .option("parquet.page.row.count.limit", table.page_rows)
        )
        writer.options(**CODEC_OPTIONS).option("parquet.block.size", _ROW_GROUP_BYTES)
        # Buckets are sized in bytes, so stronger compression of an index table would make each lookup read more rows.
        codec = None if list(layout) == [BUCKET] else PARQUET_CODEC
        new = self._new_version(
            table.name, list(layout), partial(writer.parquet, compression=codec)
        )
        cleanup_shuffle_files(self.spark, _total_bytes(new))
        return new

    def _swap(self, name: str, old: Folders, new: Folders) -> None:
        existing = self.tables[name]["folders"]
        retained = {
            p: {v: size for v, size in existing[p].items() if v not in old.get(p, ())}
            for p in existing
        }
        merged = _merge_folders(retained, new)
        self.tables[name]["folders"] = {
            partition: versions for partition, versions in merged.items() if versions
        }

    def _rewrite(
        self, table: Table, folders: Folders, delete_keys: DataFrame | None = None
    ) -> None:
        if folders:
            existing_df = self._scan(table.name, folders)
            remaining_df = (
                existing_df
                if delete_keys is None
                else anti_join(existing_df, delete_keys, table.keys)
            )
            size = _total_bytes(folders)
            count = sum(map(len, folders.values()))
            clustered = bool(
                table.partition
            ) and size >= count * _FULL_FOLDER_UNITS * BUCKET_BYTES.of(self.spark)
            with (
                min_splits(self.spark, math.ceil(size / _ROW_GROUP_BYTES))
                if clustered
                else nullcontext()
            ):
                self._swap(
                    table.name, folders, self._write(table, remaining_df, clustered)
                )

    def _add(self, table: Table, new: Folders) -> DataFrame:
        """Add a new version to the table, then rebucket it or compact fragmented partitions as needed."""
        self._swap(table.name, {}, new)
        metadata = self.tables[table.name]
        if (
            buckets := self._fitting_buckets(table, metadata["folders"])
        ) >= 2 * metadata["buckets"]:
            metadata["buckets"], to_rewrite = buckets, metadata["folders"]
        else:
            fragmented = (
                (p, versions)
                for p, versions in metadata["folders"].items()
                if len(versions) >= _MAX_FOLDERS
            )
            to_rewrite = {
                p: dict(
                    sorted(versions.items(), key=lambda item: item[1])[
                        : len(versions) // 2
                    ]
                )
                for p, versions in fragmented
            }
        self._rewrite(table, to_rewrite)
        return self._scan(table.name, new)

    def _fitting_buckets(self, table: Table, folders: Folders) -> int:
        """Return the target bucket count. Bucket count and size both scale with the square root of the data size."""
        if not (table.bucket_by and folders):
            return 1
        scale_factor = (
            _PARTITION_UNITS
            * len({_parse_partition_values(partition)[0] for partition in folders})
            if table.partition
            else 1
        )
        return math.isqrt(
            _total_bytes(folders) // (scale_factor * BUCKET_BYTES.of(self.spark))
        )
