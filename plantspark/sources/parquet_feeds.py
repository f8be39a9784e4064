"""Parquet feed reader. A feed is a single file or a directory of files named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantspark.operators.tables import quoted, union_by_name
from plantspark.sources import files
from plantspark.sources.column_types import unify_column_types, cast_to_feed_schema
from plantspark.sources.deliveries import list_files, filter_complete_files
from plantspark.sources.feeds import INGEST_SEQ, Feed
from plantspark.sources.file_order import FileOrder
from plantspark.sources.python_tasks import resolve_filesystem, ship_library
from plantspark.sources.scratch import materialize

# Without this setting, Spark rejects files with nanosecond timestamps, such as those written by pandas.
_NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


class _FileLayout(NamedTuple):
    """The schema and partition layout that files must share to be read in a single scan.

    `types` is the schema signature, and `nanos` lists the nanosecond timestamp columns. `levels`
    lists the partition columns from Hive-style directories such as `line_id=A`.
    """

    first_file: str
    types: str
    nanos: Sequence[str]
    levels: Sequence[str] = ()


def _read_footer(path: str) -> tuple[str, list[str]]:
    """Return a file's schema signature and nanosecond timestamp columns.

    If Arrow cannot open the file, its path serves as a unique signature and Spark handles the file.
    """
    try:
        filesystem, fs_path = resolve_filesystem(path)
        columns = list(pq.read_metadata(fs_path, filesystem=filesystem).schema)
    except (OSError, pa.ArrowException):
        return path, []
    types = {
        column.path: f"{column.logical_type} {column.physical_type}"
        for column in columns
    }
    nanos_columns = [
        name
        for name, dtype in types.items()
        if dtype.startswith("Timestamp") and "nanoseconds" in dtype
    ]
    return repr(sorted(types.items())), sorted(nanos_columns)


def _read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        types, nanos_columns = zip(*map(_read_footer, batch["path"].to_pylist()))
        batch_with_types = batch.append_column("types", pa.array(types))
        yield batch_with_types.append_column(
            "nanos", pa.array(nanos_columns, pa.list_(pa.string()))
        )


def _from_nanoseconds(name: str) -> Column:
    """Convert epoch nanoseconds to a UTC timestamp, rounded down to the microsecond."""
    micros = f"({quoted(name)} - pmod({quoted(name)}, 1000)) DIV 1000"
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.000001' SECOND * ({micros})"
    )


class ParquetFiles:
    """The complete files of the feed at `root`, optionally limited to `paths`, grouped by schema.

    By default, Spark infers the schema from one file, reads missing columns as null, and fails on
    type mismatches. This class reads every footer on the executors and scans each group separately.
    A file that is missing a documented column raises an error naming the file.
    """

    def __init__(
        self, spark: SparkSession, root: str, feed: Feed, paths: Sequence[str] = ()
    ) -> None:
        self._spark = spark
        self._root = root
        self._feed = feed
        self._is_one_file = files.exists(spark, root) and not files.is_folder(
            spark, root
        )
        if self._is_one_file:
            (path,) = files.glob_paths(spark, files.escape_pattern(root))
            groups = [
                (_FileLayout(path, *_read_footer(path)), [files.escape_pattern(path)])
            ]
        elif not (groups := self._groups(paths or [root])):
            raise FileNotFoundError(f"{root} has no finished file")
        self._scans = {
            layout.first_file: self._scan(layout, patterns)
            for layout, patterns in groups
        }
        feed.check_files({path: df.columns for path, df in self._scans.items()})
        self.first_file = min(self._scans)
        self.numbered = INGEST_SEQ in self._scans[self.first_file].columns

    def order(self, start: int = 0) -> FileOrder | None:
        """Return ingest sequence numbering from `start`, or None if the feed has it already or needs none."""
        if self.numbered or not self._feed.sequenced:
            return None
        uris_df = union_by_name(
            df.select(F.col("_metadata.file_path").alias("uri"))
            for df in self._scans.values()
        )
        return FileOrder(uris_df.groupBy("uri").agg(F.count("*").alias("size")), start)

    def read(
        self, order: FileOrder | None = None, uri_column: str | None = None
    ) -> DataFrame:
        """Read all records, casting non-timestamp columns to the feed's documented types.

        Unknown columns pass through and are null for files that lack them. If `uri_column` is set,
        a column of that name is added with each record's source file URI.
        """
        dfs = [cast_to_feed_schema(df, self._feed) for df in self._scans.values()]
        if uri_column:
            dfs = [
                df.withColumn(uri_column, F.col("_metadata.file_path")) for df in dfs
            ]
        if order:
            dfs = [order.number(df, F.col("_metadata.row_index")) for df in dfs]
        return union_by_name(unify_column_types(dfs, self._feed))

    def _groups(self, paths: Sequence[str]) -> list[tuple[_FileLayout, Sequence[str]]]:
        """Return each layout with the glob patterns that match its files."""
        ship_library(self._spark)
        relative_path = files.below(self._spark, self._root, F.col("path"))
        dir_keys = F.regexp_extract_all(relative_path, F.lit("(?:([^/=]*)=)?[^/]*/"))
        # A file has partition columns only if every directory level is Hive-style, such as `line_id=A`.
        partition_columns = F.filter(
            dir_keys, lambda _: ~F.array_contains(dir_keys, "")
        )
        files_df = list_files(self._spark, list(paths)).select(
            "path", partition_columns.alias("levels")
        )
        schema = "path string, levels array<string>, types string, nanos array<string>"
        footers_df = materialize(files_df.mapInArrow(_read_footers, schema))
        layouts_df = footers_df.groupBy("types", "nanos", "levels").agg(
            F.min("path").alias("first_file")
        )
        layouts = sorted(
            map(_FileLayout._make, layouts_df.select(*_FileLayout._fields).collect())
        )
        if len(layouts) <= 1:
            return [(layout, paths) for layout in layouts]

        # Layouts that Spark reads identically share a scan, including those of files that Arrow cannot open.
        groups: dict[str, tuple[_FileLayout, list[str]]] = {}
        patterns_by_first_file = {}
        for layout in layouts:
            scan_key = repr((self._schema(layout), layout.nanos, layout.levels))
            _, patterns_by_first_file[layout.first_file] = groups.setdefault(
                scan_key, (layout, [])
            )
        # Collecting the paths is acceptable because Spark's reader keeps its file list on the driver anyway.
        layout_files_df = footers_df.join(layouts_df, ["types", "levels"]).select(
            "first_file", "path"
        )
        for first_file, path in layout_files_df.toLocalIterator():
            patterns_by_first_file[first_file].append(files.escape_pattern(path))
        return list(groups.values())

    def _schema(self, layout: _FileLayout) -> StructType:
        session = self._spark
        if layout.nanos:
            (session := session.newSession()).conf.set(_NANOS_AS_LONG_CONF, True)
        schema = session.read.parquet(files.escape_pattern(layout.first_file)).schema
        # Declare partition columns as strings, since type inference would turn line ID 007 into 7.
        for name in layout.levels:
            if name not in schema.names:
                schema.add(name, "string")
        return schema

    def _scan(self, layout: _FileLayout, paths: Sequence[str]) -> DataFrame:
        options = (
            {"basePath": self._root} if layout.levels else {"recursiveFileLookup": True}
        )
        df = (
            self._spark.read.schema(self._schema(layout))
            .options(**options)
            .parquet(*paths)
        )
        df = df if self._is_one_file else filter_complete_files(df)
        timestamp_columns = {
            name: _from_nanoseconds(name) for name in layout.nanos if name in df.columns
        }
        return df.withColumns(timestamp_columns) if timestamp_columns else df


def read_parquet(
    spark: SparkSession, path: str, feed: Feed, derive_arrival: bool = True
) -> DataFrame:
    """Read all records of a Parquet feed using `ParquetFiles.read`.

    If a sequenced feed has no `ingest_seq` and `derive_arrival` is set, the column is derived from
    file and row order.
    """
    feed_files = ParquetFiles(spark, path, feed)
    if feed.sequenced and not (feed_files.numbered or derive_arrival):
        raise ValueError(
            f"{path} lacks {INGEST_SEQ}, a unique number in order of arrival"
        )
    return feed_files.read(feed_files.order())
