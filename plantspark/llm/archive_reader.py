"""Read WARC records from ZIP packages by byte range, without extracting them.

Tasks parse each package's central directory and stream its CDXJ indexes to build a table of record
locations. Unindexed archives are scanned once for the same metadata. Spark can filter that table and
join revisits to their originals before any record is read. Reads are then partitioned by byte range,
so a large package is split across many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantspark.llm import warc_records, zip_directory
from plantspark.llm.frames import map_partitions
from plantspark.llm.warc_records import GZIP, REVISIT_MIME_TYPE, Record
from plantspark.llm.zip_directory import STORED, ZipMember
from plantspark.session import parallelism
from plantspark.sources import files
from plantspark.sources.python_tasks import resolve_filesystem
from plantspark.sources.scratch import materialize

_MEMBER_SCHEMA = "package string, name string, method int, crc long, stored_size long, header_offset long, data_offset long"
_INDEX_SCHEMA = "url string, timestamp string, mime string, digest string, page_id long, package string, position long, length long"
_RECORD_SCHEMA = (
    "page_id long, url string, date string, record_type string, status int, refers_to long, payload binary, "
    "intact boolean"
)

# Numbers in an index may be quoted or unquoted, so every field is read as a string.
_INDEX_ENTRY_SCHEMA = "url string, mime string, digest string, page_id string, filename string, offset string, length string"
_ARCHIVE_NAME = r"(?:^|/)[^./][^/]*\.warc(?:\.gz)?$"
_INDEX_NAME = r"^indexes/.+\.cdxj?(?:\.gz)?$"

# Records starting in the same byte range of a package share a task. Reads are coalesced across gaps up to _GAP_BYTES.
_STRETCH_BYTES, _GAP_BYTES = 1 << 20, 1 << 14

# Approximate size of a task's output batches, in payload bytes or index entries.
_BATCH_BYTES, _BATCH_ENTRIES = 1 << 22, 10_000


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"cannot read {package}: {error}") from error


def _read_zip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for package in (path for batch in batches for path in batch["path"].to_pylist()):
        with _open_package(package) as file:
            rows = [
                (package, *member, zip_directory.read_data_offset(file, member))
                for member in zip_directory.iter_members(file)
            ]
        if rows:
            yield list(zip(*rows))


def list_members(spark: SparkSession, path: str) -> DataFrame:
    """List the members of all `.wacz` and `.zip` packages at a file path, folder or glob pattern.

    Each row has the member's `package`, `name`, compression `method`, `crc`, `stored_size` and `data_offset`.
    Raises `ValueError` for a folder that `write_packages` has not finished writing.
    """
    if files.exists(spark, f"{path}/_STARTED") and not files.exists(
        spark, f"{path}/_SUCCESS"
    ):
        raise ValueError(f"the packages in {path} were not written to the end")
    package_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return materialize(
        map_partitions(package_files.select("path"), _read_zip_members, _MEMBER_SCHEMA)
    )


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated gzip members."""
    decompressor = zlib.decompressobj(GZIP)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP)


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        package = row["package"]
        member = ZipMember(*map(row.get, ZipMember._fields))
        partial_line = b""
        with _open_package(package) as file:
            chunks = zip_directory.iter_member_chunks(file, member)
            for chunk in (
                _decompress_gzip(chunks) if member.name.endswith(".gz") else chunks
            ):
                *lines, partial_line = (partial_line + chunk).split(b"\n")
                yield [package] * len(lines), lines
        yield [package], [partial_line]


def _parse_index_entries(indexes: DataFrame, archives: DataFrame) -> DataFrame:
    """Parse the packages' bundled indexes into entries, each with the `name` of its archive."""
    _, timestamp, entry_json = (
        F.get(F.split("line", " ", 3), field) for field in range(3)
    )
    entries = (
        map_partitions(indexes, _read_index_lines, "package string, line string")
        .filter(F.col("line").rlike(r"^[^!\s]"))
        .select(
            "package",
            timestamp.alias("timestamp"),
            F.inline(F.array(F.from_json(entry_json, _INDEX_ENTRY_SCHEMA))),
        )
        .withColumns(
            {
                name: F.col(name).try_cast("long")
                for name in ("page_id", "offset", "length")
            }
        )
        .withColumn("name", F.concat(F.lit("archive/"), "filename"))
    )
    bounds_error = F.raise_error(
        F.format_string(
            "cannot read %s: an index entry points outside its archives", "package"
        )
    )
    in_bounds = F.expr("offset >= 0 AND length > 0 AND offset + length <= stored_size")
    position = (
        F.when(in_bounds, F.col("data_offset") + F.col("offset"))
        .otherwise(bounds_error)
        .alias("position")
    )
    joined = entries.join(archives, ["package", "name"], "left")
    return joined.select(
        "url",
        "timestamp",
        "mime",
        "digest",
        "page_id",
        "package",
        position,
        "length",
        "name",
    )


def _scan_archive_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        with _open_package(row["package"]) as file:
            entries = warc_records.scan(
                zip_directory.iter_member_chunks(
                    file, ZipMember(*map(row.get, ZipMember._fields))
                )
            )
            while entry_batch := list(islice(entries, _BATCH_ENTRIES)):
                *metadata, offsets, lengths = zip(*entry_batch)
                yield *metadata, [row["package"]] * len(entry_batch), [
                    row["data_offset"] + offset for offset in offsets
                ], lengths


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per capture, with `url`, `timestamp`, `mime`, `digest` and `page_id` from the index.

    Each record occupies `length` bytes at `position` in its `package`. Unindexed archives in any folder
    of a package are each streamed by one task to index their response, revisit and resource records.
    Fails if an archive is compressed as a ZIP member or as a single gzip stream, or if an index entry
    points outside the archives.
    """

    def repartition_by_member(df: DataFrame) -> DataFrame:
        return df.repartition(parallelism(spark), "package", "name")

    members = list_members(spark, path)
    archives, indexes = (
        members.filter(F.col("name").rlike(pattern))
        for pattern in (_ARCHIVE_NAME, _INDEX_NAME)
    )
    for archive in archives.filter(F.col("method") != STORED).take(1):
        raise ValueError(
            f"cannot read {archive.package}: {archive['name']} must be stored, not compressed"
        )

    entries = materialize(
        _parse_index_entries(repartition_by_member(indexes), archives)
    )
    unindexed = archives.join(
        entries.select("package", "name").distinct(), ["package", "name"], "left_anti"
    )
    if unindexed.isEmpty():
        return entries.drop("name")
    return entries.drop("name").unionByName(
        materialize(
            map_partitions(
                repartition_by_member(unindexed), _scan_archive_entries, _INDEX_SCHEMA
            )
        )
    )


def _coalesce_read_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group nearby entries for a single read. Entries must come from one package, sorted by position."""
    group: list[dict] = []
    for entry in entries:
        if group and (
            entry["position"] - group[-1]["position"] - group[-1]["length"] > _GAP_BYTES
            or entry["position"] - group[0]["position"] > _STRETCH_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    yield group


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Record]]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for package, package_entries in groupby(entries, lambda entry: entry["package"]):
        with _open_package(package) as file:
            for group in _coalesce_read_ranges(package_entries):
                start = group[0]["position"]
                data = file.read_at(
                    max(entry["position"] + entry["length"] for entry in group) - start,
                    start,
                )
                for entry in group:
                    offset = entry["position"] - start
                    yield entry, warc_records.parse(
                        data[offset : offset + entry["length"]]
                    )


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    @lru_cache(maxsize=8)
    def read_original(package: str, position: int, length: int) -> Record:
        with _open_package(package) as file:
            return warc_records.parse(file.read_at(length, position))

    rows, buffered_bytes = [], 0
    for entry, record in _fetch_records(batches):
        record_type = record.fields.get("warc-type")
        date = record.fields.get("warc-date")
        refers_to = None
        payload = record.payload
        intact = record.intact
        if record_type == "revisit":
            original = entry["original"] and read_original(**entry["original"])
            refers_to, payload, intact = (
                (original.page_id, original.payload, original.intact)
                if original
                else (None, None, None)
            )
        rows.append(
            (
                record.page_id,
                entry["url"],
                date,
                record_type,
                record.status,
                refers_to,
                payload,
                intact,
            )
        )
        if (
            buffered_bytes := buffered_bytes + entry["length"] + len(payload or b"")
        ) > _BATCH_BYTES:
            yield list(zip(*rows))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def read_records(index: DataFrame, condition: Column | str = "true") -> DataFrame:
    """Read only the records whose rows in a `read_index` table match `condition`.

    Each row has `page_id` (null for third-party archives), `url`, `date`, `record_type`, HTTP `status`
    and the full `payload`. A revisit gets its payload from the original: the record with the same digest
    and the smallest page id, falling back to the earliest, even if it does not match `condition`.
    `refers_to` is the original's page id. Both are null if no package contains an original.

    `intact` indicates whether the payload matches its record's declared digest, and is null if there is
    none. An unparseable record fails the job with an error naming its package.
    """
    # Some indexes omit the digest's algorithm prefix.
    is_revisit = F.col("mime").eqNullSafe(REVISIT_MIME_TYPE)
    normalized_digest = F.lower(F.substring_index("digest", ":", -1))
    selected = index.filter(condition).withColumn("digest", normalized_digest)
    location = F.struct("package", "position", "length")
    first_capture = F.min(
        F.struct(F.isnull("page_id"), "page_id", "timestamp", location.alias("place"))
    )
    originals = (
        index.filter(~is_revisit)
        .withColumn("digest", normalized_digest)
        .join(
            selected.filter(is_revisit).select("digest").distinct(),
            "digest",
            "left_semi",
        )
        .groupBy("digest")
        .agg(first_capture["place"].alias("original"))
    )
    # With both sides materialized, Spark can split join partitions skewed by a heavily duplicated payload.
    revisits = selected.filter(is_revisit).join(
        materialize(originals), "digest", "left"
    )
    requests = (
        selected.filter(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .select("url", "package", "position", "length", "original")
        .repartition(
            parallelism(index.sparkSession),
            "package",
            F.expr(f"position DIV {_STRETCH_BYTES}"),
        )
        .sortWithinPartitions("package", "position")
    )
    return map_partitions(requests, _read_record_batches, _RECORD_SCHEMA)
