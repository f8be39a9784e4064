"""Write web pages as WARC records in ZIP packages, deduplicating identical payloads.

See ISO 28500 (WARC 1.1), and the "Web Archive Collection Zipped (WACZ)" format, version 1.1.1.
Spark detects duplicates and serializes the records. Each task then compresses and packages its partition.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import chain
from uuid import uuid4
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantspark.functions.clock import time_literal, utc_now
from plantspark.llm.frames import map_partitions
from plantspark.llm.warc_records import GZIP
from plantspark.sources import files
from plantspark.sources.python_tasks import resolve_filesystem
from plantspark.sources.scratch import materialize

_ARCHIVE_NAME = "data.warc.gz"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _build_captures(pages: DataFrame) -> DataFrame:
    """Return each page's `page_id`, `uri` and `payload`, with the payload's `size` and `digest`."""
    page_id = F.col("page_id").cast("long")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    escape_expr = r"transform(split(url, ''), c -> if(c RLIKE '[\\x00-\\x20\\x7F]', printf('%%%02X', ascii(c)), c))"
    url = F.when(
        F.col("url").rlike(r"[\x00-\x20\x7F]"), F.array_join(F.expr(escape_expr), "")
    ).otherwise(F.col("url"))
    return pages.select(
        page_id.alias("page_id"),
        F.coalesce(
            F.nullif(url, F.lit("")), F.concat_ws("", F.lit("urn:page:"), page_id)
        ).alias("uri"),
        payload.alias("payload"),
        F.length(payload).alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return captures that duplicate a smaller page id's payload, adding that `original` and dropping `payload`."""
    candidates = materialize(
        captures.drop("payload").filter(
            (F.col("size") >= min_bytes) & F.isnotnull("page_id")
        )
    )
    originals = (
        candidates.groupBy("digest")
        .agg(
            F.min(F.struct("page_id", "uri", "digest")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .filter("last_id > original.page_id")
        .drop("last_id")
    )
    # With both sides materialized, Spark can split join partitions skewed by a heavily duplicated payload.
    return materialize(
        candidates.join(materialize(originals), "digest").filter(
            "page_id > original.page_id"
        )
    )


def _record_id(capture: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference its original before that record is written."""
    md5_hex = F.md5(
        F.concat_ws(" ", capture["page_id"], capture["uri"], capture["digest"])
    )
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_captures(captures: DataFrame, captured_at: Column) -> DataFrame:
    """Serialize each capture to a WARC `record`, an index `entry` (location appended later) and a `page` line."""
    original = F.col("original")
    digest = F.concat(F.lit("sha256:"), "digest")
    is_revisit = original.isNotNull()
    date = F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http_header = F.concat(F.lit(_HTTP_HEADER_PREFIX), "size", F.lit("\r\n\r\n"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.struct("page_id", "uri", "digest")),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": digest,
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length("payload"),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)

    # The index sort key is the URL with its host reversed (SURT form), e.g. `org,example)/path`.
    url_pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\d*\.)?([^/?#]*)/?([^#]*)"
    host, path = (
        F.regexp_extract(F.lower("uri"), url_pattern, group) for group in (1, 2)
    )
    surt_key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")/"), path
    )
    mime = F.when(is_revisit, "warc/revisit").otherwise("text/html")
    url = F.col("uri").alias("url")
    status = F.lit("200").alias("status")
    entry_json = F.to_json(
        F.struct(url, mime.alias("mime"), status, digest.alias("digest"), "page_id")
    )
    entry = F.concat_ws(
        " ",
        surt_key,
        F.date_format(captured_at, "yyyyMMddHHmmss"),
        F.rtrim(entry_json, F.lit("}")),
    )
    return captures.select(
        F.concat(header.cast("binary"), "payload", F.lit(b"\r\n\r\n")).alias("record"),
        entry.alias("entry"),
        F.to_json(F.struct(url, date.alias("ts"))).alias("page"),
    )


def _write_zip_member(
    package: ZipFile, path: str, method: int, chunks: Iterable[bytes]
) -> dict:
    """Write a ZIP member and return its resource entry for the package manifest."""
    member, digest = ZipInfo(path), hashlib.sha256()
    member.compress_type = method
    with package.open(member, "w", force_zip64=True) as stream:
        for chunk in chunks:
            stream.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": member.file_size,
    }


def _fill_package(
    package: ZipFile, records: Iterator[tuple], max_bytes: int, level: int
) -> int:
    """Write records until the archive reaches `max_bytes`, and return the number written."""
    entries = []
    pages = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def compress_records() -> Iterator[bytes]:
        offset = 0
        for record, entry, page in records:
            yield (member := zlib.compress(record, level, GZIP))
            entries.append(
                f'{entry},"filename":"{_ARCHIVE_NAME}","offset":{offset},"length":{len(member)}}}'
            )
            pages.append(page)
            if (offset := offset + len(member)) >= max_bytes:
                return

    resources = [
        _write_zip_member(
            package, f"archive/{_ARCHIVE_NAME}", ZIP_STORED, compress_records()
        )
    ]
    for path, lines in (
        ("indexes/index.cdx", sorted(entries)),
        ("pages/pages.jsonl", pages),
    ):
        resources.append(
            _write_zip_member(
                package, path, ZIP_DEFLATED, ["\n".join([*lines, ""]).encode()]
            )
        )
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    _write_zip_member(
        package, "datapackage.json", ZIP_DEFLATED, [json.dumps(manifest).encode()]
    )
    return len(entries)


def _write_partition_packages(
    batches: Iterator[pa.RecordBatch], folder: str, max_bytes: int, level: int
) -> Iterator[Sequence]:
    """Write each package to a temporary file, then rename it. Deterministic names make task retries idempotent."""
    filesystem, output_dir = resolve_filesystem(folder)
    records = (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )
    for package_index, first_record in enumerate(records):
        name = f"part-{TaskContext.get().partitionId():05d}-{package_index:03d}.wacz"
        temp_path = f"{output_dir}/_{uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, buffer_size=1 << 20
        ) as stream, ZipFile(stream, "w") as package:
            count = _fill_package(
                package, chain([first_record], records), max_bytes, level
            )
        filesystem.move(temp_path, f"{output_dir}/{name}")
        yield [f"{folder}/{name}"], [count]


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    package_bytes: int = 64 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to `.wacz` packages in a new `folder`.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among pages sharing a payload of at
    least `min_revisit_bytes`, those with the smallest id become responses and the rest become revisit
    records referencing it. A page with a null id is always a response, and duplicate rows are all written.
    Spaces and control characters in URLs are percent-encoded, and a missing URL becomes `urn:page:<id>`.

    A package is closed once its archive reaches `package_bytes`. Returns each `package` with its number of
    `records`; empty input produces a folder with no packages. A `_SUCCESS` marker is written on completion.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.write_text(spark, f"{folder}/_STARTED", "")
    (folder,) = files.glob_paths(spark, files.escape_pattern(folder))

    captures = _build_captures(pages)
    revisits = _find_revisits(captures, min_revisit_bytes)
    responses = captures.join(revisits, ["page_id", "digest"], "left_anti")
    records = responses.unionByName(
        revisits.withColumn("payload", F.lit(b"")), allowMissingColumns=True
    )
    serialized = _serialize_captures(
        records.sortWithinPartitions("page_id", "digest", "uri"),
        time_literal(captured_at or utc_now()),
    )
    write_partition = partial(
        _write_partition_packages,
        folder=folder,
        max_bytes=package_bytes,
        level=compression_level,
    )
    packages = materialize(
        map_partitions(serialized, write_partition, "package string, records long")
    )
    files.write_text(spark, f"{folder}/_SUCCESS", "")
    return packages
