"""Tests for reading and writing WACZ web archives, using synthetic pages and deliberately corrupted packages."""

import gzip
import hashlib
import io
import json
import tracemalloc
import zipfile
from base64 import b32encode
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plantspark.llm import queries, warc_records, zip_directory
from plantspark.llm.archive_reader import read_index, read_records
from plantspark.llm.archive_writer import write_packages
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, run_duckdb_query
from tests.tables import rows, table

COPIED = f"<p>{generate_text(1, 90)}</p>"
AT_LIMIT = "é" * 50
UNDER_LIMIT = "x" * 99
WARC_LIKE_TEXT = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06"

PAGES = [
    *(
        (n, f"https://www.example.org/{n}", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, WARC_LIKE_TEXT])
    ),
    *((n, "https://example.org/copy", COPIED) for n in (31, 30, 30, 32, 32, None)),
    *((n, "https://example.org/ä", AT_LIMIT) for n in (40, 41)),
    *((n, "https://example.org/small", UNDER_LIMIT) for n in (50, 51)),
    *((n, f"http://example.net/{n}", generate_text(n, 200)) for n in range(100, 160)),
]
ORIGINALS = {31: 30, 32: 30, 41: 40}


def make_pages_df(spark, records):
    return table(spark, "page_id bigint, url string, html string", records)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("archives") / "crawl 1"
    conflicting_columns = dict.fromkeys(
        ["digest", "payload", "size", "original", "uri", "record"], F.lit("mine")
    )
    pages_df = make_pages_df(spark, PAGES).withColumns(conflicting_columns).coalesce(2)
    packages_df = write_packages(
        pages_df, str(output_dir), datetime(2026, 1, 5, 8), package_bytes=20_000
    )
    assert (
        sum(row.records for row in packages_df.collect()) == len(PAGES)
        and packages_df.count() > 3
    )
    return output_dir


def make_warc_record(record_type, block, *extra_headers):
    headers = [
        "WARC/1.0",
        f"warc-type:  {record_type}",
        *extra_headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*headers, "", ""]).encode() + block + b"\r\n\r\n"


def write_third_party_package(path, archive_method=zipfile.ZIP_STORED, shift=0):
    """Write a package as third-party tools do: two archives and a multi-member gzip index with numbers as strings."""
    http_type = "Content-Type: application/http"
    chunked_headers = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\n\r\n"
    captures = [
        (
            "a.warc",
            "text/html",
            "A",
            make_warc_record(
                "response",
                chunked_headers + b"3\r\nka \r\n2;x\r\nlo\r\n0\r\n\r\n",
                http_type,
            ),
        ),
        (
            "a.warc",
            "text/html",
            "B",
            make_warc_record("response", chunked_headers + b"face value", http_type),
        ),
        (
            "b.warc.gz",
            "text/plain",
            "C",
            gzip.compress(make_warc_record("resource", b"mi\r\n\r\nne")),
        ),
        (
            "b.warc.gz",
            "warc/revisit",
            "A",
            gzip.compress(make_warc_record("revisit", b"")),
        ),
        (
            "b.warc.gz",
            "warc/revisit",
            "lost",
            gzip.compress(make_warc_record("revisit", b"")),
        ),
    ]
    archives = dict.fromkeys(("a.warc", "b.warc.gz"), b"")
    index = gzip.compress(b"!meta 0 {}")
    for i, (name, mime, digest, data) in enumerate(captures):
        location = {
            "filename": name,
            "offset": str(len(archives[name]) + shift),
            "length": str(len(data)),
        }
        entry_json = json.dumps(
            {"url": f"u{i}", "mime": mime, "digest": digest, **location}
        )
        index += gzip.compress(f"\nu{i} 2026 {entry_json}".encode())
        archives[name] += data
    with zipfile.ZipFile(path, "w") as package:
        for name, data in archives.items():
            package.writestr(f"archive/{name}", data, archive_method)
        package.writestr("indexes/index.cdx.gz", index)
    return str(path)


def test_round_trip_preserves_all_pages(spark, folder):
    records_df = read_records(read_index(spark, str(folder)))
    record_types = ["response", "revisit"]
    expected = [
        (
            n,
            url,
            "2026-01-05T08:00:00Z",
            record_types[n in ORIGINALS],
            200,
            ORIGINALS.get(n),
            (html or "").encode(),
            True,
        )
        for n, url, html in PAGES
    ]
    assert rows(records_df) == sorted(expected, key=repr)


def test_packages_are_readable_by_other_tools_and_deduplicate_payloads(folder):
    headers = []
    for path in folder.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            entries = package.read("indexes/index.cdx").splitlines()
            assert entries == sorted(entries) and entries[0].startswith(
                (b"org,example)/", b"net,example)/")
            )
            stream = io.BytesIO(gzip.decompress(package.read("archive/data.warc.gz")))
        while stream.readline() == b"WARC/1.1\r\n":
            headers.append(
                dict(
                    line.decode().rstrip().split(": ")
                    for line in iter(stream.readline, b"\r\n")
                )
            )
            block = stream.read(int(headers[-1]["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"
            assert (
                headers[-1]["WARC-Type"] == "response"
                or block.partition(b"\r\n\r\n")[2] == b""
            )

    page_ids = {header["WARC-Record-ID"]: header.get("Page-ID") for header in headers}
    revisits = [header for header in headers if header["WARC-Type"] == "revisit"]
    assert {
        int(header["Page-ID"]): int(page_ids[header["WARC-Refers-To"]])
        for header in revisits
    } == ORIGINALS
    assert len(headers) == len(PAGES)


def test_packages_are_deterministic_regardless_of_row_order(spark, tmp_path):
    def write_and_read_bytes(name, records):
        write_packages(
            make_pages_df(spark, records).coalesce(1),
            f"{tmp_path}/{name}",
            datetime(2026, 1, 5),
            100,
            9000,
        )
        return {
            path.name: path.read_bytes() for path in (tmp_path / name).glob("*.wacz")
        }

    assert (
        write_and_read_bytes("first", PAGES[9:])
        == write_and_read_bytes("second", PAGES[:8:-1])
        != {}
    )


def test_reads_only_selected_records_and_originals_and_reports_corrupt_package(
    spark, folder, tmp_path
):
    for path in folder.glob("*.wacz"):
        (tmp_path / path.name).write_bytes(path.read_bytes())
    index_df = read_index(spark, str(tmp_path))
    for entry in index_df.filter("page_id NOT IN (40, 41)").collect():
        with Path(entry.package.removeprefix("file:")).open("r+b") as file:
            file.seek(entry.position + entry.length // 2)
            file.write(b"damage")
    assert rows(
        read_records(index_df, "page_id = 41").select("refers_to", "payload")
    ) == [(40, AT_LIMIT.encode())]
    with pytest.raises(PySparkException, match=r"cannot read \S+\.wacz"):
        read_records(index_df, "page_id = 100").collect()


def test_missing_and_unsafe_urls_are_sanitized(spark, tmp_path):
    pages_df = make_pages_df(
        spark, [(1, None, "a"), (2, "a b\r\nWARC-Type: 😀", "b"), (None, "", None)]
    )
    write_packages(pages_df, f"{tmp_path}/out")
    records_df = read_records(read_index(spark, f"{tmp_path}/out")).select(
        "url", "payload"
    )
    assert rows(records_df) == [
        ("a%20b%0D%0AWARC-Type:%20😀", b"b"),
        ("urn:page:", b""),
        ("urn:page:1", b"a"),
    ]


def test_handles_empty_input_and_rejects_existing_or_incomplete_output(spark, tmp_path):
    assert write_packages(make_pages_df(spark, []), f"{tmp_path}/out").isEmpty()
    assert read_records(read_index(spark, f"{tmp_path}/out")).isEmpty()
    with pytest.raises(FileExistsError):
        write_packages(make_pages_df(spark, []), f"{tmp_path}/out")
    (tmp_path / "_STARTED").touch()
    with pytest.raises(ValueError, match="not written to the end"):
        read_index(spark, str(tmp_path))


def test_reads_third_party_zip64_package(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    path = write_third_party_package(tmp_path / "other.zip")
    assert b"PK\x06\x06" in Path(path).read_bytes()
    assert rows(
        read_records(read_index(spark, path)).select(
            "url", "record_type", "status", "payload"
        )
    ) == [
        ("u0", "response", 404, b"ka lo"),
        ("u1", "response", 404, b"face value"),
        ("u2", "resource", None, b"mi\r\n\r\nne"),
        ("u3", "revisit", None, b"ka lo"),
        ("u4", "revisit", None, None),
    ]


@pytest.mark.parametrize(
    "fault", [{"archive_method": zipfile.ZIP_DEFLATED}, {"shift": 50}]
)
def test_error_includes_package_path_when_records_cannot_be_located(
    spark, tmp_path, fault
):
    with pytest.raises(
        (ValueError, PySparkException), match=r"cannot read \S+other\.zip"
    ):
        read_index(spark, write_third_party_package(tmp_path / "other.zip", **fault))


def test_index_rebuilt_by_scanning_matches_stored_index(spark, folder, tmp_path):
    for path in folder.glob("*.wacz"):
        (tmp_path / path.name).write_bytes(
            path.read_bytes().replace(b"indexes/index.cdx", b"indexes/index.old")
        )
    stored_df, scanned_df = (
        read_index(spark, str(directory)).withColumn(
            "package", F.substring_index("package", "/", -1)
        )
        for directory in (folder, tmp_path)
    )
    assert rows(scanned_df) == rows(stored_df) and scanned_df.count() == len(PAGES)


def test_reads_unindexed_archive_and_verifies_digests(spark, tmp_path):
    def make_capture(url, record_type, block, digest):
        return make_warc_record(
            record_type,
            block,
            f"WARC-Target-URI: <{url}>",
            f"WARC-Payload-Digest: {digest}",
        )

    digest = f"sha1:{b32encode(hashlib.sha1(b'ru').digest()).decode()}"
    unindexed_records = [
        make_warc_record("warcinfo", b"software: none"),
        gzip.compress(make_capture("sound", "resource", b"ru", digest)),
        make_capture(
            "altered", "resource", b"su", f"sha-256:{hashlib.sha256(b'ru').hexdigest()}"
        ),
        make_capture("again", "revisit", b"", digest),
        make_capture("of a listed one", "revisit", b"", "sha1:A"),
    ]
    with zipfile.ZipFile(
        path := write_third_party_package(tmp_path / "other.zip"), "a"
    ) as package:
        package.writestr("later/a.warc", b"".join(unindexed_records))
        package.writestr(
            "later/._a.warc", b"notes of a file manager", zipfile.ZIP_DEFLATED
        )
    records_df = read_records(read_index(spark, path), "url NOT LIKE 'u_'").select(
        "url", "payload", "intact"
    )
    assert rows(records_df) == [
        ("again", b"ru", True),
        ("altered", b"su", False),
        ("of a listed one", b"ka lo", None),
        ("sound", b"ru", True),
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_scan_respects_content_length_and_bounds_memory_for_large_records(pack):
    records = [
        pack(make_warc_record("resource", block))
        for block in (b"", make_warc_record("resource", b"inner") * 1_000_000, b"ka")
    ]
    data = b"".join(records)
    tracemalloc.start()
    entries = list(
        warc_records.scan(
            data[offset : offset + 99_999] for offset in range(0, len(data), 99_999)
        )
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert [
        data[entry.offset : entry.offset + entry.length] for entry in entries
    ] == records and peak < 30 << 20


@pytest.mark.parametrize(
    ("data", "complaint"),
    [
        (make_warc_record("resource", b"ka lo")[:-6], "cut off"),
        (gzip.compress(make_warc_record("resource", b"ka lo"))[:-6], "cut off"),
        (
            gzip.compress(make_warc_record("resource", b"ka lo") * 2),
            "share one gzip member",
        ),
        (make_warc_record("resource", b"ka lo") + b"mi", "does not begin"),
    ],
    ids=["plain", "gzip", "in one piece", "trailing bytes"],
)
def test_scan_raises_on_malformed_archive(data, complaint):
    with pytest.raises(ValueError, match=complaint):
        list(warc_records.scan([data]))


def test_finds_central_directory_beyond_4gb_with_signature_in_comment(tmp_path):
    contents = {"näme.txt": b"ka" * 300_000, "empty": b""}
    with (tmp_path / "sparse.zip").open("wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
            package.comment = b"PK\x05\x06" + bytes(30)
            for name, data in contents.items():
                package.writestr(name, data)
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        members = list(zip_directory.iter_members(file))
        assert {
            member.name: b"".join(zip_directory.iter_member_chunks(file, member))
            for member in members
        } == contents
        assert members[0].header_offset == 5 << 30
        with pytest.raises(ValueError, match="checksum"):
            list(zip_directory.iter_member_chunks(file, members[0]._replace(crc=1)))


def test_central_directory_supports_more_than_65535_members():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as package:
        for i in range(66_000):
            package.writestr(str(i), b"")
    assert [
        member.name
        for member in zip_directory.iter_members(pa.BufferReader(data.getvalue()))
    ][-1] == "65999"
    for truncated in (b"", b"PK\x05\x06", data.getvalue()[:-1]):
        with pytest.raises(ValueError, match="cut off"):
            list(zip_directory.iter_members(pa.BufferReader(truncated)))


def test_archived_pages_query_matches_reference_sql(spark, data_root, tmp_path):
    make_pages_df(spark, PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    for data_dir in (tmp_path, data_root / "sf0.01"):
        assert_same_rows(
            queries.archived_pages(spark, str(data_dir)),
            run_duckdb_query(data_dir, queries.ARCHIVED_PAGES_SQL),
        )
