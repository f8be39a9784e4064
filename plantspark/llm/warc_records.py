"""Parse WARC records (ISO 28500) and locate records in archives that have no index."""

from __future__ import annotations

import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# MIME type that indexes use for revisit records.
REVISIT_MIME_TYPE = "warc/revisit"

# Magic bytes of a gzip member, and the zlib `wbits` value for decompressing one.
_GZIP_MAGIC = b"\x1f\x8b"
GZIP = 16 + zlib.MAX_WBITS

# Record types that contain a capture. Requests and crawl metadata are not indexed.
_CAPTURE_TYPES = ("response", "revisit", "resource")

_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Maximum bytes of a record searched for headers, and bytes decompressed per step during a scan.
_HEAD_BYTES, _STEP_BYTES = 1 << 20, 1 << 14

_BLANK_LINE = re.compile(rb"\r\n\r\n")
_RECORD_END = b"\r\n\r\n"
_CHUNKED_HEADER_PATTERN = re.compile(
    rb"\ntransfer-encoding:[^\n]*chunked", re.IGNORECASE
)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9A-Fa-f]+)[^\n]*\n")
_HTTP_STATUS_PATTERN = re.compile(rb"HTTP/\S+ +(\d{3})")


class Record(NamedTuple):
    """A parsed WARC record: header `fields` keyed by lowercase name, HTTP `status` and `payload`.

    `intact` is whether the payload matches the header's digest, or None if there is no supported digest.
    """

    fields: dict[str, str]
    status: int | None
    payload: bytes
    intact: bool | None

    @property
    def page_id(self) -> int | None:
        return _parse_page_id(self.fields)


class IndexEntry(NamedTuple):
    """Index metadata for a record of `length` bytes at `offset` in its archive."""

    url: str
    timestamp: str
    mime: str
    digest: str | None
    page_id: int | None
    offset: int
    length: int


def _parse_page_id(fields: dict[str, str]) -> int | None:
    return int(fields["page-id"]) if "page-id" in fields else None


def _parse_header(data: bytes | memoryview) -> tuple[dict[str, str], int]:
    """Return the header fields after the start line, keyed by lowercase name, and the content offset."""
    separator = _BLANK_LINE.search(data)
    end = separator.end() if separator else len(data)
    lines = (
        line.partition(":")
        for line in bytes(data[:end]).decode(errors="replace").split("\r\n")[1:]
        if line
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, end


def _block(data: bytes | memoryview) -> tuple[dict[str, str], slice]:
    """Return the header fields and content block slice of the record at the start of `data`."""
    fields, start = _parse_header(data)
    if data[:5] != b"WARC/" or (size := int(fields.get("content-length", -1))) < 0:
        raise ValueError("a record does not begin where one should")
    return fields, slice(start, start + size)


def _is_http(fields: dict[str, str]) -> bool:
    return fields.get("content-type", "").startswith("application/http")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Other bodies pass through, as crawlers often keep the header after dechunking."""
    chunks, start = [], 0
    while match := _CHUNK_SIZE_PATTERN.match(body, start):
        if not (size := int(match[1], 16)):
            return b"".join(chunks)
        start = min(match.end() + size, len(body))
        chunks.append(body[match.end() : start])
    return body


def _matches_digest(expected_digest: str, *payloads: bytes) -> bool | None:
    """Return whether any payload matches a digest like `sha1:<hex or base32>`, or None if it is unsupported."""
    label, _, value = expected_digest.lower().rstrip("=").partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return None
    digests = (
        hashlib.new(algorithm, payload, usedforsecurity=False).digest()
        for payload in payloads
    )
    return any(
        value == digest.hex() or value == b32encode(digest).decode().lower().rstrip("=")
        for digest in digests
    )


def parse(raw_record: bytes) -> Record:
    """Parse a single record, either uncompressed or stored as a gzip member."""
    data = (
        zlib.decompress(raw_record, GZIP)
        if raw_record.startswith(_GZIP_MAGIC)
        else raw_record
    )
    fields, block = _block(data)
    if block.stop > len(data):
        raise ValueError("a record is cut off")
    http_head, _, body = (
        data[block].partition(b"\r\n\r\n")
        if _is_http(fields)
        else (b"", b"", data[block])
    )
    status = _HTTP_STATUS_PATTERN.match(http_head)
    payload = (
        _decode_chunked_body(body)
        if _CHUNKED_HEADER_PATTERN.search(http_head)
        else body
    )
    # Crawlers may compute the digest before or after dechunking, so accept either.
    intact = _matches_digest(fields.get("warc-payload-digest", ""), payload, body)
    return Record(fields, status and int(status[1]), payload, intact)


class _StreamCursor:
    """A cursor at `offset` in a stream of byte chunks. Buffers only data that was read but not yet skipped."""

    def __init__(self, chunks: Iterable[bytes]) -> None:
        self._pieces = filter(None, chunks)
        self._ahead = memoryview(b"")
        self.offset = 0

    def peek(self, size: int) -> memoryview:
        while len(self._ahead) < size and (chunk := next(self._pieces, None)):
            self._ahead = memoryview(b"".join([self._ahead, chunk]))
        return self._ahead[:size]

    def skip(self, size: int) -> None:
        end = self.offset + size
        while self.offset < end:
            if not (step := len(self.peek(min(end - self.offset, _HEAD_BYTES)))):
                raise ValueError("a record is cut off")
            self._ahead, self.offset = self._ahead[step:], self.offset + step

    def skip_gzip_member(self) -> tuple[bytes, int]:
        """Skip one gzip member and return a prefix of its content and its total uncompressed size."""
        decompressor = zlib.decompressobj(GZIP)
        prefix = b""
        size = 0
        while not decompressor.eof:
            if not (chunk := self.peek(_STEP_BYTES)):
                raise ValueError("a record is cut off")
            content = decompressor.decompress(chunk)
            prefix = prefix + content[: _HEAD_BYTES - len(prefix)]
            size = size + len(content)
            self.skip(len(chunk) - len(decompressor.unused_data))
        return prefix, size


def scan(chunks: Iterable[bytes]) -> Iterator[IndexEntry]:
    """Index an archive's captures in a single streaming pass, regardless of record size.

    The scan advances by each record's declared length, so a payload is never mistaken for a record.
    """
    cursor = _StreamCursor(chunks)
    while prefix := cursor.peek(_HEAD_BYTES):
        offset, size = cursor.offset, None
        if prefix[:2] == _GZIP_MAGIC:
            prefix, size = cursor.skip_gzip_member()
        fields, block = _block(prefix)
        if size is None:
            cursor.skip(block.stop + len(_RECORD_END))
        elif size > block.stop + len(_RECORD_END):
            raise ValueError(
                "several records share one gzip member, so none can be read by its range"
            )

        if (record_type := fields.get("warc-type")) in _CAPTURE_TYPES:
            content_fields = (
                _parse_header(prefix[block])[0] if _is_http(fields) else fields
            )
            yield IndexEntry(
                url=fields.get("warc-target-uri", "").strip("<>"),
                timestamp=re.sub(r"\D", "", fields.get("warc-date", ""))[:14],
                mime=(
                    REVISIT_MIME_TYPE
                    if record_type == "revisit"
                    else content_fields.get("content-type", "").partition(";")[0]
                ),
                digest=fields.get("warc-payload-digest"),
                page_id=_parse_page_id(fields),
                offset=offset,
                length=cursor.offset - offset,
            )
