"""Locate the members of a ZIP or ZIP64 archive using a few range reads.

See PKWARE's ".ZIP File Format Specification", sections 4.3 and 4.5.3.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from struct import Struct
from typing import NamedTuple

import pyarrow as pa

# Signature and layout of each record type. Unused fields are skipped as padding.
_EOCD_RECORD = b"PK\x05\x06", Struct(
    "<4s6xHIIH"
)  # member count, directory size and offset, comment size
_ZIP64_LOCATOR = b"PK\x06\x07", Struct("<4s4xQ4x")  # offset of the ZIP64 EOCD record
_ZIP64_EOCD_RECORD = b"PK\x06\x06", Struct(
    "<4s28xQQQ"
)  # member count, directory size and offset
_CENTRAL_HEADER = b"PK\x01\x02", Struct(
    "<4s4xHH4xIIIHHH8xI"
)  # flags, method, CRC, 2 data and 3 field sizes, offset
_LOCAL_HEADER = b"PK\x03\x04", Struct(
    "<4s22xHH"
)  # sizes of the name and the extra fields
_EXTRA_FIELD_HEADER = Struct("<HH")  # extra field tag and size

STORED, _DEFLATED = 0, 8
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_ZIP64_TAG = 1
_SEE_ZIP64 = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF

_CHUNK_BYTES = 1 << 18


class ZipMember(NamedTuple):
    """An archive member whose `stored_size` bytes follow the local header at `header_offset`."""

    name: str
    method: int
    crc: int
    stored_size: int
    header_offset: int


def _fields(
    record_spec: tuple[bytes, Struct], data: bytes, start: int = 0
) -> tuple[int, ...]:
    signature, layout = record_spec
    if not data.startswith(signature, start) or len(data) < start + layout.size:
        raise ValueError("the ZIP directory is damaged")
    return layout.unpack_from(data, start)[1:]


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the member count, size and offset of the central directory."""
    signature, layout = _EOCD_RECORD
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the comment, so only accept a record whose comment ends at EOF.
    start = max(len(tail) - layout.size + 1, 0)
    while (start := tail.rfind(signature, 0, start + len(signature) - 1)) >= 0:
        *directory_info, comment_size = _fields(_EOCD_RECORD, tail, start)
        if start + layout.size + comment_size != len(tail):
            continue
        if start >= locator_size and tail.startswith(
            _ZIP64_LOCATOR[0], start - locator_size
        ):
            (offset,) = _fields(_ZIP64_LOCATOR, tail, start - locator_size)
            return _fields(
                _ZIP64_EOCD_RECORD, file.read_at(_ZIP64_EOCD_RECORD[1].size, offset)
            )
        return tuple(directory_info)
    raise ValueError("the file is no ZIP package, or is cut off")


def _iter_zip64_values(extra: bytes) -> Iterator[int]:
    """Yield the values in the ZIP64 extra field, which replace header fields that overflow 32 bits."""
    while len(extra) >= _EXTRA_FIELD_HEADER.size:
        tag, size = _EXTRA_FIELD_HEADER.unpack_from(extra)
        content, extra = (
            extra[_EXTRA_FIELD_HEADER.size : _EXTRA_FIELD_HEADER.size + size],
            extra[_EXTRA_FIELD_HEADER.size + size :],
        )
        if tag == _ZIP64_TAG:
            yield from (
                int.from_bytes(content[offset : offset + 8], "little")
                for offset in range(0, size - 7, 8)
            )
    raise ValueError("the ZIP directory lacks a ZIP64 field")


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the central directory entries. Raise `ValueError` if the archive is corrupt or encrypted."""
    count, size, offset = _locate_central_directory(file)
    directory, start = file.read_at(size, offset), 0
    for _ in range(count):
        (
            flags,
            method,
            crc,
            stored_size,
            uncompressed_size,
            *field_sizes,
            header_offset,
        ) = _fields(_CENTRAL_HEADER, directory, start)
        name_start = start + _CENTRAL_HEADER[1].size
        extra_start = name_start + field_sizes[0]
        start = name_start + sum(field_sizes)
        name = directory[name_start:extra_start].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        zip64_values = _iter_zip64_values(
            directory[extra_start : extra_start + field_sizes[1]]
        )
        _, *size_and_offset = (
            next(zip64_values) if value == _SEE_ZIP64 else value
            for value in (uncompressed_size, stored_size, header_offset)
        )
        yield ZipMember(name, method, crc, *size_and_offset)


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. This requires reading the local header, which has its own extra fields."""
    size = _LOCAL_HEADER[1].size
    return (
        member.header_offset
        + size
        + sum(_fields(_LOCAL_HEADER, file.read_at(size, member.header_offset)))
    )


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield uncompressed chunks of a stored or deflated member, verifying its CRC after the last one."""
    if member.method not in (STORED, _DEFLATED):
        raise ValueError(f"{member.name} is neither stored nor deflated")
    decompress = (
        bytes
        if member.method == STORED
        else zlib.decompressobj(-zlib.MAX_WBITS).decompress
    )
    start, crc = read_data_offset(file, member), 0
    for bytes_read in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = decompress(
            file.read_at(
                min(_CHUNK_BYTES, member.stored_size - bytes_read), start + bytes_read
            )
        )
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"{member.name} does not match its checksum")
