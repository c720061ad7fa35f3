"""Locate the members of a ZIP file from its central directory using a few range reads."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _ZipRecordLayout(NamedTuple):
    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def fields(self, data: bytes) -> tuple[int, ...]:
        if len(data) < self.size or not data.startswith(self.signature):
            raise ValueError(
                f"Damaged ZIP file: a {self.signature!r} record is missing"
            )
        return struct.unpack_from(self.layout, data)

    def read(self, file: pa.NativeFile, start: int) -> tuple[int, ...]:
        return self.fields(file.read_at(self.size, start))


# ZIP record signatures and struct formats. Only the required fields are unpacked.
_EOCD = _ZipRecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _ZipRecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _ZipRecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_DIRECTORY_HEADER = _ZipRecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_FILE_HEADER = _ZipRecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 0x0001, 0x0800
_MAX_COMMENT_BYTES = 0xFFFF


class ZipMember(NamedTuple):
    """A ZIP member with its compression ``method``, data offset ``start`` and compressed ``size``."""

    name: str
    method: int
    start: int
    size: int


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members of a ZIP or ZIP64 file.

    Raises:
        ValueError: If the file is not a ZIP file, or is truncated, encrypted or multi-volume.
    """
    num_entries, size, start = _find_central_directory(file)
    directory = pa.BufferedInputStream(file.get_stream(start, size), 1 << 16)
    for _ in range(num_entries):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_HEADER.fields(
                directory.read(_CENTRAL_DIRECTORY_HEADER.size)
            )
        )
        name, extra, _ = (directory.read(length) for length in lengths)
        if flags & _ENCRYPTED:
            raise ValueError("Encrypted ZIP members are not supported")
        _, compressed_size, header_offset = _apply_zip64_extra(
            (file_size, compressed_size, header_offset), extra
        )
        # The local header repeats the name and has its own extra fields.
        header_size = _LOCAL_FILE_HEADER.size + sum(
            _LOCAL_FILE_HEADER.read(file, header_offset)
        )
        encoding = "utf-8" if flags & _UTF8_NAME else "cp437"
        yield ZipMember(
            name.decode(encoding), method, header_offset + header_size, compressed_size
        )


def _find_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and start offset."""
    tail_length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    offset = max(tail_length - _EOCD.size + 1, 0)
    # The signature may also appear in the comment; the real EOCD record's comment ends at EOF.
    while (
        offset := tail.rfind(_EOCD.signature, 0, offset + len(_EOCD.signature) - 1)
    ) >= 0:
        disk_number, *directory_info, comment_length = _EOCD.fields(tail[offset:])
        if offset + _EOCD.size + comment_length == tail_length:
            break
    else:
        raise ValueError(
            "No ZIP directory found; the file is of another kind or cut off"
        )
    locator = tail[max(offset - _ZIP64_EOCD_LOCATOR.size, 0) : offset]
    if locator.startswith(_ZIP64_EOCD_LOCATOR.signature):
        disk_number, *directory_info = _ZIP64_EOCD.read(
            file, *_ZIP64_EOCD_LOCATOR.fields(locator)
        )
    if disk_number:
        raise ValueError("ZIP files of several volumes are not supported")
    return directory_info


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> tuple[int, ...]:
    """Replace values that overflowed 32 bits with those from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = list(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return tuple(
                zip64_values.pop(0) if value == _SEE_ZIP64 else value
                for value in values
            )
        extra = extra[4 + size :]
    return values
