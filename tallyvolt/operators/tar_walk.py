"""Executor-side scanning of the headers in a tar file, or in one byte range of it."""

from __future__ import annotations

import io
import re
import sys
import tarfile
from collections.abc import Iterator
from contextlib import suppress
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

MEMBER_SUFFIX = ".xml"

_END_MARKER = bytes(2 * tarfile.BLOCKSIZE)
# Besides TarError, tarfile propagates these built-in exceptions on corrupt headers.
_CORRUPTION_ERRORS = (
    tarfile.TarError,
    ValueError,
    OverflowError,
    IndexError,
    RecursionError,
)
_BYTES_PER_BATCH = 16 << 20
# Header of a regular file with a short name and standard octal fields. Captures name, size, checksum.
_PLAIN_HEADER_PATTERN = re.compile(
    rb"(?s)(.{100})(?:[0-7]{7}\0){3}([0-7]{11})\0[0-7]{11}\0([0-7]{6})\0 0"
    rb".{172}(?:\0{8}|[0-7]{7}\0){2}\0"
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TarScanner:
    """Scans the complete XML members whose headers start in the byte range ``[begin, stop)``.

    After the scan, ``next_header`` holds the offset to resume from, or ``damage`` describes the
    corruption that ended it. Neither is set if it reached the end-of-archive marker (two zero blocks).
    """

    def __init__(
        self, stream: BinaryIO, size: int, begin: int = 0, stop: int | None = None
    ):
        self.count = 0
        self.next_header: int | None = None
        self.damage: str | None = None
        self._stream = stream
        self._size = size
        self._begin = begin
        self._stop = stop

    def members(self, with_content: bool) -> Iterator[dict]:
        try:
            archive = _open_tar_at(self._stream, self._begin)
            for entry in self._entries(archive):
                if entry.isreg() and entry.name.lower().endswith(MEMBER_SUFFIX):
                    yield self._member(archive, entry, with_content)
        except _CORRUPTION_ERRORS as error:
            self.damage = str(error)

    def _entries(self, archive: tarfile.TarFile) -> Iterator[tarfile.TarInfo]:
        while (entry := self._plain_entry(archive) or archive.next()) is not None:
            # tarfile would otherwise cache every entry, and loop forever on a negative size.
            archive.members.clear()
            if entry.size < 0 or archive.offset <= entry.offset:
                raise tarfile.ReadError(f"{entry.name} has a negative size")
            yield entry
            if self._stop is not None and self._stop <= archive.offset < self._size:
                self.next_header = archive.offset
                return
        # tarfile treats an unreadable or missing header as the end of the archive.
        self._stream.seek(archive.offset)
        if self._stream.read(len(_END_MARKER)) != _END_MARKER:
            raise tarfile.ReadError("no end-of-archive marker after the last entry")

    def _plain_entry(self, archive: tarfile.TarFile) -> tarfile.TarInfo | None:
        """Return the next entry if its header is simple, bypassing tarfile's much slower full parse."""
        data_offset = archive.offset + tarfile.BLOCKSIZE
        if archive.firstmember or archive.pax_headers or data_offset > self._size:
            return None
        self._stream.seek(archive.offset)
        header = self._stream.read(tarfile.BLOCKSIZE)
        fields = _PLAIN_HEADER_PATTERN.match(header)
        if not fields or int(fields[3], 8) != header_checksum(header):
            return None
        entry = tarfile.TarInfo(fields[1].partition(b"\0")[0].decode(errors="replace"))
        entry.size, entry.offset, entry.offset_data = (
            int(fields[2], 8),
            archive.offset,
            data_offset,
        )
        archive.offset = data_offset + entry.size + -entry.size % tarfile.BLOCKSIZE
        return entry

    def _member(
        self, archive: tarfile.TarFile, entry: tarfile.TarInfo, with_content: bool
    ) -> dict:
        stored_bytes = (
            sum(size for _, size in entry.sparse) if entry.issparse() else entry.size
        )
        if entry.offset_data + stored_bytes > self._size:
            raise tarfile.ReadError(f"{entry.name} is cut short")
        content = None
        if with_content and entry.issparse():
            content = archive.extractfile(entry).read()
        elif with_content:
            self._stream.seek(entry.offset_data)
            content = self._stream.read(entry.size)
        self.count += 1
        return {
            "member_no": self.count,
            "member_name": entry.name,
            "data_offset": entry.offset_data,
            "size_bytes": entry.size,
            "sparse_header": entry.offset if entry.issparse() else None,
            "content": content,
        }


class ReadAheadReader:
    """A buffered reader that fetches ``buffer_size`` bytes at a time. Reads past EOF return no data."""

    def __init__(self, file: pa.NativeFile, buffer_size: int = 256 << 10):
        self._file = file
        self._size = file.size()
        self._piece_bytes = buffer_size
        self._place = 0
        self._piece_start = 0
        self._piece = b""

    def tell(self) -> int:
        return self._place

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int) -> None:
        self._place = offset

    def read(self, size: int) -> bytes:
        size = min(size, self._size - self._place)
        if size <= 0:
            return b""
        if not 0 <= self._place - self._piece_start <= len(self._piece) - size:
            self._piece_start = self._place
            fetch_size = min(max(size, self._piece_bytes), self._size - self._place)
            self._piece = self._file.read_at(fetch_size, self._place)
        start, self._place = self._place - self._piece_start, self._place + size
        return self._piece[start : start + size]


def header_checksum(header: bytes) -> int:
    """Return the sum of a header's bytes, treating the checksum field as spaces."""
    return sum((header[:148] + b" " * 8 + header[156:]).translate(None, b"\0"))


def scan_tar_bytes(data: bytes) -> TarScanner:
    return TarScanner(io.BytesIO(data), len(data))


def find_candidate_header(stream: BinaryIO, start: int, stop: int) -> int | None:
    """Return the offset of the first block in the range with a valid header checksum.

    This may be a false positive inside a member's content.
    """
    for offset in range(start, stop, tarfile.BLOCKSIZE):
        stream.seek(offset)
        with suppress(*_CORRUPTION_ERRORS):
            tarfile.TarInfo.frombuf(stream.read(tarfile.BLOCKSIZE), "utf-8", "replace")
            return offset
    return None


def read_sparse_member(stream: BinaryIO, header_offset: int) -> bytes:
    """Read the full content of a sparse member, restoring its runs of zeros."""
    archive = _open_tar_at(stream, header_offset)
    return archive.extractfile(archive.next()).read()


def to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert rows to size-bounded Arrow record batches, keeping only the schema's fields."""
    pending, pending_bytes = [], 0
    for row in rows:
        pending.append(row)
        pending_bytes += tarfile.BLOCKSIZE + len(row.get("content") or b"")
        if pending_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(pending, schema)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.RecordBatch.from_pylist(pending, schema)


def _open_tar_at(stream: BinaryIO, header_offset: int) -> tarfile.TarFile:
    stream.seek(header_offset)
    return tarfile.TarFile(fileobj=stream, encoding="utf-8", errors="replace")
