"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard decoder can read the file as a single stream.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER, _FRAME_HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class SeekableWriter:
    """Buffers records into frames of about ``frame_bytes``. Records never span frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._open = bytearray()
        self._entries: list[bytes] = []
        self.written = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._open)
        self._open += record
        if len(self._open) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._open:
            frame = self._compressor.compress(self._open)
            self._stream.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open)))
            self.written += len(frame)
            self._open = bytearray()


class SeekableReader:
    """Loads the seek table from the end of a file and decompresses frames on demand."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        file_size = stream.seek(0, 2)
        if file_size < _FRAME_HEADER_BYTES + _FOOTER_BYTES:
            raise ValueError("too short for a seekable Zstandard file")
        footer = self._read(file_size - _FOOTER_BYTES, _FOOTER_BYTES)
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        table_size = num_frames * _ENTRY_BYTES
        if magic != _SEEKABLE_MAGIC or flags or table_size > file_size - _FOOTER_BYTES:
            raise ValueError("no seek table that this reader knows ends the file")
        seek_table = self._read(file_size - _FOOTER_BYTES - table_size, table_size)
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_ENTRY, seek_table)
            ),
        ]
        self._decompressor = zstandard.ZstdDecompressor()
        self._last: tuple[int, bytes] = -1, b""

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        if self._last[0] != index:
            start, end = self._starts[index : index + 2]
            self._last = index, self._decompressor.decompress(
                self._read(start, end - start)
            )
        return self._last[1]

    def _read(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)
