"""Random-access file format for token ids, stored in patched frame-of-reference (PFOR) blocks.

All numbers are little-endian::

    blocks         256 token ids each, spanning document boundaries (``patched_blocks.py``)
    checksums      the CRC-32 of each block (4 bytes each)
    block index    the start offset of each block, plus the final end offset (8 bytes each)
    documents      per document: id (8), has-id flag (1) and token count (4)
    footer         the block and document counts (8 each), the CRC-32 of the three tables
                   above (4), and the magic bytes ``TOKPFOR2``

Arbitrary bytes decode without error, so only the checksums keep corruption out of training data.
"""

from __future__ import annotations

import io
import zlib
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from tallyvolt.llm import patched_blocks
from tallyvolt.llm.patched_blocks import BLOCK_VALUES
from tallyvolt.llm.word_batches import sizes_to_offsets

MAGIC = b"TOKPFOR2"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_OFFSET_DTYPE = np.dtype("<i8")
_CHECKSUM_DTYPE = np.dtype("<u4")
_FOOTER_DTYPE = np.dtype(
    [("blocks", "<u8"), ("documents", "<u8"), ("crc", _CHECKSUM_DTYPE), ("magic", "S8")]
)
# Small enough for the working set to fit in the CPU cache.
_BLOCKS_PER_BATCH = 256


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails an integrity check."""


class TokenFileWriter:
    """Appends documents to a stream. ``written`` is the number of bytes written so far."""

    def __init__(self, stream: BinaryIO, percentile: float):
        self.written = 0
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.empty(0, np.uint32)
        self._block_sizes = [np.empty(0, np.int64)]
        self._checksums = [np.empty(0, _CHECKSUM_DTYPE)]
        self._documents = [np.empty(0, DOCUMENT_DTYPE)]

    def add(self, documents: np.ndarray, token_ids: np.ndarray) -> None:
        """Append ``DOCUMENT_DTYPE`` records and their concatenated token ids."""
        self._documents.append(documents)
        token_ids = np.concatenate([self._unwritten, token_ids])
        full_blocks, self._unwritten = np.split(
            token_ids, [len(token_ids) - len(token_ids) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> np.ndarray:
        """Flush buffered tokens, write the tables and footer, and return the document records."""
        self._write_blocks(self._unwritten)
        sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        parts = (
            *self._checksums,
            sizes_to_offsets(sizes).astype(_OFFSET_DTYPE),
            documents,
        )
        tables = np.concatenate([part.view(np.uint8) for part in parts])
        self._write(tables)
        self._write(
            np.array(
                [(len(sizes), len(documents), zlib.crc32(tables), MAGIC)], _FOOTER_DTYPE
            )
        )
        return documents

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        batch_size = _BLOCKS_PER_BATCH * BLOCK_VALUES
        for start in range(0, len(token_ids), batch_size):
            data, sizes = patched_blocks.encode(
                token_ids[start : start + batch_size], self._percentile
            )
            self._write(data)
            self._block_sizes.append(sizes)
            self._checksums.append(_compute_checksums(data, sizes_to_offsets(sizes)))

    def _write(self, values: np.ndarray) -> None:
        self._stream.write(values.tobytes())
        self.written += values.nbytes


class TokenFileReader:
    """Reads a token file. ``documents[n]`` spans the token range ``[bounds[n], bounds[n + 1])``.

    Data is verified as it is read, and a checksum mismatch raises ``CorruptTokenFileError``.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        footer_offset = stream.seek(0, io.SEEK_END) - _FOOTER_DTYPE.itemsize
        num_blocks, num_documents, crc, magic = (
            self._read(footer_offset, _FOOTER_DTYPE.itemsize).view(_FOOTER_DTYPE).item()
        )
        if magic != MAGIC:
            raise CorruptTokenFileError("this is not a whole token file")
        counts_by_dtype = {
            _CHECKSUM_DTYPE: num_blocks,
            _OFFSET_DTYPE: num_blocks + 1,
            DOCUMENT_DTYPE: num_documents,
        }
        sizes = [dtype.itemsize * count for dtype, count in counts_by_dtype.items()]
        tables = self._read(footer_offset - sum(sizes), sum(sizes))
        if zlib.crc32(tables) != crc:
            raise CorruptTokenFileError("the index does not match its checksum")
        parts = map(
            np.ndarray.view, np.split(tables, np.cumsum(sizes)), counts_by_dtype
        )
        self._checksums, self._offsets, self.documents = parts
        self.bounds = sizes_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(
                f"no ids from {start} to {stop} in a file of {self.bounds[-1]}"
            )
        first_block = start // BLOCK_VALUES
        end_block = -(-stop // BLOCK_VALUES)
        parts = [np.empty(0, "<u4")]
        for block in range(first_block, end_block, _BLOCKS_PER_BATCH):
            data, starts, corrupt_blocks = self._blocks(
                block, min(block + _BLOCKS_PER_BATCH, end_block)
            )
            if corrupt_blocks:
                raise CorruptTokenFileError(
                    f"block {corrupt_blocks[0]} does not match its checksum"
                )
            parts.append(patched_blocks.decode(data, starts))
        return np.concatenate(parts)[start % BLOCK_VALUES :][: stop - start]

    def damaged_blocks(self) -> list[int]:
        """Return the indices of all blocks with a checksum mismatch, without decoding any."""
        batch_bounds = [
            *range(0, len(self._checksums), _BLOCKS_PER_BATCH),
            len(self._checksums),
        ]
        return [
            block
            for first, end in pairwise(batch_bounds)
            for block in self._blocks(first, end)[2]
        ]

    def _blocks(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return a block range's bytes, relative start offsets and corrupt block indices."""
        offsets = self._offsets[first : end + 1] - self._offsets[first]
        data = self._read(self._offsets[first], offsets[-1])
        is_corrupt = _compute_checksums(data, offsets) != self._checksums[first:end]
        return data, offsets[:-1], (first + np.flatnonzero(is_corrupt)).tolist()

    def _read(self, offset: int, size: int) -> np.ndarray:
        if offset < 0:
            raise CorruptTokenFileError("this is not a whole token file")
        self._stream.seek(int(offset))
        return np.frombuffer(self._stream.read(int(size)), np.uint8)


def _compute_checksums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    view = memoryview(data)
    return np.array(
        [zlib.crc32(view[a:b]) for a, b in pairwise(offsets.tolist())], _CHECKSUM_DTYPE
    )
