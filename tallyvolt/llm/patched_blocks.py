"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers, vectorized over blocks.

Each block stores its minimum and every value's offset from it. Offsets are bit-packed at the width
required by a given percentile, so a few outliers do not widen the whole block. The high bits of
outliers go to an exception list and are patched back in on decode. Based on Zukowski et al.,
"Super-scalar RAM-CPU cache compression" (ICDE 2006). Block layout (all values little-endian)::

    minimum (4 bytes), bit width, exception count, bytes per exception high part (1 byte each)
    one 32-byte bit plane per bit of width, lowest first, holding that bit of all 256 offsets
    for each exception, its position in the block (1 byte) and its high part
"""

from __future__ import annotations

from math import ceil

import numpy as np

BLOCK_VALUES = 256
HEADER = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("high_bytes", "u1")]
)

_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_PLANE_BYTES = BLOCK_VALUES // 8


def encode(values: np.ndarray, percentile: float) -> tuple[np.ndarray, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the byte size of each block.

    A partial final block is padded with its minimum.
    """
    pad_length = -len(values) % BLOCK_VALUES
    pad_value = values[pad_length - BLOCK_VALUES :].min()
    blocks = np.pad(values.astype("<u4"), (0, pad_length), constant_values=pad_value)
    blocks = blocks.reshape(-1, BLOCK_VALUES)
    sorted_blocks = np.sort(blocks, axis=1)
    minima = sorted_blocks[:, 0]
    percentile_values = sorted_blocks[:, ceil(BLOCK_VALUES * percentile / 100) - 1]

    headers = np.empty(len(blocks), HEADER)
    headers["minimum"], headers["width"] = minima, _bit_lengths(
        percentile_values - minima
    )
    offsets = blocks - minima[:, None]
    high_parts = offsets >> headers["width"][:, None]
    block_indices, positions = np.divmod(np.flatnonzero(high_parts > 0), BLOCK_VALUES)
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["high_bytes"] = (
        _bit_lengths(sorted_blocks[:, -1] - minima) - headers["width"] + 7
    ) // 8

    buffer = _BlockBuffer(headers)
    for bit in range(buffer.planes.shape[1]):
        if bit % 8 == 0:
            byte = (offsets >> bit).astype(np.uint8)
        buffer.planes[:, bit] = np.packbits(
            byte & (1 << bit % 8), axis=1, bitorder="little"
        )
    buffer.exceptions["place"][buffer.is_exception] = positions
    buffer.exceptions["high"][buffer.is_exception] = high_parts[
        block_indices, positions
    ]
    return buffer.cells[buffer.is_stored], np.count_nonzero(buffer.is_stored, axis=1)


def decode(data: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
    """Decode the contiguous blocks that make up ``data``, given each block's starting byte."""
    headers = data[block_starts[:, None] + np.arange(HEADER.itemsize)].view(HEADER)[
        :, 0
    ]
    buffer = _BlockBuffer(headers)
    buffer.cells[buffer.is_stored] = data
    values = np.zeros((len(headers), BLOCK_VALUES), "<u4")
    for shift in range(0, buffer.planes.shape[1], 8):
        byte = np.zeros(values.shape, np.uint8)
        for bit, plane in enumerate(buffer.planes[:, shift : shift + 8].swapaxes(0, 1)):
            byte |= np.unpackbits(plane, axis=1, bitorder="little") * np.uint8(1 << bit)
        values |= byte.astype("<u4") << shift
    block_indices = np.nonzero(buffer.is_exception)[0]
    patches = buffer.exceptions[buffer.is_exception]
    values[block_indices, patches["place"]] |= (
        patches["high"] << headers["width"][block_indices]
    )
    return (values + headers["minimum"][:, None]).ravel()


class _BlockBuffer:
    """A byte matrix with one padded row per block, and a mask of the bytes each block stores."""

    def __init__(self, headers: np.ndarray):
        num_blocks = len(headers)
        has_plane = np.arange(headers["width"].max()) < headers["width"][:, None]
        self.is_exception = (
            np.arange(headers["exceptions"].max()) < headers["exceptions"][:, None]
        )
        exception_byte_mask = (
            np.arange(_EXCEPTION_DTYPE.itemsize) <= headers["high_bytes"][:, None]
        )
        self.is_stored = np.hstack(
            [
                np.ones((num_blocks, HEADER.itemsize), bool),
                has_plane.repeat(_PLANE_BYTES, axis=1),
                (
                    self.is_exception[:, :, None] & exception_byte_mask[:, None, :]
                ).reshape(num_blocks, -1),
            ]
        )
        self.cells = np.zeros(self.is_stored.shape, np.uint8)
        split_points = [
            HEADER.itemsize,
            HEADER.itemsize + _PLANE_BYTES * has_plane.shape[1],
        ]
        header_bytes, plane_bytes, exception_bytes = np.hsplit(self.cells, split_points)
        header_bytes.view(HEADER)[:, 0] = headers
        self.planes = plane_bytes.reshape(*has_plane.shape, _PLANE_BYTES)
        self.exceptions = exception_bytes.view(_EXCEPTION_DTYPE)


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]
