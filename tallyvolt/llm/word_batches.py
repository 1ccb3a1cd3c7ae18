"""Vectorized word splitting and dictionary encoding for batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``n`` is ``vocabulary[numbers[bounds[n] : bounds[n + 1]]]``."""

    vocabulary: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def dictionary_encode_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace and dictionary-encode the words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Leading or trailing whitespace produces empty strings.
    is_word = pc.binary_length(words).to_numpy() > 0
    if not is_word.all():
        words = words.filter(is_word)
        offsets -= np.searchsorted(np.flatnonzero(~is_word), offsets)
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def rebatch(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``max_bytes`` of ``text``, preserving their order."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes // max_rows
        )
        start, offsets = 0, sizes_to_offsets(sizes)
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        offsets, offsets[start] + max_bytes - buffered_bytes
                    )
                ),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            buffered_bytes = buffered_bytes + offsets[stop] - offsets[start]
            start = stop
            if buffered_bytes >= max_bytes:
                yield pa.concat_batches(buffered)
                buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes of consecutive ranges to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
