"""Word splitting and n-gram helpers, as column expressions and executor-side functions."""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

# A word is a run of anything but ASCII whitespace, matching the behavior of ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed
# individually because Java matches such a class with a lookup table but tests ranges sequentially.
TERM_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows that have a duplicate or null ``doc_id``."""
    return xxhash64(text_or_empty())


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def terms() -> Column:
    """Extract the terms of the text, lowercasing ASCII letters only."""
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def split_terms(text: bytes) -> list[bytes]:
    """Split UTF-8 text into terms; the executor-side equivalent of ``terms``."""
    return text.translate(_TERM_TRANSLATION_TABLE).split()


def normalize_terms(texts: pa.Array) -> pa.Array:
    """Normalize non-null texts to their ``terms``, replacing all other characters with spaces."""
    data, offsets = _get_buffer_and_offsets(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.to_pybytes().translate(_TERM_TRANSLATION_TABLE)),
    ]
    return pa.Array.from_buffers(texts.type, len(texts), buffers)


def whitespace_word_count() -> Column:
    """Count whitespace-delimited words, one batch at a time and without materializing them."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = _get_buffer_and_offsets(texts)
        codes = np.frombuffer(data, np.uint8)
        in_word = (codes != 0x20) & ((codes < 0x09) | (codes > 0x0D))
        prev_in_word = np.concatenate([[False], in_word])
        prev_in_word[offsets] = False
        return pa.array(
            np.diff(
                np.searchsorted(np.flatnonzero(in_word > prev_in_word[:-1]), offsets)
            )
        )

    return arrow_udf(count_words, "long").asNondeterministic()(text_or_empty())


def _get_buffer_and_offsets(texts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the data buffer and the start offset of each text, plus the final end offset."""
    _, offsets_buffer, data = texts.buffers()
    offset_dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, texts.offset + len(texts) + 1
    )[texts.offset :]
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer that spreads uint64 values uniformly over their range."""
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def ngram_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``width`` words, in order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_ngrams = max(len(words) - width + 1, 0)
    hashes = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        hashes = scrambled(hashes) + word_hashes[offset : offset + num_ngrams]
    return hashes


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def apply_text_udf(
    function: Callable[[bytes], Any], result_type: str, column: str = "text"
) -> Column:
    """Apply a function to the UTF-8 bytes of each text, in Arrow batches and once per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text.as_py()) for text in texts], arrow_type)

    # Mark the UDF nondeterministic, or the optimizer inlines it into filters and runs it twice.
    text_udf = arrow_udf(apply, spark_type).asNondeterministic()
    return text_udf(text_or_empty(column).cast("binary"))
