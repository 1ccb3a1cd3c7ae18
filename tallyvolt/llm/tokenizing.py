"""Encode batches of texts into token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyvolt.llm.word_batches import (
    sizes_to_offsets,
    dictionary_encode_words,
    expand_ranges,
)

# Per-worker word cache limit, in bytes of words. Words that do not fit are encoded on demand.
REMEMBERED_BYTES = 32 << 20

_WORDS_PER_CALL = 200
_SEPARATOR = "~"
_PROBE_TEXTS = ("one two", " Two\twords,\r\nor  three 4 5 ", "it 's é . .")


class TextEncoder:
    """Encodes texts without truncation or added special tokens, and appends ``end_id`` to each.

    If whitespace only separates words, as in tokenizers with end-of-word markers, ``by_word``
    produces the same ids several times faster by encoding each distinct word once. Enabling it
    raises ``ValueError`` if probing shows that the tokenizer encodes whitespace.
    """

    def __init__(self, tokenizer_path: str, end_id: int, by_word: bool = False):
        if not 0 <= end_id < 2**32:
            raise ValueError("end_id must be an unsigned 32-bit integer")
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._by_word = by_word
        # Cached word n has the token ids _ids[_bounds[n] : _bounds[n + 1]]; _ids[0] is the end id.
        self._words = pa.array([], pa.string())
        self._ids = np.array([end_id], np.uint32)
        self._bounds = np.ones(1, np.int64)
        if by_word and not all(map(self._ignores_white_space, _PROBE_TEXTS)):
            raise ValueError(
                f"{tokenizer_path} encodes white space, so it cannot go word by word"
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text token counts."""
        if not self._by_word:
            ids_per_text = [
                np.append(self._ids_of(text.as_py()), self._ids[0]) for text in texts
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words = dictionary_encode_words(texts.cast(pa.string()))
        id_buffer, starts, sizes = self._looked_up(words.vocabulary)
        # Append the end id, stored first in the buffer, to each text as an extra word.
        word_indices = np.insert(words.numbers, words.bounds[1:], len(starts))
        starts = np.append(starts, 0)[word_indices]
        sizes = np.append(sizes, 1)[word_indices]
        text_starts = words.bounds[:-1] + np.arange(len(texts))
        return id_buffer[expand_ranges(starts, sizes)], np.add.reduceat(
            sizes, text_starts
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _ignores_white_space(self, text: str) -> bool:
        return list(self._ids_of(text)) == list(chain(*map(self._ids_of, text.split())))

    def _looked_up(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each word's offset and length in it, encoding cache misses."""
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(vocab_indices >= 0)
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[cache_hits]] = cache_hits
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = vocabulary.take(cache_misses)
        id_buffer = [self._ids]
        sizes = [np.empty(0, np.int64)]
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            ids, counts = self._encode_words(
                new_words.slice(start, _WORDS_PER_CALL).to_pylist()
            )
            id_buffer.append(ids)
            sizes.append(counts)
        id_buffer = np.concatenate(id_buffer)
        offsets = np.append(
            self._bounds[:-1], len(self._ids) + sizes_to_offsets(np.concatenate(sizes))
        )
        if self._words.nbytes + new_words.nbytes <= REMEMBERED_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._bounds = id_buffer, offsets
        return (
            id_buffer,
            offsets[cache_indices],
            offsets[cache_indices + 1] - offsets[cache_indices],
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode separator-joined words in one call, or individually if the separator is ambiguous."""
        ids = self._ids_of(f" {_SEPARATOR} ".join(words))
        separator_ids = self._ids_of(_SEPARATOR)
        if (
            len(separator_ids) == 1
            and len(split_points := np.flatnonzero(ids == separator_ids))
            == len(words) - 1
        ):
            return (
                np.delete(ids, split_points),
                np.diff(split_points, prepend=-1, append=len(ids)) - 1,
            )
        ids_per_word = [self._ids_of(word) for word in words]
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )
