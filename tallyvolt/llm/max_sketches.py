"""Hashed max-sketches of sparse documents, with exact top-k search pruned by upper bounds.

A document's sketch has a few cells per term. Each term hashes to two cells, and each cell stores
the maximum impact hashed to it, quantized upward to one byte. The minimum of a term's two cells is
therefore an upper bound on its impact, whether or not the document contains the term, and the
weighted sum of these lookups bounds a query's score. Documents are rescored exactly in descending
order of bound until no remaining bound reaches the k-th best score.
Based on Bruch et al., "An approximate algorithm for maximum inner product search over streaming
sparse vectors" (TOIS 2023).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tallyvolt.llm.searching import TopKBuffer
from tallyvolt.llm.texts import scrambled
from tallyvolt.llm.word_batches import sizes_to_offsets, expand_ranges

MAX_IMPACT = 1_000_000
CELLS_PER_TERM = 4

_CELL_STEP = -(-MAX_IMPACT // 255)
_QUERIES_AT_ONCE = 256
_LOOKUPS_AT_ONCE = 1 << 17


class QueryBatch(NamedTuple):
    """Queries in CSR layout: query ``n`` has the terms and weights at ``bounds[n]:bounds[n + 1]``."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def renumbered(self, term_mapping: np.ndarray) -> QueryBatch:
        """Remap each term ``t`` to ``term_mapping[t]``, dropping terms mapped to a negative id."""
        terms = term_mapping[self.terms]
        valid_indices = np.flatnonzero(terms >= 0)
        return QueryBatch(
            np.searchsorted(valid_indices, self.bounds),
            terms[valid_indices],
            self.weights[valid_indices],
        )


@dataclass(frozen=True)
class SketchedDocuments:
    """Sparse documents and their sketches, concatenated into flat arrays.

    Document ``n`` has ``sizes[n]`` consecutive entries in ``terms`` (sorted ascending) and
    ``impacts``, and ``CELLS_PER_TERM`` times as many in ``cells``. All sizes must be positive.
    """

    ids: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray
    cells: np.ndarray

    @classmethod
    def folded(
        cls, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray
    ) -> SketchedDocuments:
        documents = cls(
            ids, sizes, terms, impacts, np.zeros(CELLS_PER_TERM * len(terms), np.uint8)
        )
        quantized_impacts = (-(-impacts // _CELL_STEP)).astype(np.uint8)
        for cell_indices in documents._cells_of(
            np.repeat(np.arange(len(ids)), sizes), terms
        ):
            np.maximum.at(documents.cells, cell_indices, quantized_impacts)
        return documents

    def search(
        self, queries: QueryBatch, top_k: TopKBuffer, initial_batch_size: int
    ) -> int:
        """Update top-k list ``n`` for each query ``n`` and return the number of pairs rescored."""
        num_rescored = 0
        num_queries = len(queries.bounds) - 1
        for batch_start in range(0, num_queries, _QUERIES_AT_ONCE):
            batch_indices = np.arange(
                batch_start, min(batch_start + _QUERIES_AT_ONCE, num_queries)
            )
            bounds = self.upper_bounds(queries, batch_indices)
            order = np.argsort(-bounds, axis=1)
            bounds = np.take_along_axis(bounds, order, axis=1)
            start, stop = 0, initial_batch_size
            while (
                is_candidate := bounds[:, start:stop]
                >= top_k.floors[batch_indices, None]
            ).any():
                rows, columns = np.nonzero(is_candidate)
                query_indices = batch_indices[rows]
                doc_indices = order[rows, start + columns]
                top_k.offer(
                    query_indices,
                    self.scores(queries, query_indices, doc_indices),
                    self.ids[doc_indices],
                )
                num_rescored = num_rescored + len(rows)
                start = stop
                stop = 2 * stop
        return num_rescored

    def upper_bounds(
        self, queries: QueryBatch, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return a query-by-document matrix of score upper bounds for consecutive queries.

        Each distinct term is looked up once, however many queries contain it.
        """
        span = slice(
            queries.bounds[query_indices[0]], queries.bounds[query_indices[-1] + 1]
        )
        rows = np.repeat(
            np.arange(len(query_indices)), np.diff(queries.bounds)[query_indices]
        )
        terms, columns = np.unique(queries.terms[span], return_inverse=True)
        bounds = np.zeros((len(query_indices), len(self.ids)))
        chunk_size = max(_LOOKUPS_AT_ONCE // max(bounds.shape), 1)
        for start in range(0, len(terms), chunk_size):
            chunk_terms = terms[start : start + chunk_size, None]
            cells_a, cells_b = self._cells_of(np.arange(len(self.ids)), chunk_terms)
            chunk_entries = np.flatnonzero(columns // chunk_size == start // chunk_size)
            weights = np.zeros((len(query_indices), len(chunk_terms)))
            weights[rows[chunk_entries], columns[chunk_entries] - start] = (
                queries.weights[span][chunk_entries]
            )
            # All values are integers far below 2^53, so float64 arithmetic is exact.
            bounds += weights @ np.minimum(
                self.cells[cells_a], self.cells[cells_b]
            ).astype(np.float64)
        return bounds.astype(np.int64) * _CELL_STEP

    def scores(
        self, queries: QueryBatch, query_indices: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (query, document) pair. Queries must be non-empty."""
        sizes = np.diff(queries.bounds)[query_indices]
        chunk_size = max(_LOOKUPS_AT_ONCE // sizes.max(), 1)
        chunk_scores = []
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(query_indices), chunk_size)
        ):
            entries = expand_ranges(queries.bounds[query_indices[chunk]], sizes[chunk])
            lookup_keys = (
                np.repeat(doc_indices[chunk] << 32, sizes[chunk])
                + queries.terms[entries]
            )
            positions = np.searchsorted(self._postings[:-1], lookup_keys)
            impacts = np.where(
                self._postings[positions] == lookup_keys, self.impacts[positions], 0
            )
            offsets = sizes_to_offsets(sizes[chunk])[:-1]
            chunk_scores.append(
                np.add.reduceat(queries.weights[entries] * impacts, offsets)
            )
        return np.concatenate(chunk_scores)

    @cached_property
    def _postings(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)) << 32, self.sizes) + self.terms

    @cached_property
    def _sketch_bounds(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes) * (len(self.cells) // len(self.terms))

    def _cells_of(self, doc_indices: np.ndarray, terms: np.ndarray) -> list[np.ndarray]:
        hashes = scrambled(scrambled(terms.astype(np.uint64) + np.uint64(1))).view(
            np.int64
        )
        starts = self._sketch_bounds[doc_indices]
        widths = np.diff(self._sketch_bounds)[doc_indices]
        return [
            starts + ((h & 0x7FFFFFFF) * widths >> 31) for h in (hashes, hashes >> 32)
        ]
