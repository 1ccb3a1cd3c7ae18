"""Inverted multi-index for exact integer inner product search.

Vectors are split into two subspaces, each with its own codebook, and a vector's cell is its pair of
nearest centroids. Every subvector lies within its centroid's radius, so the probe-centroid score
plus the radius times the probe's norm is an upper bound on the score in that subspace. A heap
yields cells in descending order of the summed bounds, and a probe terminates once that sum is too
low to enter any of its score windows. Based on Babenko and Lempitsky, "The inverted multi-index"
(CVPR 2012).

The same radii also give lower bounds. A probe therefore prunes cells whose scores lie entirely
above or between its open windows, such as its own cluster, and cells with no eligible label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from itertools import islice
from typing import NamedTuple

import numpy as np

from tallyvolt.llm.searching import TopKBuffer

_LLOYD_STEPS = 12
_PROBES_PER_BATCH = 512
_SCORES_PER_BATCH = 1 << 18
# Much larger than the float64 rounding error in computing a bound.
_ROUNDING_MARGIN = 1e-9


def split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(np.float64), 2, axis=1)


def fit_codebooks(sample: np.ndarray, max_centroids: int) -> list[np.ndarray]:
    """Fit up to ``max_centroids`` per subspace with k-means, seeded from the first distinct rows."""
    codebooks = []
    for subvectors in split_subvectors(sample):
        centroids = subvectors[
            np.sort(np.unique(subvectors, axis=0, return_index=True)[1])[:max_centroids]
        ]
        for _ in range(_LLOYD_STEPS):
            membership = (
                _nearest_centroid(subvectors, centroids)
                == np.arange(len(centroids))[:, None]
            )
            counts = membership.sum(axis=1, keepdims=True)
            centroids = np.where(
                counts > 0, membership @ subvectors / np.maximum(counts, 1), centroids
            )
        codebooks.append(centroids)
    return codebooks


def assign_cells(vectors: np.ndarray, codebooks: Sequence[np.ndarray]) -> np.ndarray:
    first_codes, second_codes = map(
        _nearest_centroid, split_subvectors(vectors), codebooks
    )
    return first_codes * len(codebooks[1]) + second_codes


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def iter_cells_by_bound(
    row_bounds: Sequence[float], column_bounds: Sequence[float]
) -> Iterator[tuple[float, int]]:
    """Yield ``(summed bound, cell)`` in descending bound order (the multi-sequence algorithm)."""
    rows = sorted(range(len(row_bounds)), key=row_bounds.__getitem__, reverse=True)
    columns = sorted(
        range(len(column_bounds)), key=column_bounds.__getitem__, reverse=True
    )
    heap = [(-row_bounds[rows[0]] - column_bounds[columns[0]], 0, 0)]
    while heap:
        neg_bound, row, column = heappop(heap)
        yield -neg_bound, rows[row] * len(columns) + columns[column]
        if column == 0 and row + 1 < len(rows):
            heappush(
                heap,
                (-row_bounds[rows[row + 1]] - column_bounds[columns[0]], row + 1, 0),
            )
        if column + 1 < len(columns):
            heappush(
                heap,
                (
                    -row_bounds[rows[row]] - column_bounds[columns[column + 1]],
                    row,
                    column + 1,
                ),
            )


class Probes(NamedTuple):
    """Query vectors, each with a row of score windows ranging from ``lows`` to ``highs``.

    If ``own_label`` is set, a probe matches rows with the same label and a different id; otherwise
    it matches rows with a different label. Results for window ``w`` of probe ``p`` go to top-k list
    ``p * windows + w``.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    own_label: bool


class Shard:
    """A partition of the index, sorted by cell, with centroid radii computed from its own rows."""

    def __init__(
        self,
        codebooks: Sequence[np.ndarray],
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        cells: np.ndarray,
    ):
        order = np.lexsort((ids, cells))
        self._ids = ids[order]
        self._labels = labels[order]
        self._vectors = vectors[order]
        self._codebooks = codebooks
        n_cells = len(codebooks[0]) * len(codebooks[1])
        self._starts = np.searchsorted(cells[order], np.arange(n_cells + 1))
        self._known_labels, label_indices = np.unique(labels, return_inverse=True)
        self._labelled_cells = np.sort(label_indices * n_cells + cells)
        self._longest = np.linalg.norm(vectors, axis=1).max()
        self._radii = [np.zeros(len(centroids)) for centroids in codebooks]
        codes = np.divmod(cells, len(codebooks[1]))
        for radii, subvectors, centroids, assignments in zip(
            self._radii, split_subvectors(vectors), codebooks, codes
        ):
            np.maximum.at(
                radii,
                assignments,
                np.linalg.norm(subvectors - centroids[assignments], axis=1),
            )

    def search(self, probes: Probes, top_k: TopKBuffer) -> int:
        """Update the top-k list of every window and return the number of scores computed."""
        max_probe_norm = np.linalg.norm(probes.vectors, axis=1).max()
        # float64 matmul is much faster than int64, and is exact as long as no sum can exceed 2^53.
        dtype = np.float64 if max_probe_norm * self._longest < 2**52 else np.int64
        probes = probes._replace(vectors=probes.vectors.astype(dtype))
        vectors = self._vectors.astype(dtype)
        num_scored = 0
        for batch_start in range(0, len(probes.ids), _PROBES_PER_BATCH):
            batch_indices = range(
                batch_start, min(batch_start + _PROBES_PER_BATCH, len(probes.ids))
            )
            for probes_by_cell in self._visits(probes, batch_indices, top_k):
                num_scored += self._score(probes, vectors, probes_by_cell, top_k)
        return num_scored

    def _visits(
        self, probes: Probes, batch_indices: range, top_k: TopKBuffer
    ) -> Iterator[dict[int, np.ndarray]]:
        """Yield probe indices grouped by cell to scan, doubling the cells per probe each round."""
        lower, upper = zip(*self._half_bounds(probes.vectors[batch_indices]))
        bounds = zip(*(subspace_bounds.tolist() for subspace_bounds in upper))
        cell_iters = {
            probe_index: iter_cells_by_bound(*pair)
            for probe_index, pair in zip(batch_indices, bounds)
        }
        cells_per_round = 1
        while cell_iters:
            min_scores = _min_competitive_scores(probes, top_k)
            probe_indices = []
            cells = []
            for probe_index, cell_iter in list(cell_iters.items()):
                min_score = int(min_scores[probe_index])
                candidate_cells = [
                    cell
                    for bound, cell in islice(cell_iter, cells_per_round)
                    if bound >= min_score
                ]
                probe_indices += [probe_index] * len(candidate_cells)
                cells += candidate_cells
                if len(candidate_cells) < cells_per_round:
                    del cell_iters[probe_index]
            probe_indices, cells = np.array([probe_indices, cells], np.int64)
            rows, codes = probe_indices - batch_indices.start, np.divmod(
                cells, len(self._codebooks[1])
            )
            cell_bounds = (
                first[rows, codes[0]] + second[rows, codes[1]]
                for first, second in (lower, upper)
            )
            should_scan = _overlaps_open_window(
                probes, top_k, probe_indices, *cell_bounds
            )
            should_scan &= self._has_wanted_label(probes, probe_indices, cells)
            yield _group_probes_by_cell(probe_indices[should_scan], cells[should_scan])
            cells_per_round *= 2

    def _half_bounds(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield probe-by-centroid matrices of lower and upper score bounds for each subspace."""
        for subvectors, centroids, radii in zip(
            split_subvectors(vectors), self._codebooks, self._radii
        ):
            padded_radii = radii + _ROUNDING_MARGIN * (
                radii + np.linalg.norm(centroids, axis=1)
            )
            centroid_scores = subvectors @ centroids.T
            slack = np.outer(np.linalg.norm(subvectors, axis=1), padded_radii)
            yield centroid_scores - slack, centroid_scores + slack

    def _has_wanted_label(
        self, probes: Probes, probe_indices: np.ndarray, cells: np.ndarray
    ) -> np.ndarray:
        labels = probes.labels[probe_indices]
        label_indices = np.searchsorted(self._known_labels[:-1], labels)
        keys = label_indices * (len(self._starts) - 1) + cells
        start, end = self._labelled_cells.searchsorted([keys, keys + 1])
        same_label_counts = np.where(
            self._known_labels[label_indices] == labels, end - start, 0
        )
        return (
            same_label_counts > 0
            if probes.own_label
            else same_label_counts < np.diff(self._starts)[cells]
        )

    def _score(
        self,
        probes: Probes,
        vectors: np.ndarray,
        probes_by_cell: dict[int, np.ndarray],
        top_k: TopKBuffer,
    ) -> int:
        """Score each cell's rows against all of its probes with batched matrix multiplication."""
        min_scores = _min_competitive_scores(probes, top_k)
        max_scores = probes.highs.max(axis=1)
        hits, num_buffered, num_scored = [], 0, 0
        for cell, probe_indices in probes_by_cell.items():
            end = self._starts[cell + 1]
            chunk_size = _SCORES_PER_BATCH // len(probe_indices)
            for start in range(self._starts[cell], end, chunk_size):
                products = (
                    probes.vectors[probe_indices]
                    @ vectors[start : min(start + chunk_size, end)].T
                )
                scores = products.astype(np.int64)
                in_range = (scores >= min_scores[probe_indices, None]) & (
                    scores <= max_scores[probe_indices, None]
                )
                hit_probes, hit_rows = np.nonzero(in_range)
                hits.append(
                    (
                        probe_indices[hit_probes],
                        start + hit_rows,
                        scores[hit_probes, hit_rows],
                    )
                )
                num_buffered = num_buffered + len(hit_rows)
                num_scored = num_scored + scores.size
                if num_buffered >= _SCORES_PER_BATCH:
                    self._offer(probes, hits, top_k)
                    hits = []
                    num_buffered = 0
                    min_scores = _min_competitive_scores(probes, top_k)
        if num_buffered:
            self._offer(probes, hits, top_k)
        return num_scored

    def _offer(self, probes: Probes, hits: list[tuple], top_k: TopKBuffer) -> None:
        probe_indices, rows, scores = map(np.concatenate, zip(*hits))
        eligible = (
            probes.labels[probe_indices] == self._labels[rows]
        ) == probes.own_label
        if probes.own_label:
            eligible &= probes.ids[probe_indices] != self._ids[rows]
        hit_indices, windows = np.nonzero(
            eligible[:, None] & (scores[:, None] <= probes.highs[probe_indices])
        )
        list_indices = probe_indices[hit_indices] * probes.highs.shape[1] + windows
        top_k.offer(list_indices, scores[hit_indices], self._ids[rows[hit_indices]])


def _min_competitive_scores(probes: Probes, top_k: TopKBuffer) -> np.ndarray:
    """Return, for each probe, the minimum score that could still enter one of its windows."""
    thresholds = top_k.floors.reshape(probes.highs.shape)
    return np.where(thresholds <= probes.highs, thresholds, np.iinfo(np.int64).max).min(
        axis=1
    )


def _overlaps_open_window(
    probes: Probes,
    top_k: TopKBuffer,
    probe_indices: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
) -> np.ndarray:
    """Return whether any score in ``[lower, upper]`` could still enter a window of its probe."""
    thresholds = top_k.floors.reshape(probes.highs.shape)[probe_indices]
    highs = probes.highs[probe_indices]
    return (
        (thresholds <= highs)
        & (thresholds <= upper[:, None])
        & (lower[:, None] <= highs)
    ).any(axis=1)


def _group_probes_by_cell(
    probe_indices: np.ndarray, cells: np.ndarray
) -> dict[int, np.ndarray]:
    order = np.argsort(cells, kind="stable")
    unique_cells, starts = np.unique(cells[order], return_index=True)
    return dict(zip(unique_cells.tolist(), np.split(probe_indices[order], starts[1:])))
