"""Tests for multi-index hard negative mining against a brute-force reference."""

from __future__ import annotations

from itertools import product
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyvolt.llm import hard_negatives, queries, queries_sql
from tallyvolt.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tallyvolt.llm.multi_index import (
    Probes,
    Shard,
    iter_cells_by_bound,
    assign_cells,
    fit_codebooks,
)
from tallyvolt.llm.searching import TopKBuffer
from tallyvolt.operators.frames import create_small_df
from tests.compare import assert_matches_sql, assert_rows
from tests.llm import corpus


def make_embeddings_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, embedding array<double>, label int")
    return corpus.with_conflicting_columns(df).withColumns(
        dict.fromkeys(["vector", "cell"], lit("mine"))
    )


def reference_triplets(rows, anchor_stride, config):
    valid = [
        (vec_id, [floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and isfinite(x) and abs(x) < 1e20 for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid if row[0] % anchor_stride == 0
    ):
        candidates = [
            (sum(a * b for a, b in zip(anchor, row[1])), row[0], row[2])
            for row in valid
        ]
        candidates.sort(key=lambda c: (-c[0], c[1]))
        positives = [
            c for c in candidates if c[2] == anchor_label and c[1] != anchor_id
        ]
        for score, positive_id, _ in positives[: config.positives]:
            low, high = config.low_percent * score, config.high_percent * score
            negatives = [
                c
                for c in candidates
                if c[2] != anchor_label and low <= 100 * c[0] <= high
            ]
            triplets += [
                (anchor_id, positive_id, rank, negative[1], score, negative[0])
                for rank, negative in enumerate(negatives[: config.negatives], 1)
            ]
    return triplets


def assert_matches_reference(spark, rows, anchor_stride, config=MiningConfig()):
    expected = reference_triplets(rows, anchor_stride, config)
    actual = mine_hard_negatives(
        make_embeddings_df(spark, rows), col("vec_id") % anchor_stride == 0, config
    )
    assert_rows(actual, expected)
    return expected


def test_triplets_match_sql_on_sample_embeddings(spark, medium_tables):
    actual = queries.training_triples(queries.table(spark, medium_tables, "embeddings"))
    assert actual.count() == 250
    assert_matches_sql(actual, queries_sql.TRAINING_TRIPLES, medium_tables)


def test_handles_edge_cases_ties_and_skew_across_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VALUES", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 450)
    rng = np.random.default_rng(1)
    vectors = [(rng.integers(-2, 4, 5) / 256).tolist() for _ in range(300)]
    rows = [(n - 50, vectors[n if n % 3 else 1], n % 4) for n in range(300)]
    rows += [
        rows[70],
        rows[71],
        (0, vectors[5], 3),
        (None, vectors[6], 1),
        (400, vectors[7], None),
    ]
    edge_cases = [
        None,
        [],
        [0.01],
        [0.01, None],
        [nan] * 5,
        [inf] * 5,
        [1e30] * 5,
        [0.0] * 5,
    ]
    rows += [(500 + 10 * n, vec, 1) for n, vec in enumerate(edge_cases)] + [
        (900, vectors[8], 99)
    ]
    assert (
        len(
            assert_matches_reference(
                spark, rows, 10, MiningConfig(3, 4, centroids=5, sample_rows=30)
            )
        )
        > 300
    )


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [
        (n, [2.0**30 - n % 3 * 2**28 + n, 2.0**29 + 7 * n + 1], n % 2)
        for n in range(40)
    ]
    assert (
        max(
            row[-1]
            for row in assert_matches_reference(spark, rows, 9, MiningConfig(scale=1))
        )
        > 2**59
    )


def test_score_window_bounds_are_inclusive(spark):
    magnitudes = {0: 1, 1: 100, 2: 29, 3: 30, 4: 90, 5: 91}
    rows = [(n, [float(magnitude)], int(n > 1)) for n, magnitude in magnitudes.items()]
    triplets = assert_matches_reference(spark, rows, 100, MiningConfig(scale=1))
    assert triplets == [(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (1, [0.5], 2)]])
def test_returns_no_triplets_without_rows_anchors_or_positives(spark, rows):
    assert not assert_matches_reference(spark, rows, 100)


def test_yields_each_cell_once_in_descending_bound_order():
    first_bounds = [3.0, -1.0, 7.0, 3.0]
    second_bounds = [0.5, 9.0, -4.0]
    visited = list(iter_cells_by_bound(first_bounds, second_bounds))
    assert visited == sorted(visited, key=lambda entry: -entry[0])
    expected = [
        (a + b, cell)
        for cell, (a, b) in enumerate(product(first_bounds, second_bounds))
    ]
    assert sorted(visited) == sorted(expected)


def test_search_is_exact_and_stops_early_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centroids = rng.choice(rng.normal(0, 100, (12, 32)), 6_000)
    ids = np.arange(6_000)
    vectors = rng.normal(centroids, 8).astype(int)
    labels = ids % 7
    codebooks = fit_codebooks(vectors[:999], 32)
    shard = Shard(codebooks, ids, labels, vectors, assign_cells(vectors, codebooks))
    window = np.zeros((50, 1), int), np.full((50, 1), 10**9)
    top_k = TopKBuffer(window[0].ravel(), 10)
    num_scored = shard.search(
        Probes(ids[:50], labels[:50], vectors[:50], *window, False), top_k
    )
    exact_scores = np.where(labels[:50, None] != labels, vectors[:50] @ vectors.T, -1)
    assert np.array_equal(
        top_k.ids, np.argsort(-exact_scores, kind="stable")[:, :10].ravel()
    )
    assert num_scored < exact_scores.size / 4


@pytest.mark.parametrize(
    ("windows", "label", "own_label", "sizes"),
    [
        ([(3, 5)], 9, False, [2]),
        ([(1, 3), (7, 9), (6, 5)], 9, False, [1, 4]),
        ([(7, 11)], 1, False, [4]),
        ([(7, 11)], 0, True, [4]),
        ([(0, 99)], 9, True, []),
    ],
)
def test_search_prunes_cells_by_score_window_and_label(
    windows, label, own_label, sizes
):
    """Use five cells of 100 rows, where vector ``[n, n]`` scores ``2 * n`` with label ``n % 2``."""
    ids = np.arange(100, 600)
    vectors = np.column_stack([ids // 100] * 2)
    codebooks = fit_codebooks(vectors, 5)
    shard = Shard(
        codebooks, ids, ids // 100 % 2, vectors, assign_cells(vectors, codebooks)
    )
    lows, highs = np.array(windows).T[:, None]
    probes = Probes(
        np.array([0]), np.array([label]), np.array([[1, 1]]), lows, highs, own_label
    )
    top_k = TopKBuffer(lows.ravel(), 2)
    assert shard.search(probes, top_k) == 100 * len(sizes)
    assert top_k.ids.tolist() == [100 * size + n for size in sizes for n in (0, 1)]


def test_matches_reference_when_labels_correlate_with_clusters(spark):
    rng = np.random.default_rng(4)
    clusters = rng.integers(0, 9, 900)
    vectors = rng.normal(rng.normal(0.3, 0.4, (9, 6))[clusters], 0.01)
    labels = np.where(rng.random(900) < 0.01, 0, clusters % 4)
    rows = list(zip(range(900), vectors.tolist(), labels.tolist()))
    assert len(assert_matches_reference(spark, rows, 20)) > 1_000
