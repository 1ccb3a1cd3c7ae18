"""Tests for BM25 top-k search against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from tallyvolt.llm import lexical_search, queries, queries_sql
from tallyvolt.llm.lexical_search import Bm25, build_index, read_index, search
from tallyvolt.llm.max_sketches import MAX_IMPACT, QueryBatch, SketchedDocuments
from tallyvolt.llm.searching import TopKBuffer
from tallyvolt.llm.word_batches import sizes_to_offsets
from tallyvolt.operators.frames import create_small_df
from tests.compare import assert_matches_sql, assert_rows
from tests.llm import corpus, plain


def reference_bm25_top_k(docs, items, k=50, k1=20, b=50):
    doc_tfs = [
        (row[0], Counter(plain.terms(row[1]))) for row in docs if plain.terms(row[1])
    ]
    num_docs = len(doc_tfs)
    total_terms = sum(counts.total() for _, counts in doc_tfs)
    doc_freqs = Counter(term for _, counts in doc_tfs for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(plain.terms(text))

    def score(terms, counts):
        length_norm = 100 - b + b * counts.total() * num_docs // total_terms
        return sum(
            floor(1000 * log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k1 * length_norm))
            for term in terms & counts.keys()
        )

    rows = []
    for item_id, terms in query_terms.items():
        scored = sorted(
            (-score(terms, tf), doc_id) for doc_id, tf in doc_tfs if doc_id is not None
        )
        rows += [
            (item_id, rank, hit[1], -hit[0])
            for rank, hit in enumerate(scored[:k], 1)
            if hit[0]
        ]
    return rows


def test_top_k_results_match_reference(spark, folder):
    actual = queries.best_matches(spark, folder)
    tables = (corpus.read_rows(folder, name) for name in ("documents", "benchmark"))
    assert_rows(actual, reference_bm25_top_k(*tables))
    assert_matches_sql(actual, queries_sql.BEST_MATCHES, folder)


def test_handles_ties_across_segments_and_blocks_without_term_broadcast(
    spark, tmp_path, monkeypatch
):
    for name, value in {
        "SEGMENT_BYTES": 3_000,
        "BLOCK_BYTES": 900,
        "BROADCAST_BYTES": 0,
    }.items():
        monkeypatch.setattr(lexical_search, name, value)
    monkeypatch.setattr("tallyvolt.llm.searching.MERGED_TASKS", 2)
    ids = random.Random(1).sample(range(-300, 300), 400)
    rows = [(i, corpus.generate_text(i if i % 3 else 0, i % 3 * 20 + 9)) for i in ids]
    rows += [(None, corpus.generate_text(0, 900))] * 9
    items = [(f"item {n % 11}", corpus.generate_text(n, 8)) for n in range(12)] + [
        (None, "AN unknown")
    ]
    path = str(tmp_path / "index [1]")
    build_index(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)),
        path,
        Bm25(12, 75),
    )
    items_df = corpus.with_conflicting_columns(
        create_small_df(spark, items, "item_id string, text string")
    )
    assert_rows(
        search(read_index(spark, path), items_df, 7),
        reference_bm25_top_k(rows, items, 7, 12, 75),
    )


def test_returns_no_results_without_matching_terms(spark, tmp_path):
    empty_index = build_index(
        corpus.documents(spark, [(1, None), (2, " .")]), str(tmp_path / "blank")
    )
    assert search(empty_index, corpus.make_benchmark_df(spark, [(1, "a")])).isEmpty()
    index = build_index(corpus.documents(spark, [(1, "a")]), str(tmp_path / "index"))
    assert search(
        index, corpus.make_benchmark_df(spark, [(1, None), (2, ""), (3, "b")])
    ).isEmpty()


def sparse(matrix):
    rows, columns = np.nonzero(matrix)
    return np.bincount(rows, minlength=len(matrix)), columns, matrix[rows, columns]


@pytest.mark.parametrize("at_once", [300, 1 << 17])
def test_sketches_upper_bound_scores_and_prune_most_candidates(monkeypatch, at_once):
    monkeypatch.setattr("tallyvolt.llm.max_sketches._LOOKUPS_AT_ONCE", at_once)
    monkeypatch.setattr("tallyvolt.llm.max_sketches._QUERIES_AT_ONCE", 16)
    rng = np.random.default_rng(0)
    zipf_freqs = 1 / np.arange(1, 3_001)
    shape = (2_000, len(zipf_freqs))
    impacts = rng.integers(1, MAX_IMPACT + 1, shape) * (
        rng.random(shape) < 20 * zipf_freqs
    )
    weights = (1_000 * np.log(1 / zipf_freqs)).astype(int) * (
        rng.random((40, 3_000)) < 3 * zipf_freqs
    )
    documents = SketchedDocuments.folded(np.arange(2_000), *sparse(impacts))
    sizes, *entries = sparse(weights)
    query_batch = QueryBatch(sizes_to_offsets(sizes), *entries)
    exact_scores = weights @ impacts.T
    assert (documents.upper_bounds(query_batch, np.arange(40)) >= exact_scores).all()

    top_k = TopKBuffer(np.ones(40), 5)
    assert documents.search(query_batch, top_k, 5) < exact_scores.size / 5
    assert np.array_equal(
        top_k.ids, np.argsort(-exact_scores, kind="stable")[:, :5].ravel()
    )
