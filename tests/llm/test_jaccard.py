"""Tests for the Jaccard similarity join and connected components against an all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallyvolt.llm import jaccard, queries
from tallyvolt.llm.components import connected_components
from tallyvolt.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tallyvolt.llm.steps import job_steps
from tallyvolt.operators.frames import create_small_df
from tests.compare import assert_rows
from tests.llm import corpus, plain

CLUSTER_COLUMNS = ("doc_id", "n_shingles", "component_id")


def test_clusters_match_all_pairs_reference(spark, folder):
    expected = plain.duplicate_clusters(corpus.read_rows(folder, "documents"))
    assert_rows(
        queries.near_duplicate_classes(spark, folder).select(*CLUSTER_COLUMNS), expected
    )


@pytest.mark.parametrize("percent", [75, 55])
def test_clusters_edited_copies_transitive_matches_and_boilerplate(
    spark, monkeypatch, percent
):
    monkeypatch.setattr("tallyvolt.llm.jaccard.MEMBERS_PER_PART", 7)
    monkeypatch.setattr(
        "tallyvolt.llm.jaccard.FAMILY_MEMBERS", 3 if percent == 75 else 16
    )
    monkeypatch.setattr("tallyvolt.llm.fragments.KEYS_PER_BATCH", 2_000)
    rng = random.Random(percent)
    source_words = corpus.generate_text("story", 600).split()
    texts = [corpus.generate_text("family", 120)]
    for n in range(90):
        texts.append(corpus.mutate_text(rng.choice(texts[:40]), n, rng.randint(0, 6)))
    for _ in range(70):
        start = rng.randrange(500)
        texts.append(" ".join(source_words[start : start + rng.randint(50, 90)]))
    texts += [f"{corpus.PASSAGE} {corpus.generate_text(n, 6 + n)}" for n in range(40)]
    rows = list(zip(rng.sample(range(999), len(texts)), texts))
    actual = find_near_duplicates(corpus.documents(spark, rows).repartition(3), percent)
    assert_rows(
        actual.select(*CLUSTER_COLUMNS), plain.duplicate_clusters(rows, percent)
    )


@pytest.mark.parametrize("changes", [0, 2])
def test_candidate_pairs_grow_subquadratically_on_templated_texts(
    spark, monkeypatch, changes
):
    boilerplate = [corpus.generate_text(f"stock {n}", 60) for n in range(6)]
    templates = [" ".join(paragraphs) for paragraphs in combinations(boilerplate, 4)][
        :10
    ]
    pair_counts = []
    original_links = jaccard._SimilarityJoin._links

    def spy_on_links(join, candidates):
        pair_counts[-1] += candidates.select("node", "partner.node").distinct().count()
        return original_links(join, candidates)

    monkeypatch.setattr(jaccard._SimilarityJoin, "_links", spy_on_links)
    for copies in (30, 120):
        pair_counts.append(0)
        rows = [
            (n, corpus.mutate_text(templates[n % 10], n, changes))
            for n in range(10 * copies)
        ]
        actual = find_near_duplicates(corpus.documents(spark, rows).coalesce(1))
        assert_rows(
            actual.select("doc_id", "component_id"), [(n, n % 10) for n, _ in rows]
        )
    # 4x the near-duplicates means 16x the possible pairs. Exact copies of the ten texts add none.
    assert pair_counts[1] <= (5 * pair_counts[0] if changes else 10 * 9)


def test_similarity_threshold_is_exact_and_inclusive(spark):
    words = [f"w{n}" for n in range(300)]
    rows = [(1, words[:104]), (2, words[:79]), (3, words[150:254]), (4, words[150:228])]
    actual = find_near_duplicates(
        corpus.documents(spark, [(n, " ".join(span)) for n, span in rows])
    )
    assert_rows(
        actual.select(*CLUSTER_COLUMNS),
        [(1, 100, 1), (2, 75, 1), (3, 100, 3), (4, 74, 4)],
    )


def test_finds_all_similar_pairs_of_distinct_texts(spark):
    texts = [
        corpus.mutate_text(corpus.generate_text("family", 120), n, n % 5)
        for n in range(30)
    ] + ["", ""]
    shingle_sets = [set(plain.ngrams(text.split(), 5)) for text in texts]
    similarity = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        for a, b in combinations(range(30), 2)
    }
    edges = [pair for pair, score in similarity.items() if score >= 0.75]
    first_ids = [texts.index(text) for text in texts]
    pairs, members = find_similar_pairs(corpus.documents(spark, enumerate(texts)))
    assert_rows(
        pairs,
        [(*pair, similarity[pair]) for pair in edges if set(pair) <= set(first_ids)],
    )
    assert_rows(
        members,
        [
            (n, first_id, sum(n in pair for pair in edges))
            for n, first_id in enumerate(first_ids)
        ],
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = corpus.generate_text(1, 90)
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, corpus.mutate_text(text, 1, 1)),
        (8, None),
        (9, ""),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [*rows, (5, "other"), (None, "alone")])
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = [(5, text), (8, None), (9, ""), (5, "other"), (None, "alone")]
    assert_rows(deduped.select("doc_id", "text"), expected)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 400))]
    with job_steps(spark) as steps:
        roots = connected_components(
            create_small_df(spark, edges, "node long, other long"), steps
        )
        assert_rows(
            roots, [(n, 0) for n in path] + [(n, 100) for n in (*range(100, 400), 500)]
        )
