"""Tests for text quality metrics and per-host boilerplate line removal."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from tallyvolt.llm import queries
from tallyvolt.llm.line_rules import LineRules, clean_documents, evaluate_documents
from tests.compare import assert_rows
from tests.llm import corpus, plain


def test_metrics_match_reference_and_failed_documents_are_dropped(spark, folder):
    actual = queries.line_rule_verdicts(spark, folder)
    expected = [
        plain.text_quality_metrics(*row[:2])
        for row in corpus.read_rows(folder, "documents")
    ]
    assert_rows(actual.select(actual.columns[:7]), expected)
    assert actual.filter("base_failed AND kept OR kept IS NULL").isEmpty()


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    def make_footer(n):
        return f"Page {n} of  the SITE, all rights reserved by its owners{'!' * n}"

    bodies = {n: corpus.generate_text(n, 60) for n in range(9)}
    rows = [
        (n, f"{make_footer(n)}\n{bodies[n]}\n\n{make_footer(0).lower()}", None)
        for n in range(5)
    ]
    rows += [
        (5, f"{make_footer(5)}\nHello", None),
        (6, f"{make_footer(6)}\n{bodies[6]}", "elsewhere"),
    ]
    rows += [(doc_id, bodies[7], None) for doc_id in (7, 7, 8, 9, 10, 11, None)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    actual = evaluate_documents(docs, "source").select(
        "doc_id", "kept", "n_removed_words"
    )
    unchanged = [(row[0], True, 0) for row in rows[6:]]
    assert_rows(
        actual, [(n, True, 22) for n in range(5)] + [(5, False, 11), *unchanged]
    )

    cleaned = clean_documents(docs, "source")
    assert cleaned.columns == docs.columns
    expected = [(n, f"{bodies[n]}\n") for n in range(5)] + [row[:2] for row in rows[6:]]
    assert_rows(cleaned.select("doc_id", "text"), expected)


def test_large_host_uses_higher_frequency_threshold(spark):
    rows = [
        (n, f"{corpus.generate_text(n, 20)}\n{'common' if n < 6 else 'usual'}")
        for n in range(15)
    ]
    rules = LineRules(max_documents=8, max_host_share=0.9)
    actual = evaluate_documents(corpus.documents(spark, rows), "source", rules)
    assert_rows(
        actual.select("doc_id", "n_removed_words"), [(n, n >= 6) for n in range(15)]
    )


def test_filter_results_match_brute_force_line_counts(spark, monkeypatch):
    monkeypatch.setattr("tallyvolt.operators.joins.MIN_HOT_ROWS", 20)
    rng = random.Random(3)
    rules = LineRules(max_documents=25, max_host_share=0.25)
    boilerplate = [corpus.generate_text(f"stock {n}", 4 + n) for n in range(12)]

    def make_page(n):
        shared = [
            line
            for rank, line in enumerate(boilerplate)
            if rng.random() < 0.8 / (rank + 1)
        ]
        lines = [
            f"{line} {rng.randrange(10)}{rng.choice(['', '!'])}" for line in shared
        ]
        return "\n".join([*lines, "", corpus.generate_text(n, rng.choice([2, 3, 40]))])

    def normalize(line):
        return re.sub("[0-9]", "0", re.sub("[ .!]", "", line))

    rows = [
        (n, make_page(n), rng.choice(["a", "a", "a", "b", None])) for n in range(200)
    ]
    rows += [(n + 200, *rows[0][1:]) for n in range(30)]
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for line in filter(str.split, text.split("\n")):
            texts_by_host_line[host, normalize(line)].add(text)

    def is_frequent(host, line):
        count = len(texts_by_host_line[host, normalize(line)])
        return count > 25 or count >= 5 and count > 0.25 * len(texts_by_host[host])

    expected = []
    for doc_id, text, host in rows:
        n_removed = sum(
            len(line.split()) for line in text.split("\n") if is_frequent(host, line)
        )
        failed = plain.text_quality_metrics(doc_id, text)[6]
        mostly_removed = n_removed > 0.8 * len(text.split())
        expected.append((doc_id, n_removed, failed, not failed and not mostly_removed))
    assert {row[2:] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }
    actual = evaluate_documents(corpus.documents(spark, rows), "source", rules)
    assert_rows(
        actual.select("doc_id", "n_removed_words", "base_failed", "kept"), expected
    )
