"""Tests for the license scanner and its suffix automaton."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyvolt.llm import queries
from tallyvolt.llm.license_texts import LICENSE_NOTICES
from tallyvolt.llm.licenses import scan_licenses
from tallyvolt.llm.suffix_automaton import SuffixAutomaton
from tests.compare import assert_rows
from tests.llm import corpus, plain

TOKENS = st.lists(st.integers(1, 3), min_size=1, max_size=12)


@settings(max_examples=300)
@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_matching_statistics_return_longest_matching_suffixes(sequences, text):
    automaton = SuffixAutomaton(sequences)

    def find_ends(pattern):
        return {
            (sequence_id, start + len(pattern) - 1)
            for sequence_id, sequence in enumerate(sequences)
            for start, ngram in enumerate(plain.ngrams(sequence, len(pattern)))
            if list(ngram) == pattern
        }

    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        assert length == max(
            [0, *(n for n in range(1, end + 1) if find_ends(text[end - n : end]))]
        )
        assert not length or set(automaton.ends[state]) == find_ends(
            text[end - length : end]
        )


def test_finds_all_license_names(spark, folder):
    actual = queries.license_findings(spark, folder)
    expected = [
        plain.license_names(*row[:2]) for row in corpus.read_rows(folder, "documents")
    ]
    assert_rows(actual.select(actual.columns[:6]), expected)
    for row in actual.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_matches_edited_notices_but_not_fragments(spark):
    bsd = " ".join(plain.terms(dict(LICENSE_NOTICES)["bsd"]))
    words = bsd.split()
    filler = corpus.generate_text(1, 20)
    texts = {
        "whole": f"{filler} {bsd} {filler}",
        "edited": bsd.replace("binary forms", "compiled shapes").replace(
            "met", "met by Acme Ltd"
        ),
        "twice": f"{bsd} {filler} {bsd}",
        "half": " ".join(words[: len(words) // 2]),
        "scattered": f" {filler} ".join(
            " ".join(words[i : i + 8]) for i in range(0, 70, 8)
        ),
        "closest": "Licensed under CC BY-NC 4.0.",
    }
    docs = corpus.documents(spark, [(0, text, name) for name, text in texts.items()])
    notices = {
        row.source: row.notices
        for row in scan_licenses(corpus.with_conflicting_columns(docs)).collect()
    }
    assert [tuple(hit) for hit in notices["whole"]] == [
        ("bsd", 20, 19 + len(words), 1.0)
    ]
    assert [
        (hit.label, hit.first_word, hit.coverage > 0.9) for hit in notices["edited"]
    ] == [("bsd", 0, True)]
    assert (
        len(notices["twice"]) == 2 and not notices["half"] and not notices["scattered"]
    )
    assert [hit.label for hit in notices["closest"]] == ["cc-by-nc"]


def test_short_notices_require_exact_match(spark, tmp_path):
    expected = {
        "It was released under the MIT Press imprint.": ("", 0),
        "Released under the MIT License.": ("mit", 1),
        "See the MIT license, and CC BY-ND 4.0": ("cc-by-nd,mit", 1),
        "An Apache license of some version": ("apache", 0.5),
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": (
            "cc-by-nc-nd",
            1,
        ),
        "Licensed under CC BY-NC-SA 3.0": ("cc-by-nc-sa", 1),
    }
    folder = corpus.write_tables(tmp_path, documents=enumerate(expected))
    actual = queries.license_findings(spark, folder).select("doc_id", "labels", "score")
    assert_rows(actual, [(n, *finding) for n, finding in enumerate(expected.values())])
