"""Detect license names and notices by streaming each text through a suffix automaton.

The automaton is built from the tokens of all names and notices. A single pass finds the longest
match ending at each word of a text. Long matches that appear in the same order in the text and in a
notice are then chained, so a notice is still detected with a name filled in or a few words changed.
No rows are shuffled, and only the automaton is sent to the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyvolt.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from tallyvolt.llm.steps import expand_struct
from tallyvolt.llm.suffix_automaton import SuffixAutomaton
from tallyvolt.llm.texts import apply_text_udf, find_true_runs, split_terms

_FINDINGS_DDL = (
    "n_words long, mentions array<struct<label: string, word: long>>,"
    " notices array<struct<label: string, first_word: long, last_word: long, coverage: double>>"
)
_UNKNOWN = 0
# Notices shorter than this must match exactly: a single word may mean another license, or none.
SHORT_NOTICE_WORDS = 16


def scan_licenses(
    docs: DataFrame,
    names: Mapping[str, str] = LICENSE_NAMES,
    notices: Sequence[tuple[str, str]] = LICENSE_NOTICES,
    min_match: int = 4,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add ``n_words``, ``mentions`` and ``notices`` to each document. Word positions are 0-based.

    ``mentions`` has the label and start position of every exact phrase match for one of ``names``.
    ``notices`` has each span whose chained matches, at least ``min_match`` words long and at most
    ``max_gap`` words apart, cover ``min_coverage`` of a notice. When spans overlap, the one with
    the most matched words is kept. Short notices must match in full, without gaps. Matching ignores
    ASCII case and punctuation.

    Null and empty texts have no words and no findings. Long texts are not truncated, and each row
    is scanned independently of its id. Existing columns with the output names are replaced.
    """
    scanner = _LicenseScanner(names, notices, min_match, max_gap, min_coverage)
    return expand_struct(docs, apply_text_udf(scanner.scan, _FINDINGS_DDL))


class _MatchChain(NamedTuple):
    """An ordered chain of matches against one notice. ``end`` and ``notice_end`` are inclusive."""

    matched: int
    start: int
    end: int
    notice_end: int


class _LicenseScanner:
    def __init__(
        self,
        names: Mapping[str, str],
        notices: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        patterns = [(label, name) for name, label in names.items()] + list(notices)
        sequences = [split_terms(text.encode()) for _, text in patterns]
        if min_match < 1 or not all(sequences):
            raise ValueError("matches, names and notices must have at least one word")
        vocabulary = sorted({word for words in sequences for word in words})
        self.tokens = {
            word: token for token, word in enumerate(vocabulary, _UNKNOWN + 1)
        }
        self.automaton = SuffixAutomaton(
            [[self.tokens[word] for word in seq] for seq in sequences]
        )
        self.labels = [label for label, _ in patterns]
        self.sizes = [len(words) for words in sequences]
        self.n_names = len(names)
        self.shortest = min([min_match, *self.sizes[: self.n_names]])
        self.min_match = min_match
        self.max_gap = max_gap
        self.min_coverage = min_coverage

    def scan(self, text: bytes) -> tuple:
        words = split_terms(text)
        mentions = []
        # Longest match per notice and alignment; an extended match overwrites the shorter entry.
        matches: dict[tuple[int, int, int], tuple[int, int]] = {}
        for end, state, length in self._long_matches(words):
            for suffix, size in self.automaton.suffixes(state, length, self.shortest):
                start = end - size + 1
                for pattern_id, pattern_end in self.automaton.ends[suffix]:
                    if pattern_id < self.n_names:
                        if size == self.sizes[pattern_id]:
                            mentions.append((self.labels[pattern_id], start))
                    elif size >= self.min_match:
                        matches[pattern_id, start, end - pattern_end] = (
                            end,
                            pattern_end,
                        )
        return len(words), mentions, self._notices(matches)

    def _long_matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Yield the end position, state and length of each match that meets the minimum length.

        An out-of-vocabulary word resets the automaton, so only runs of known words are streamed.
        """
        tokens = np.fromiter(
            map(self.tokens.get, words, repeat(_UNKNOWN)), np.int32, len(words)
        )
        starts, ends = find_true_runs(tokens != _UNKNOWN)
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            statistics = self.automaton.matching_statistics(tokens[start:end].tolist())
            for position, (state, length) in enumerate(statistics, start):
                if length >= self.shortest:
                    yield position, state, length

    def _notices(
        self, matches: Mapping[tuple[int, int, int], tuple[int, int]]
    ) -> list[tuple]:
        by_notice = defaultdict(list)
        for (notice, start, _), (end, notice_end) in matches.items():
            by_notice[notice].append(
                _MatchChain(end - start + 1, start, end, notice_end)
            )
        candidates = [
            (chain, notice)
            for notice, notice_matches in by_notice.items()
            for chain in self._chained(notice_matches)
            if self._covers(chain, self.sizes[notice])
        ]
        spans, covered = [], set()
        for chain, notice in sorted(
            candidates, key=lambda pair: (-pair[0].matched, self.sizes[pair[1]])
        ):
            positions = range(chain.start, chain.end + 1)
            if covered.isdisjoint(positions):
                covered.update(positions)
                coverage = chain.matched / self.sizes[notice]
                spans.append((self.labels[notice], chain.start, chain.end, coverage))
        return sorted(spans, key=lambda span: span[1])

    def _covers(self, chain: _MatchChain, size: int) -> bool:
        if size < SHORT_NOTICE_WORDS:
            return chain.matched == chain.end - chain.start + 1 == size
        return chain.matched >= self.min_coverage * size

    def _chained(self, matches: list[_MatchChain]) -> Iterator[_MatchChain]:
        """Yield the chain with the highest notice coverage that ends at each match."""
        active_chains: list[_MatchChain] = []
        for match in sorted(matches, key=lambda m: m.start):
            active_chains = [
                c for c in active_chains if match.start - c.end - 1 <= self.max_gap
            ]
            best = match
            for chain in active_chains:
                advance = min(
                    match.end - chain.end, match.notice_end - chain.notice_end
                )
                gain = min(match.matched, advance)
                if gain > 0 and chain.matched + gain > best.matched:
                    best = match._replace(
                        matched=chain.matched + gain, start=chain.start
                    )
            active_chains.append(best)
            yield best
