"""Generalized suffix automaton for matching all substrings of a set of token sequences.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton over token sequences. A state groups substrings with equal end positions.

    ``ends[state]`` lists those end positions as (sequence index, position of the last token).
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for sequence_idx, sequence in enumerate(sequences):
            state = ROOT
            for position, token in enumerate(sequence):
                state = self._extend(state, token)
                prefixes.append((state, sequence_idx, position))
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_idx, position in prefixes:
            while state != ROOT:
                self.ends[state].append((sequence_idx, position))
                state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def suffixes(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a match's state and length, then follow its suffix links down to ``min_length``."""
        while length >= min_length:
            yield state, length
            state = self._link[state]
            length = self._longest[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add_state({}, ROOT, self._longest[last_state] + 1)
        state = last_state
        while state >= ROOT and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= ROOT:
            self._link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the transition target for ``token``, cloning it if it holds longer substrings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= ROOT and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
