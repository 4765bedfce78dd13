"""A generalised suffix automaton that indexes every substring of multiple sequences (Blumer et al. 1987)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

ROOT_STATE = 0


class SuffixAutomaton:
    """A suffix automaton in which each state represents the substrings with the same set of end positions."""

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._longest = [-1], [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = ROOT_STATE
            for end, token in enumerate(sequence, start=1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_index, end))

        self._places: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        self._completed: list[list[int]] = [[] for _ in self._moves]
        for state, sequence_index, end in prefixes:
            if end == len(sequences[sequence_index]):
                self._completed[state].append(sequence_index)
            while state != ROOT_STATE:
                self._places[state].append((sequence_index, end))
                state = self._links[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each token."""
        state, length = ROOT_STATE, 0
        for token in tokens:
            while state != ROOT_STATE and token not in self._moves[state]:
                state = self._links[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield length, state

    def whole_sequences(self, state: int, length: int) -> Iterator[int]:
        """Yield the index of each sequence that is a suffix of the match."""
        while state != ROOT_STATE:
            if self._longest[state] <= length:
                yield from self._completed[state]
            state = self._links[state]

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (match length, sequence index, end) wherever the match's last `min_length` or more tokens occur."""
        seen: set[tuple[int, int]] = set()
        while length >= min_length:
            yield from (
                (length, *position)
                for position in self._places[state]
                if position not in seen
            )
            seen.update(self._places[state])
            state = self._links[state]
            length = self._longest[state]

    def _extend(self, last_state: int, token: Hashable) -> int:
        """Return the state for the prefix at `last_state` plus `token`, creating it unless another sequence already did."""
        if token in self._moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add_state({}, ROOT_STATE, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self._moves[state][token]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
