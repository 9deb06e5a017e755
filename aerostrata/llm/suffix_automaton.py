"""Generalized suffix automaton for substring matching across sequences (Blumer et al., 1987)."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A ``length``-token match at ``start`` in the input and ``template_start`` in a template."""

    template: int
    start: int
    template_start: int
    length: int


class SuffixAutomaton:
    """An automaton whose states each represent template substrings with the same end positions."""

    def __init__(self, templates: Sequence[Sequence[Hashable]]):
        self._moves: list[dict] = [{}]
        self._link, self._longest = [-1], [0]
        prefixes = []
        for template_id, template in enumerate(templates):
            state = 0
            for end, token in enumerate(template, 1):
                state = self._extend(state, token)
                prefixes.append((state, template_id, end))
        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, template_id, end in prefixes:
            while state > 0:
                self._ends[state].append((template_id, end))
                state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest template substring ending at each token."""
        state = length = 0
        for token in tokens:
            while state and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            state = self._moves[state].get(token, 0)
            length = length + 1 if state else 0
            yield length, state

    def maximal_matches(
        self, tokens: Iterable[Hashable], min_length: int
    ) -> list[Match]:
        """Return all matches of at least ``min_length`` that cannot be extended left or right."""
        lengths = {}
        for end, (length, state) in enumerate(self.matching_statistics(tokens), 1):
            longer_match_ends: set[tuple[int, int]] = set()
            while length >= min_length:
                for template_id, template_end in self._ends[state]:
                    if (template_id, template_end) not in longer_match_ends:
                        lengths[template_id, end - length, template_end - length] = (
                            length
                        )
                longer_match_ends = set(self._ends[state])
                state = self._link[state]
                length = self._longest[state]
        return [Match(*position, length) for position, length in lengths.items()]

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._moves[last_state]:
            return self._exact_successor(last_state, token)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Find or clone the state whose longest substring is that of ``state`` plus ``token``."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
