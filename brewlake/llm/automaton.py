"""A suffix automaton over multiple sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Accepts exactly the substrings of the added sequences, with at most two states per symbol.

    State 0 is the initial state, and ``edges[state]`` maps a symbol to the next state.
    """

    def __init__(self) -> None:
        self.edges: list[dict[Hashable, int]] = [{}]
        self._link = [-1]
        self._depth = [0]
        self._first_label = [0]

    def add(self, symbols: Iterable[Hashable], label: int = 0) -> None:
        """Add a sequence. Sequences must be added in ascending label order."""
        edges = self.edges
        link = self._link
        depth = self._depth
        last = 0
        for symbol in symbols:
            state = last
            if symbol in edges[state]:
                last = self._split(state, symbol)
                continue
            last = self._new_state({}, 0, depth[state] + 1, label)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state >= 0:
                link[last] = self._split(state, symbol)

    def match_lengths(self, symbols: Iterable[Hashable], label_limit: int) -> list[int]:
        """Return the length of the longest substring match ending at each position.

        Only sequences with a label less than ``label_limit`` are matched.
        """
        edges = self.edges
        link = self._link
        depth = self._depth
        first_label = self._first_label
        state = length = 0
        lengths = []
        for symbol in symbols:
            while True:
                target = edges[state].get(symbol)
                if target and first_label[target] < label_limit:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = depth[state]
            lengths.append(length)
        return lengths

    def _split(self, state: int, symbol: Hashable) -> int:
        """Return an edge's target state, cloning it first if it also represents longer strings."""
        edges = self.edges
        link = self._link
        depth = self._depth
        target = edges[state][symbol]
        if depth[target] == depth[state] + 1:
            return target
        label = self._first_label[target]
        clone = self._new_state(
            edges[target].copy(), link[target], depth[state] + 1, label
        )
        link[target] = clone
        while state >= 0 and edges[state].get(symbol) == target:
            edges[state][symbol] = clone
            state = link[state]
        return clone

    def _new_state(
        self, edges: dict[Hashable, int], link: int, depth: int, label: int
    ) -> int:
        self.edges.append(edges)
        self._link.append(link)
        self._depth.append(depth)
        self._first_label.append(label)
        return len(self.edges) - 1
