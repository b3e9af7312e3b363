"""A generalised suffix automaton (Blumer et al., 1987) that finds windows (n-grams) of test items in a token stream."""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

_ROOT = 0


class SuffixAutomaton:
    """Recognises every substring of every item. Each item is a ``(tokens, window width)`` pair.

    The automaton is stored in flat arrays and takes about 50 bytes per token.
    """

    def __init__(self, items: Sequence[tuple[Sequence[int], int]]):
        builder = _AutomatonBuilder(tokens for tokens, _ in items)
        self._link = array("i", builder.link)
        self._longest = array("i", builder.longest)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._tokens = array(
            "i", (token for edges in builder.edges for token in sorted(edges))
        )
        self._targets = array(
            "i", (edges[token] for edges in builder.edges for token in sorted(edges))
        )

        # A (state, length) pair identifies a substring. Map each substring that is a window to its items.
        items_by_window = defaultdict(set)
        for item_id, (tokens, width) in enumerate(items):
            for state, length in self._longest_matches(tokens, at_most=width):
                if length == width:
                    items_by_window[state, width].add(item_id)
        windows = sorted(items_by_window)
        states, self._widths = (
            array("i", (window[field] for window in windows)) for field in range(2)
        )
        self._first_window = array(
            "i", (bisect_left(states, state) for state in range(len(self._link) + 1))
        )
        self._items = array(
            "i", (item_id for window in windows for item_id in items_by_window[window])
        )
        self._first_item = array(
            "i",
            accumulate((len(items_by_window[window]) for window in windows), initial=0),
        )

        # For each state, the nearest state with windows on its suffix link chain (including itself), or the root.
        self._nearest = array("i", [_ROOT]) * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._nearest[state] = (
                state if self._windows_of(state) else self._nearest[self._link[state]]
            )

    def windows_in(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, window id)`` once per window occurrence, however many items contain the window."""
        for end, (state, length) in enumerate(self._longest_matches(tokens), 1):
            state = self._nearest[state]
            while state != _ROOT:
                for window in self._windows_of(state):
                    if self._widths[window] <= length:
                        yield end - self._widths[window], end, window
                state = self._nearest[self._link[state]]

    def items_with(self, window: int) -> Sequence[int]:
        return self._items[self._first_item[window] : self._first_item[window + 1]]

    def _longest_matches(
        self, tokens: Iterable[int], at_most: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item substring ending at each token, capped at ``at_most``."""
        state = length = 0
        for token in tokens:
            while (target := self._follow(state, token)) == _ROOT and state != _ROOT:
                state = self._link[state]
                length = self._longest[state]
            if target != _ROOT:
                length = min(length + 1, at_most)
                state = (
                    target
                    if length > self._longest[self._link[target]]
                    else self._link[target]
                )
            yield state, length

    def _follow(self, state: int, token: int) -> int:
        """Return the transition target for ``token``. The root has no incoming edges, so it signals no transition."""
        stop = self._first_edge[state + 1]
        edge = bisect_left(self._tokens, token, self._first_edge[state], stop)
        return (
            self._targets[edge]
            if edge < stop and self._tokens[edge] == token
            else _ROOT
        )

    def _windows_of(self, state: int) -> range:
        return range(self._first_window[state], self._first_window[state + 1])


class _AutomatonBuilder:
    """Builds the automaton online. Each state has ``edges``, a suffix ``link`` and its ``longest`` substring length."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.edges: list[dict[int, int]] = [{}]
        self.link, self.longest = [_ROOT], [0]
        for tokens in sequences:
            state = _ROOT
            for token in tokens:
                state = self._extend(state, token)

    def _extend(self, last: int, token: int) -> int:
        if token in self.edges[last]:
            return self._solid_target(last, token)
        new_state = self._add_state({}, _ROOT, self.longest[last] + 1)
        while token not in self.edges[last]:
            self.edges[last][token] = new_state
            if last == _ROOT:
                return new_state
            last = self.link[last]
        self.link[new_state] = self._solid_target(last, token)
        return new_state

    def _solid_target(self, source: int, token: int) -> int:
        """Return the state whose longest substring is that of ``source`` plus ``token``, cloning a state if needed."""
        target = self.edges[source][token]
        if self.longest[target] == self.longest[source] + 1:
            return target
        clone = self._add_state(
            dict(self.edges[target]), self.link[target], self.longest[source] + 1
        )
        self.link[target] = clone
        while self.edges[source].get(token) == target:
            self.edges[source][token] = clone
            source = self.link[source]
        return clone

    def _add_state(self, edges: dict[int, int], link: int, max_length: int) -> int:
        self.edges.append(edges)
        self.link.append(link)
        self.longest.append(max_length)
        return len(self.edges) - 1
