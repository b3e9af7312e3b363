"""Online repetition detection over dyadic blocks, based on Kosolobov (CPM 2015).

The words read so far are divided into aligned blocks of 1, 2, 4, ... words. Each completed block has a detector (a
"catcher" in the paper), which matches the text's suffix against the start of the block. It reports a *square*, a
sequence immediately followed by a copy of itself, as soon as one spans from the block's start to the end of the text.
Blocks that start at the same word share a detector.

A run of four periods has a square starting at each of its first ``2 * period + 1`` words. One of those words starts a
block longer than the period, so a detector only needs to outlive its block by the block's length. This leaves one
active detector per block size and ``n log n`` comparisons in the worst case. Words are compared by value, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple


class Run(NamedTuple):
    start: int
    length: int
    period: int


class _SquareDetector:
    """A KMP matcher. ``matched`` is the length of the longest proper suffix of ``text[start:]`` that is its prefix."""

    __slots__ = ("start", "matched", "_fallbacks")

    def __init__(self, start: int):
        self.start = start
        self.matched = 0
        self._fallbacks = {}

    def advance(self, text: list) -> int:
        """Consume the last word of ``text`` and return the smallest period of the square it completes, or 0."""
        word = text[-1]
        matched = self.matched
        length = len(text) - self.start
        while matched and text[self.start + matched] != word:
            matched = self._fallbacks.get(matched, 0)
        if text[self.start + matched] == word:
            matched = self._fallbacks[length] = matched + 1
        self.matched = matched
        return matched if 2 * matched == length else 0


def find_maximal_runs(words: Iterable, min_repeats: int) -> Iterator[Run]:
    """Yield each maximal run as it ends, if its smallest period repeats at least ``min_repeats`` (>= 3) times."""
    # A run of three periods has half as many squares as one of four, so detectors must live twice as long.
    lifetime = 4 if min_repeats < 4 else 2
    text = []
    detectors = {}
    first_words = {}
    open_runs = {}
    has_partial_match = False

    def close_runs(periods: list[int], end: int) -> Iterator[Run]:
        for period in periods:
            start = open_runs.pop(period)
            if end - start >= min_repeats * period:
                yield Run(start, end - start, period)

    for position, word in enumerate(words):
        text.append(word)
        if open_runs and (
            ended_periods := [
                period for period in open_runs if text[position - period] != word
            ]
        ):
            yield from close_runs(ended_periods, position)
        if has_partial_match or word in first_words.values():
            has_partial_match = False
            for detector in detectors.values():
                if detector.matched or text[detector.start] == word:
                    if (period := detector.advance(text)) and period not in open_runs:
                        open_runs[period] = _find_run_start(
                            text, detector.start, period
                        )
                    has_partial_match |= detector.matched > 0
        # The detector for the longest block starting here reuses the expired detector's slot.
        slot = position & (lifetime * (position & -position) - 1)
        detectors[slot], first_words[slot] = _SquareDetector(position), word
    yield from close_runs(list(open_runs), len(text))


def _find_run_start(text: list, start: int, period: int) -> int:
    """Extend a detected square to the left and return the start index of its run."""
    while start and text[start - 1] == text[start - 1 + period]:
        start -= 1
    return start
