"""Jaccard similarity self-join of the sets within one task, using a compressed trie.

Each set is stored as a path of tokens in the global token order, rarest first. A probe traverses the trie and
accumulates its overlap edge by edge, so a shared prefix is compared only once. A subtree is pruned as soon as the
remaining tokens on either side cannot reach the overlap required for its smallest set.

Token sequences are encoded as integer bitsets, where bit 0 is the first token in the order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from watchfloor.llm.words import unique_counts


class TokenSet(NamedTuple):
    """A set of ``size`` tokens. ``shared`` lists, in ascending order, those that may occur in another set.

    Sets with the same ``label`` are already known to be in the same connected component.
    """

    label: int
    size: int
    shared: np.ndarray


@dataclass(slots=True)
class _Node:
    """A trie node with its incoming ``edge`` and its subtree's ``smallest`` set size and ``longest`` path length.

    ``label`` is set only while every set in the subtree belongs to that label's component.
    """

    edge: int
    smallest: int
    longest: int
    label: int | None
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[TokenSet] = field(default_factory=list)


def links_among(
    sets: Sequence[TokenSet], threshold: Fraction, every_link: bool = False
) -> Iterator[tuple[int, int]]:
    """Yield label pairs that meet the Jaccard threshold: a spanning forest, or all pairs if ``every_link`` is set."""
    tokens, _ = unique_counts(np.concatenate([token_set.shared for token_set in sets]))
    trie = _SetTrie(threshold, every_link)
    # Process sets with the fewest unshared tokens first: they are central to a cluster and match most of its members.
    for token_set in sorted(
        sets,
        key=lambda token_set: (token_set.size - len(token_set.shared), token_set.label),
    ):
        token_mask = np.zeros(len(tokens), np.bool_)
        token_mask[np.searchsorted(tokens, token_set.shared)] = True
        path = int.from_bytes(
            np.packbits(token_mask, bitorder="little").tobytes(), "little"
        )
        yield from trie.probe(token_set, path)
        trie.insert(token_set, path)


class _SetTrie:
    def __init__(self, threshold: Fraction, every_link: bool):
        # Sets a and b meet the threshold when overlap * gain >= (a.size + b.size) * cost.
        self._gain = threshold.numerator + threshold.denominator
        self._cost = threshold.numerator
        self._every_link = every_link
        self._branches: dict[int, _Node] = {}
        self._merged_into: dict[int, int] = {}

    def probe(self, query: TokenSet, path: int) -> Iterator[tuple[int, int]]:
        component = self._find(query.label)
        stack = [(node, 0, 0) for node in reversed(self._branches.values())]
        while stack:
            node, overlap, depth = stack.pop()
            if node.label is not None and self._find(node.label) == component:
                continue
            overlap += (node.edge & path).bit_count()
            depth += node.edge.bit_count()
            remaining = min(
                node.longest - depth, (path >> node.edge.bit_length()).bit_count()
            )
            if (overlap + remaining) * self._gain < (
                query.size + node.smallest
            ) * self._cost:
                continue
            for other in node.ending:
                if (
                    overlap * self._gain >= (query.size + other.size) * self._cost
                    and self._find(other.label) != component
                ):
                    yield query.label, other.label
                    if not self._every_link:
                        self._merged_into[component] = self._find(other.label)
                        component = self._find(component)
            stack += [
                (child, overlap, depth) for child in reversed(node.children.values())
            ]

    def insert(self, token_set: TokenSet, path: int) -> None:
        children = self._branches
        length = len(token_set.shared)
        while path:
            first_token = _lowest_set_bit(path)
            node = children.setdefault(
                first_token, _Node(path, token_set.size, length, token_set.label)
            )
            diff_bits = (node.edge ^ path) & _low_bits_mask(node.edge.bit_length())
            if diff_bits:
                common_prefix = node.edge & _low_bits_mask(_lowest_set_bit(diff_bits))
                node.edge ^= common_prefix
                node = _Node(
                    common_prefix,
                    node.smallest,
                    node.longest,
                    node.label,
                    {_lowest_set_bit(node.edge): node},
                )
                children[first_token] = node
            node.smallest, node.longest = min(node.smallest, token_set.size), max(
                node.longest, length
            )
            if node.label is not None and self._find(node.label) != self._find(
                token_set.label
            ):
                node.label = None
            children, path = node.children, path ^ node.edge
            if not path:
                node.ending.append(token_set)

    def _find(self, label: int) -> int:
        parents = self._merged_into
        while label in parents:
            parent = parents[label]
            parents[label] = parents.get(parent, parent)
            label = parent
        return label


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _low_bits_mask(num_bits: int) -> int:
    return (1 << num_bits) - 1
