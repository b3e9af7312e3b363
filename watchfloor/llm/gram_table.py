"""A NumPy open-addressing hash table that interns the n-grams of one batch."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from watchfloor.llm.grams import NGrams

_EMPTY_SLOT = -1


class NGramHashTable:
    """Assigns each distinct n-gram a slot that stores its xxHash64 key, bucket and count.

    ``slots`` maps each input n-gram to its slot. N-grams share a slot only if their bytes match, so hash collisions
    never merge them. ``bucket_fn`` is called once, with the first-word indices and widths of the distinct n-grams.
    """

    def __init__(
        self, ngrams: NGrams, bucket_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ):
        capacity = 2 << len(ngrams).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._owners = np.full(capacity, _EMPTY_SLOT)
        self.slots = self._intern(ngrams)
        self.counts = np.bincount(self.slots, minlength=capacity)
        unique_indices = np.flatnonzero(
            self._owners[self.slots] == np.arange(len(ngrams))
        )
        self.taken = self.slots[unique_indices]
        self.buckets = np.zeros(capacity, np.int64)
        self.buckets[self.taken] = bucket_fn(
            ngrams.first[unique_indices], ngrams.widths[unique_indices]
        )

    def _intern(self, ngrams: NGrams) -> np.ndarray:
        """Insert the n-grams and return their slots. On equal keys but different bytes, probe from the next slot."""
        slot_mask = len(self._owners) - 1
        slots = ngrams.keys.view(np.int64) & slot_mask
        pending = np.arange(len(ngrams))
        while len(pending):
            self._probe(ngrams.keys, slots, pending)
            key_matches = pending[
                np.flatnonzero(self._owners[slots[pending]] != pending)
            ]
            pending = key_matches[
                ngrams.differ(key_matches, self._owners[slots[key_matches]])
            ]
            slots[pending] = (slots[pending] + 1) & slot_mask
        return slots

    def _probe(self, keys: np.ndarray, slots: np.ndarray, pending: np.ndarray) -> None:
        """Find each key's slot by vectorised linear probing. Ties for an empty slot are broken arbitrarily."""
        probe_slots = slots[pending]
        while len(pending):
            empty = np.flatnonzero(self._owners[probe_slots] == _EMPTY_SLOT)
            new_slots = probe_slots[empty]
            self._owners[new_slots] = pending[empty]
            self._keys[new_slots] = keys[self._owners[new_slots]]
            misses = np.flatnonzero(self._keys[probe_slots] != keys[pending])
            pending = pending[misses]
            probe_slots = slots[pending] = (probe_slots[misses] + 1) & (
                len(self._owners) - 1
            )
