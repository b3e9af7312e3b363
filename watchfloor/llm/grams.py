"""Word n-grams stored as overlapping slices of one buffer, so they are never materialised as separate strings.

A word's key is the xxHash64 of its bytes. A longer n-gram's key is the xxHash64 of its last word's key, seeded with
the key of the preceding words, so the cost is independent of word length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh64_intdigest

from watchfloor.llm.words import TokenizedTexts, lengths_to_offsets, concat_ranges

# The five primes of the xxHash64 specification.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)

_LANE_BYTES = 8


@dataclass(frozen=True)
class NGrams:
    """N-grams that span ``widths`` words from word index ``first``, or ``lengths`` bytes from offset ``starts``.

    ``lanes`` exposes the eight bytes at each buffer offset as an integer.
    """

    first: np.ndarray
    widths: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    lanes: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the index pairs whose n-grams differ in length or in any byte."""
        lengths = self.lengths[left]
        differs = lengths != self.lengths[right]
        lane_counts = np.where(differs, 0, (lengths + _LANE_BYTES - 1) // _LANE_BYTES)
        pair_indices = np.repeat(np.arange(len(left)), lane_counts)
        offsets = _LANE_BYTES * concat_ranges(np.zeros_like(left), lane_counts)
        left_lanes, right_lanes = (
            self.lanes[self.starts[side][pair_indices] + offsets]
            for side in (left, right)
        )
        bits_past_end = 8 * np.maximum(
            offsets + _LANE_BYTES - lengths[pair_indices], 0
        ).view(np.uint64)
        differs[pair_indices[(left_lanes ^ right_lanes) << bits_past_end != 0]] = True
        return differs


class WordBuffer:
    """A byte buffer of words, each followed by one space. ``word_byte_table`` flags the bytes that form words."""

    def __init__(self, words: TokenizedTexts, word_byte_table: bytes):
        self._words = words
        self._starts = lengths_to_offsets(words.ends - words.starts + 1)
        keep_mask = np.frombuffer(
            words.data.translate(word_byte_table), np.bool_
        ).copy()
        keep_mask[words.ends] = True
        buffer = np.pad(
            np.frombuffer(words.data, np.uint8)[keep_mask], (0, _LANE_BYTES)
        )
        buffer[self._starts[1:] - 1] = ord(" ")
        self._lanes = np.ndarray(
            len(buffer) - _LANE_BYTES + 1, "<u8", buffer, strides=(1,)
        )
        vocab, word_ids = words.vocabulary
        self._keys = np.fromiter(
            map(xxh64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
        )[word_ids]

    def grams(self, start: int, stop: int, longest: int) -> NGrams:
        """Return the n-grams of up to ``longest`` words whose first word index is in ``[start, stop)``."""
        first_by_width = [np.arange(start, stop)]
        keys = [self._keys[start:stop]]
        remaining_words = (
            self._words.bounds[self._words.text_numbers[start:stop] + 1]
            - first_by_width[0]
        )
        for width in range(1, longest):
            can_extend = remaining_words > width
            remaining_words = remaining_words[can_extend]
            first_by_width.append(first_by_width[-1][can_extend])
            keys.append(
                _xxhash64(
                    self._keys[first_by_width[-1] + width], seeds=keys[-1][can_extend]
                )
            )
        first = np.concatenate(first_by_width)
        widths = np.repeat(np.arange(longest) + 1, list(map(len, first_by_width)))
        starts = self._starts[first]
        lengths = self._starts[first + widths] - starts - 1
        return NGrams(first, widths, np.concatenate(keys), starts, lengths, self._lanes)


def _xxhash64(values: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the xxHash64 of each value, encoded as eight little-endian bytes."""
    hashes = (seeds + (_PRIME_5 + _LANE_BYTES)) ^ _rotate_left(
        values * _PRIME_2, 31
    ) * _PRIME_1
    hashes = _rotate_left(hashes, 27) * _PRIME_1 + _PRIME_4
    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> (64 - bits)
