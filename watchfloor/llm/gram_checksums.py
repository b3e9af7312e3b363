"""Vectorised CRC-32 of n-grams, computed by combining per-word checksums.

CRC-32 is linear: the checksum of ``a + b`` is the checksum of ``b`` XOR the checksum of ``a`` shifted by
``len(b)`` bytes. Shifting a checksum takes one table lookup for each of its four bytes.
"""

from __future__ import annotations

from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOOKUP_TABLE_LENGTHS = 128


class NGramChecksums:
    """Computes n-gram checksums for dictionary-encoded words, where ``word_ids`` index into ``vocabulary``."""

    def __init__(self, vocabulary: pa.Array, word_ids: np.ndarray):
        self._places = word_ids
        self._lengths = pc.binary_length(vocabulary).to_numpy()
        self._alone = np.fromiter(
            map(crc32, vocabulary.to_numpy(zero_copy_only=False)),
            np.int64,
            len(vocabulary),
        )
        self._after_space = self._alone ^ _shift_checksums(
            np.full(len(vocabulary), crc32(b" ")), self._lengths
        )

    def __call__(self, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
        """Return the checksum of each space-joined n-gram, given its first word's index and its word count."""
        checksums = self._alone[self._places[starts]]
        for offset in range(1, widths.max()):
            active = np.flatnonzero(widths > offset)
            word_ids = self._places[starts[active] + offset]
            checksums[active] = self._after_space[word_ids] ^ _shift_checksums(
                checksums[active], self._lengths[word_ids] + 1
            )
        return checksums


def _shift_checksums(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    row_offsets = np.minimum(lengths, _LOOKUP_TABLE_LENGTHS - 1) << 8
    shifted = np.zeros_like(checksums)
    for shift in range(0, 32, 8):
        shifted ^= _table(shift)[row_offsets | checksums >> shift & 255]
    oversized = np.flatnonzero(lengths >= _LOOKUP_TABLE_LENGTHS)
    shifted[oversized] = list(
        map(_shift_checksum, checksums[oversized].tolist(), lengths[oversized].tolist())
    )
    return shifted


@cache
def _table(shift: int) -> np.ndarray:
    return np.array(
        [
            _shift_checksum(byte << shift, length)
            for length in range(_LOOKUP_TABLE_LENGTHS)
            for byte in range(256)
        ]
    )


def _shift_checksum(checksum: int, length: int) -> int:
    return crc32(bytes(length), checksum) ^ crc32(bytes(length))
