"""Vectorised NumPy tokenizer for batches of texts. Runs inside Spark's Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this many bytes to bound the size of intermediate arrays.
CHUNK_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _byte_lookup_table(pattern: bytes) -> bytes:
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


# Lookup tables of the bytes allowed in a word. All separators are ASCII, so multi-byte characters are never split.
NOT_SPACE = _byte_lookup_table(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = _byte_lookup_table(rb"[0-9A-Za-z\x80-\xFF]")


class TokenizedTexts:
    """Words of a batch of UTF-8 texts, indexed consecutively. Text ``t`` has words ``bounds[t]:bounds[t + 1]``.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` begins at ``data[origins[t]]``.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        word_byte_table: bytes = NOT_SPACE,
        lower: bool = False,
    ):
        joined = b" ".join([b"", *texts, b" " * 8])
        self.data = joined.lower() if lower else joined
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), np.bool_)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.origins = 1 + lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def stretches(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> list[bytes]:
        """Return the bytes of each word span. ``stop_indices`` are exclusive."""
        data = self.data
        return [
            data[start:end]
            for start, end in zip(
                self.starts[start_indices].tolist(),
                self.ends[stop_indices - 1].tolist(),
            )
        ]

    @cached_property
    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words, and each word's index into them."""
        if not len(self):
            return pa.array([], pa.large_binary()), np.empty(0, np.int32)
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        return factorize_values(
            words_and_separators.take(np.arange(0, len(words_and_separators), 2))
        )

    def heads(self, length: int) -> np.ndarray:
        """Return the first ``length`` bytes of each word as an integer. ``length`` must be at most eight."""
        return self._load(self.starts, np.minimum(self.ends - self.starts, length))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads(8)) + lengths.astype(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        if len(long_word_indices):
            block_counts = (lengths[long_word_indices] - 1) // 8
            offsets_in_word = 8 * concat_ranges(
                np.ones_like(block_counts), block_counts
            )
            offsets = (
                np.repeat(self.starts[long_word_indices], block_counts)
                + offsets_in_word
            )
            tail_blocks = self._load(
                offsets,
                np.minimum(
                    np.repeat(self.ends[long_word_indices], block_counts) - offsets, 8
                ),
            )
            block_hashes = mix64(mix64(tail_blocks) + offsets_in_word.astype(np.uint64))
            hashes[long_word_indices] += np.add.reduceat(
                block_hashes, lengths_to_offsets(block_counts)[:-1]
            )
        return mix64(hashes)

    def _load(self, offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        strided_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return strided_view[offsets] & _LOW_BYTE_MASKS[lengths]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to uint64 values, so that every output bit depends on every input bit."""
    values = values + _GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= _GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), np.bool_)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_starts_and_lengths(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    starts, counts = run_starts_and_lengths(changes(sorted_values))
    return sorted_values[starts], counts


def factorize_values(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split consecutive items into slices whose total size exceeds ``limit`` by at most their last item."""
    starts, lengths = run_starts_and_lengths(
        changes(lengths_to_offsets(sizes)[:-1] // limit)
    )
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def as_bytes(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary()).fill_null(b"")


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield size-bounded lists of texts as bytes, without splitting any text. Nulls become empty texts."""
    texts = as_bytes(texts)
    for chunk_slice in bounded_slices(
        pc.binary_length(texts).to_numpy() + 64, chunk_bytes
    ):
        yield texts[chunk_slice].to_pylist()


def remove_word_spans(
    text: bytes,
    words: TokenizedTexts,
    text_index: int,
    spans: Sequence[tuple[int, int]],
) -> bytes:
    """Remove sorted, disjoint word spans and their trailing separators from the text at ``text_index``."""
    start_word, stop_word = words.bounds[text_index : text_index + 2]
    word_offsets = np.append(
        words.starts[start_word:stop_word] - words.origins[text_index], len(text)
    )
    boundaries = [
        0,
        *word_offsets[np.array(spans, np.int64).ravel()].tolist(),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
