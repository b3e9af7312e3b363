"""Exact substring deduplication, using sharded Aho-Corasick automata built from duplicate phrases.

1. **Generate candidates.** A window's *anchor* (its minimizer) is the minimum hash of its shorter n-grams, so
   identical windows have the same anchor and adjacent windows usually share one. Anchors are counted across the
   corpus. A run of windows with a repeated anchor is a candidate passage; all other text is provably unique and
   is filtered out.
2. **Verify.** Passages with the same anchor are shuffled to the same bucket, where their windows are compared byte
   for byte. This produces duplicate phrases, each with the first document that contains all of its windows.
3. **Match.** Each block of documents receives the phrases that can occur in it, compiles them into automata of
   bounded size, and scans its documents with them. No automaton is broadcast, and the number of automata per
   document does not grow with the corpus.

Hashes only select candidates for comparison. A hash match alone never causes a word to be removed.
"""

from __future__ import annotations

import math
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from watchfloor.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, lists, with_columns
from watchfloor.llm.frames import unpack_row
from watchfloor.llm.words import (
    TokenizedTexts,
    bounded_slices,
    changes,
    remove_word_spans,
    factorize_values,
    concat_ranges,
    run_starts_and_lengths,
    rolling_hashes,
)
from watchfloor.shipping import distribute_package

# Passages with a hot anchor (2 ** 10 or more occurrences) are split into single windows, each bucketed by its own hash.
HOT_FREQUENCY = 10

_MAX_WINDOWS_PER_PASSAGE = 32
_BUCKETS_PER_BLOCK = 8
_SYMBOLS_PER_WORD = 3

_PASSAGE_SCHEMA = "meeting int, passage binary, first_id long, last_id long, block int"
_PHRASE_SCHEMA = "block int, phrase binary, first_id long"
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"
_OUTPUT_COLUMNS = ("n_words", "n_removed", "removed_spans", "kept_text")


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = BLOCK_BYTES,
    automaton_words: int = 400_000,
    hot_frequency: int = HOT_FREQUENCY,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched on the original
    input. The result replaces ``text`` with ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans``
    (zero-based, end-exclusive word offsets). The other parameters bound memory use and do not affect the result.

    Nothing is removed from texts shorter than a window, including null texts. Passages repeated only within one
    document are kept. Rows with the same ``doc_id`` are not deduplicated against each other, and null ids sort last.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    distribute_package(docs.sparkSession)
    corpus = BlockedCorpus(docs, block_bytes)
    find_candidates = partial(
        _find_candidate_passages,
        meetings=_BUCKETS_PER_BLOCK * corpus.count,
        hot_frequency=hot_frequency,
    )
    passages = corpus.visit_with_frequencies(
        partial(_AnchoredRuns, window=window), find_candidates, _PASSAGE_SCHEMA
    )
    phrases = passages.groupBy("meeting").applyInArrow(
        lambda bucket: _find_duplicate_phrases(bucket, window), _PHRASE_SCHEMA
    )
    remove_phrases = partial(
        _remove_phrases, window=window, automaton_words=automaton_words
    )
    deduplicated = corpus.visit(
        phrases, remove_phrases, corpus.schema_with(["row"], _RESULT_SCHEMA)
    )
    return deduplicated.select(
        *unpack_row(docs, without=["text", *_OUTPUT_COLUMNS]), *_OUTPUT_COLUMNS
    )


class _AnchoredRuns:
    """A block's windows, grouped into runs by anchor. ``starts`` are word offsets and ``lengths`` are window counts."""

    def __init__(self, block: Block, window: int):
        self.block = block
        self.window = window
        self.words = TokenizedTexts(block.texts)
        self.word_hashes = self.words.hashes()
        anchor_width = max(window // 2, 1)
        ngram_hashes = rolling_hashes(self.word_hashes, anchor_width)
        min_hashes = ngram_hashes[: max(len(self.words) - window + 1, 0)].copy()
        for shift in range(1, window - anchor_width + 1):
            np.minimum(
                min_hashes,
                ngram_hashes[shift : shift + len(min_hashes)],
                out=min_hashes,
            )

        window_starts = self.words.window_starts(window)
        anchors = min_hashes[window_starts]
        is_run_start = changes(anchors, self.words.text_numbers[window_starts])
        run_starts, run_lengths = run_starts_and_lengths(is_run_start)
        is_oversized = run_lengths > _MAX_WINDOWS_PER_PASSAGE
        for start, length in zip(run_starts[is_oversized], run_lengths[is_oversized]):
            is_run_start[start : start + length : _MAX_WINDOWS_PER_PASSAGE] = True
        run_starts, self.lengths = run_starts_and_lengths(is_run_start)
        self.starts = window_starts[run_starts]
        self.fingerprints = anchors[run_starts]


def _find_candidate_passages(
    found: _AnchoredRuns, frequencies: np.ndarray, meetings: int, hot_frequency: int
) -> pa.Table:
    """Return a block's distinct candidate passages, each with its minimum and maximum document id in the block."""
    is_hot = frequencies >= hot_frequency
    is_regular = (frequencies > 0) & ~is_hot
    hot_starts = concat_ranges(found.starts[is_hot], found.lengths[is_hot])
    starts = np.concatenate([found.starts[is_regular], hot_starts])
    stops = (
        starts
        + np.concatenate([found.lengths[is_regular], np.ones_like(hot_starts)])
        + found.window
        - 1
    )
    bucket_keys = np.concatenate(
        [
            found.fingerprints[is_regular],
            rolling_hashes(found.word_hashes, found.window)[hot_starts],
        ]
    )

    def extract_passages(chunk: slice) -> pa.Array:
        passages = found.words.stretches(starts[chunk], stops[chunk])
        return pa.array(
            [b" ".join(passage.split()) for passage in passages], pa.binary()
        )

    occurrences = pa.table(
        {
            "meeting": (bucket_keys % np.uint64(meetings)).astype(np.int32),
            "passage": pa.chunked_array(
                map(extract_passages, bounded_slices(stops - starts, 2**19)),
                pa.binary(),
            ),
            "id": found.block.first_ids[found.words.text_numbers[starts]],
        }
    )
    grouped = occurrences.group_by(["meeting", "passage"], use_threads=False)
    distinct = grouped.aggregate([("id", "min"), ("id", "max")])
    candidates = distinct.rename_columns({"id_min": "first_id", "id_max": "last_id"})
    return with_columns(
        candidates, block=np.full(len(candidates), found.block.number, np.int32)
    )


def _find_duplicate_phrases(passages: pa.Table, window: int) -> pa.Table:
    """Split passages into phrases by each window's first document, keeping those a block has in a later document."""
    words = TokenizedTexts(passages["passage"].to_pylist())
    starts = words.window_starts(window)
    passage_indices = words.text_numbers[starts]
    distinct_windows, window_ids = factorize_values(
        pa.array(words.stretches(starts, starts + window), pa.large_binary())
    )
    min_doc_ids = np.full(len(distinct_windows), np.iinfo(np.int64).max)
    np.minimum.at(
        min_doc_ids, window_ids, passages["first_id"].to_numpy()[passage_indices]
    )
    first_ids = min_doc_ids[window_ids]

    run_starts, run_lengths = run_starts_and_lengths(
        changes(passage_indices, first_ids)
    )
    is_duplicate = (
        first_ids[run_starts]
        < passages["last_id"].to_numpy()[passage_indices[run_starts]]
    )
    run_starts = run_starts[is_duplicate]
    run_lengths = run_lengths[is_duplicate]
    return pa.table(
        {
            "block": passages["block"].take(passage_indices[run_starts]),
            "phrase": pa.array(
                words.stretches(
                    starts[run_starts], starts[run_starts] + run_lengths + window - 1
                ),
                pa.binary(),
            ),
            "first_id": first_ids[run_starts],
        }
    )


def _remove_phrases(
    block: Block, phrases: pa.Table, window: int, automaton_words: int
) -> pa.Table:
    words = TokenizedTexts(block.texts)
    phrases = phrases.group_by("phrase", use_threads=False).aggregate(
        [("first_id", "min")]
    )
    is_duplicate = _mark_duplicate_words(
        words, block.first_ids, phrases, automaton_words
    )

    starts, lengths = run_starts_and_lengths(changes(is_duplicate, words.text_numbers))
    starts, lengths = starts[is_duplicate[starts]], lengths[is_duplicate[starts]]
    text_indices = words.text_numbers[starts]
    spans_by_text = [[] for _ in block.texts]
    for text_index, start, length in zip(
        text_indices.tolist(),
        (starts - words.bounds[text_indices]).tolist(),
        lengths.tolist(),
    ):
        spans_by_text[text_index].append((start, start + length))

    word_counts = words.counts[block.text_of_row]
    full_duplicate_mask = (block.ids > block.first_ids[block.text_of_row]) & (
        word_counts >= window
    )
    spans, kept_texts = [], []
    for text_index, word_count, is_full_duplicate in zip(
        block.text_of_row.tolist(), word_counts.tolist(), full_duplicate_mask.tolist()
    ):
        spans.append(
            [(0, word_count)] if is_full_duplicate else spans_by_text[text_index]
        )
        kept_texts.append(
            remove_word_spans(block.texts[text_index], words, text_index, spans[-1])
            if spans[-1]
            else block.texts[text_index]
        )
    flat_spans = pa.array(
        [span for row_spans in spans for span in row_spans],
        pa.struct({"start": pa.int64(), "end": pa.int64()}),
    )
    return with_columns(
        block.rows.select(["row"]),
        n_words=word_counts,
        n_removed=np.array(
            [sum(end - start for start, end in row_spans) for row_spans in spans],
            np.int64,
        ),
        removed_spans=lists(flat_spans, [len(row_spans) for row_spans in spans]),
        kept_text=pa.array(kept_texts, pa.binary()).view(pa.string()),
    )


def _mark_duplicate_words(
    words: TokenizedTexts, doc_ids: np.ndarray, phrases: pa.Table, automaton_words: int
) -> np.ndarray:
    """Scan each text with the automata and return a mask of the words in phrases that an earlier document contains."""
    vocabulary, word_ids = words.vocabulary
    encoded_texts = _encode_word_ids(word_ids, words.bounds, len(vocabulary))
    first_ids = phrases["first_id_min"].to_numpy()
    phrase_lengths = pc.count_substring(phrases["phrase"], " ").to_numpy() + 1
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    for shard in bounded_slices(phrase_lengths, automaton_words):
        automaton = _build_automaton(
            phrases["phrase"][shard].to_pylist(), shard.start, vocabulary
        )
        for text_index, encoded_text in enumerate(encoded_texts):
            matches = np.fromiter(automaton.iter(encoded_text), np.dtype((np.int64, 2)))
            if len(matches):
                match_ends, phrase_ids = matches[
                    first_ids[matches[:, 1]] < doc_ids[text_index]
                ].T
                stops = words.bounds[text_index] + (match_ends + 1) // _SYMBOLS_PER_WORD
                np.add.at(coverage_deltas, stops - phrase_lengths[phrase_ids], 1)
                np.add.at(coverage_deltas, stops, -1)
        automaton.clear()
    return np.cumsum(coverage_deltas[:-1]) > 0


def _build_automaton(
    phrases: list[bytes], first_phrase_id: int, vocabulary: pa.Array
) -> ahocorasick.Automaton:
    """Compile phrases into an automaton. They come from the block's own passages, so no word is out of vocabulary."""
    words = TokenizedTexts(phrases)
    phrase_vocabulary, local_ids = words.vocabulary
    word_ids = pc.index_in(phrase_vocabulary, vocabulary).to_numpy()[local_ids]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for phrase_id, key in enumerate(
        _encode_word_ids(word_ids, words.bounds, len(vocabulary)), first_phrase_id
    ):
        automaton.add_word(key, phrase_id)
    automaton.make_automaton()
    return automaton


def _encode_word_ids(
    word_ids: np.ndarray, bounds: np.ndarray, vocabulary_size: int
) -> list[str]:
    """Encode each word id as three digits to keep the automaton's node count and fan-out low.

    Each digit position uses a disjoint symbol range, so a match can only start at a word boundary.
    """
    base = math.ceil(vocabulary_size ** (1 / _SYMBOLS_PER_WORD)) + 1
    digits = [
        1 + position * base + word_ids // base**position % base
        for position in range(_SYMBOLS_PER_WORD)
    ]
    encoded = np.stack(digits, axis=1).astype("<u2").tobytes().decode("utf-16-le")
    offsets = (bounds * _SYMBOLS_PER_WORD).tolist()
    return [encoded[start:end] for start, end in zip(offsets, offsets[1:])]
