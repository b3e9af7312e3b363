"""Tests for the vectorized tokenizer, using Python's string methods as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from watchfloor.llm.words import (
    TokenizedTexts,
    bounded_slices,
    remove_word_spans,
    iter_text_chunks,
    rolling_hashes,
)

TEXTS_STRATEGY = st.lists(
    st.text("ab\x00é \n\x0b", max_size=60).map(str.encode), max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_tokenization_matches_builtin_split(texts):
    tokenized = TokenizedTexts(texts)
    vocabulary, indices = tokenized.vocabulary
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    assert vocabulary.take(indices).to_pylist() == [
        word for text in texts for word in text.split()
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_rolling_hashes_match_iff_windows_are_equal(texts, width):
    tokenized = TokenizedTexts(texts)
    starts = tokenized.window_starts(width)
    windows = [
        tuple(span.split()) for span in tokenized.stretches(starts, starts + width)
    ]
    hashes = rolling_hashes(tokenized.hashes(), width)[starts].tolist()
    assert len(windows) == sum(max(len(text.split()) - width + 1, 0) for text in texts)
    assert len(set(windows)) == len(set(hashes)) == len(set(zip(windows, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * index + b"y" + b"x" * (99 - index) for index in range(100)]
    assert len(set(TokenizedTexts(variants).hashes().tolist())) == 100


def test_chunks_preserve_text_boundaries_and_order():
    texts = pa.array(["a" * 500, None, "b", "c" * 90, "d"])
    assert list(iter_text_chunks(texts, 200)) == [
        [b"a" * 500],
        [b""],
        [b"b", b"c" * 90],
        [b"d"],
    ]
    assert bounded_slices(np.array([], np.int64), 5) == []


def test_remove_word_spans_preserves_remaining_whitespace():
    texts = [b"other text", b" one two\n\nthree four  five"]
    assert (
        remove_word_spans(texts[1], TokenizedTexts(texts), 1, [(0, 1), (3, 4)])
        == b" two\n\nthree five"
    )
    assert (
        remove_word_spans(texts[1], TokenizedTexts(texts), 1, [(2, 5)])
        == b" one two\n\n"
    )
