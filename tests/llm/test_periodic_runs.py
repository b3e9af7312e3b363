"""Test periodic run detection against a brute-force search over all periods. The repetitive texts are synthetic."""

import hashlib
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm import corpus
from tests.support import physical_plan, rows
from watchfloor.llm import square_catching
from watchfloor.llm.periodic_runs import collapse_periodic_runs, find_periodic_runs
from watchfloor.llm.queries import periodic_run_report
from watchfloor.llm.square_catching import find_maximal_runs


def brute_force_runs(words, min_repeats=4, min_words=0):
    """Return (start, length, period) for each run, trying periods in ascending order so each span gets its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[0::2]
        lengths = boundaries[1::2] - boundaries[0::2] + period
        length_mask = lengths >= max(min_words, min_repeats * period)
        for span in zip(starts[length_mask].tolist(), lengths[length_mask].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_report(doc_id, words):
    runs = brute_force_runs(words, 4, 6)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    kept_text = " ".join(
        word for i, word in enumerate(words) if i not in dropped_indices
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, kept_text)),
    )


def generate_nested_repeats(rng, depth):
    if not depth:
        return rng.choices(["a", "A", "é"], k=rng.randint(1, 3))
    phrase = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return phrase * rng.randint(1, 5) + phrase[: rng.randrange(len(phrase))]


def fibonacci_word(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@pytest.mark.parametrize("min_repeats", [3, 4, 6])
def test_maximal_runs_match_brute_force(min_repeats):
    rng = random.Random(min_repeats)
    texts = [
        *itertools.product("ab", repeat=12),
        fibonacci_word(2_000),
        ("a" * 20 + "b") * 9,
    ]
    texts += [
        generate_nested_repeats(rng, 1)
        + generate_nested_repeats(rng, 3)
        + generate_nested_repeats(rng, 1)
        for _ in range(300)
    ]
    for words in texts:
        assert sorted(find_maximal_runs(words, min_repeats)) == sorted(
            brute_force_runs(list(words), min_repeats)
        )


@pytest.mark.parametrize("min_repeats", [3, 4])
def test_detects_shortest_run_of_each_period_at_every_offset(min_repeats):
    for period, start in itertools.product([*range(1, 20), 31, 32, 33], range(130)):
        words = [*range(-start, 0), *list(range(period)) * min_repeats]
        assert list(find_maximal_runs(words, min_repeats)) == [
            (start, min_repeats * period, period)
        ]
        assert not list(find_maximal_runs(words[:-1], min_repeats))


def test_run_is_emitted_at_first_mismatch():
    words = iter("xyabababab" + "cdefg")
    assert next(find_maximal_runs(words, 4)) == (2, 8, 2) and "".join(words) == "defg"


@pytest.mark.parametrize(
    "text", ["a" * 2**14, fibonacci_word(2**14), ("a" * 511 + "b") * 32], ids=len
)
def test_detector_updates_per_word_are_logarithmic(monkeypatch, text):
    call_counter = itertools.count()
    original_advance = square_catching._SquareDetector.advance
    monkeypatch.setattr(
        square_catching._SquareDetector,
        "advance",
        lambda *args: (next(call_counter), original_advance(*args))[1],
    )
    list(find_maximal_runs(text, 4))
    assert next(call_counter) <= 15 * len(text)


def test_report_matches_brute_force_without_extra_shuffles(spark):
    rng = random.Random(1)
    texts = [
        corpus.join_with_random_whitespace(
            rng, generate_nested_repeats(rng, 2) + generate_nested_repeats(rng, 2)
        )
        for _ in range(100)
    ]
    texts += [
        "a " * 5,
        "a " * 6,
        "a b " * 6 + "c " * 6,
        "c " * 6 + "a b " * 6,
        ("a " * 7 + "b ") * 4,
    ]
    texts.append(
        " ".join(corpus.random_words(rng, 999) + corpus.random_words(rng, 5_001) * 4)
    )
    records = [
        *enumerate(texts),
        *corpus.edge_case_texts(1000),
        *corpus.load_test_texts("sf0.001"),
    ]
    report = periodic_run_report(corpus.create_texts_df(spark, records))
    expected = (
        brute_force_report(doc_id, corpus.split_words(text)) for doc_id, text in records
    )
    assert physical_plan(report).count("Exchange") == 1
    assert rows(report) == corpus.sort_nulls_first(expected)


def test_collapse_preserves_whitespace_and_drops_highly_repetitive_documents(spark):
    records = [
        (1, "Dear all,\n\nno way no way no way no way\nsaid  the cat.\n"),
        (2, "buy " * 50),
        (3, None),
        (4, ""),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, records), "runs", "n_words"
    )
    collapsed_df = collapse_periodic_runs(docs, max_dropped_share=0.5)
    assert collapsed_df.columns == docs.columns
    assert rows(collapsed_df, "doc_id", "text") == [
        (1, "Dear all,\n\nno way said  the cat.\n"),
        (3, None),
        (4, ""),
    ]
    corpus.assert_conflicting_columns_preserved(collapsed_df, "runs", "n_words")
    runs_df = find_periodic_runs(docs)
    assert rows(runs_df, "doc_id", "n_words", "n_dropped") == [
        (1, 13, 6),
        (2, 50, 49),
        (3, 0, 0),
        (4, 0, 0),
    ]
    corpus.assert_conflicting_columns_preserved(runs_df)
    assert find_periodic_runs(corpus.create_texts_df(spark, [])).count() == 0
