"""Tests for substring deduplication against a brute-force index of all word windows."""

import hashlib
import math
import random

import pytest

from tests.llm import corpus
from tests.support import get_data_dir, physical_plan, rows
from watchfloor.llm.queries import repeated_passages
from watchfloor.llm.substring_dedup import remove_repeated_passages


def brute_force(records, width):
    """Yield each document's ID, word count, removed word count and remaining words."""
    min_doc_ids = {}
    for doc_id, text in records:
        for window in corpus.sliding_windows(corpus.split_words(text), width):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, math.inf),
                math.inf if doc_id is None else doc_id,
            )
    for doc_id, text in records:
        words, removed = corpus.split_words(text), set()
        for start, window in enumerate(corpus.sliding_windows(words, width)):
            if min_doc_ids[window] < (math.inf if doc_id is None else doc_id):
                removed.update(range(start, start + width))
        yield doc_id, len(words), len(removed), [
            word for index, word in enumerate(words) if index not in removed
        ]


def assert_matches_brute_force(spark, records, window, **bounds):
    result_df = remove_repeated_passages(
        corpus.create_texts_df(spark, records), window, **bounds
    )
    result_rows = rows(result_df, "doc_id", "n_words", "n_removed", "kept_text")
    actual = [(*row, corpus.split_words(kept_text)) for *row, kept_text in result_rows]
    assert corpus.sort_nulls_first(actual) == corpus.sort_nulls_first(
        brute_force(records, window)
    )


def generate_overlapping_docs(seed):
    """Generate documents with overlapping passages and random IDs, including many duplicates of one document."""
    rng = random.Random(seed)
    word_lists = [corpus.random_words(rng, 120)]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(0, 4)):
            source_words = rng.choice(word_lists)
            start = rng.randint(0, len(source_words))
            words += corpus.random_words(rng, rng.randint(0, 20))
            words += source_words[start : start + rng.choice([11, 12, 13, 14, 60])]
        word_lists.append(words)
    texts = [corpus.join_with_random_whitespace(rng, words) for words in word_lists] + [
        " ".join(word_lists[0])
    ] * 80
    return list(
        zip(rng.sample(range(-500, 500), len(texts)), texts)
    ) + corpus.edge_case_texts(1000)


@pytest.mark.parametrize(
    ("window", "bounds"),
    [
        (13, {}),
        (13, {"block_bytes": 20_000, "automaton_words": 50, "hot_frequency": 2}),
        (1, {}),
        (4, {}),
    ],
)
def test_overlapping_docs_match_brute_force(spark, window, bounds):
    assert_matches_brute_force(
        spark, generate_overlapping_docs(window), window, **bounds
    )


def test_two_word_vocabulary_and_very_long_texts(spark):
    rng = random.Random(3)
    long_doc = corpus.random_words(rng, 150_000)
    word_lists = [corpus.random_words(rng, 300, vocabulary=2) for _ in range(20)]
    word_lists += [
        long_doc,
        corpus.apply_random_edits(rng, long_doc, 500),
        ["la"] * 100_000,
        ["la"] * 100_001,
    ]
    assert_matches_brute_force(spark, list(enumerate(map(" ".join, word_lists))), 13)


def test_reports_removed_spans_and_preserves_whitespace(spark):
    docs_df = corpus.create_texts_df(
        spark, [(1, "a b c a b c"), (2, "x\ny a  b\tc z\n"), (3, "A b c")]
    )
    assert rows(
        remove_repeated_passages(docs_df, 3), "doc_id", "removed_spans", "kept_text"
    ) == [
        (1, [], "a b c a b c"),
        (2, [{"start": 2, "end": 5}], "x\ny z\n"),
        (3, [], "A b c"),
    ]


def test_handles_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_passages(corpus.create_texts_df(spark, [])).count() == 0
    docs_df = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, corpus.edge_case_texts(0)), "N_WORDS"
    )
    corpus.assert_conflicting_columns_preserved(remove_repeated_passages(docs_df))


def test_query_matches_brute_force_and_shuffles_text_once(spark):
    expected = [
        (*row, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *row, kept_words in brute_force(corpus.load_test_texts(), 13)
    ]
    report_df = repeated_passages(spark, get_data_dir("sf0.01"))
    assert sorted(map(tuple, report_df.collect())) == sorted(expected)
    assert physical_plan(report_df).count("ReusedExchange [block") == 2
