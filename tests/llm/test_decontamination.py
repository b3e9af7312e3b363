"""Test decontamination against a brute-force index of every n-gram in every benchmark item."""

import hashlib
import math
import random
import re
import time
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tests.support import get_data_dir, create_df, physical_plan, rows
from watchfloor.llm.decontamination import (
    _Matcher,
    _normalise_words,
    decontaminate,
    find_contamination,
)
from watchfloor.llm.queries import benchmark_overlap
from watchfloor.llm.suffix_automaton import SuffixAutomaton
from watchfloor.operators import busy_keys

ITEMS_SCHEMA = "item_id long, text string"


def normalised(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def brute_force(records, items, window=10, coverage=1.0):
    """Yield each record's ID, word count, matched word count, matched item IDs and unmatched words."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := normalised(text):
            for ngram in corpus.sliding_windows(
                words, min(window, math.ceil(coverage * len(words)))
            ):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    for doc_id, text in records:
        words, hit_positions, matched_ids = normalised(text), set(), set()
        for width in widths:
            for start, ngram in enumerate(corpus.sliding_windows(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram]
        clean_words = [
            word for position, word in enumerate(words) if position not in hit_positions
        ]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), clean_words


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=12), st.integers(1, 5)
        ),
        max_size=6,
    ),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_automaton_reports_every_occurrence_of_every_window(raw_items, stream):
    items = [(tokens, min(width, len(tokens))) for tokens, width in raw_items]
    expected = {
        (start, start + width, key)
        for key, (tokens, width) in enumerate(items)
        for start, window in enumerate(corpus.sliding_windows(stream, width))
        if window in corpus.sliding_windows(tokens, width)
    }
    automaton = SuffixAutomaton(items)
    matches = list(automaton.windows_in(stream))
    assert sorted(
        (*span, key)
        for *span, window in matches
        for key in automaton.items_with(window)
    ) == sorted(expected)
    assert len(matches) == len({(start, end) for start, end, _ in expected})


def test_matching_stays_fast_when_all_items_share_a_prompt():
    prompt = " ".join(f"prompt{i}" for i in range(30))
    items = pa.table(
        {
            "item_id": list(map(str, range(2_000))),
            "text": [f"{prompt} q{n}" for n in range(2_000)],
        }
    )
    matcher = _Matcher(items, window=10, coverage=1.0)
    words = _normalise_words([f"{prompt} and ".encode() * 90])
    start_time = time.process_time()
    ((_, spans, item_ids),) = matcher.matches(words)
    assert time.process_time() - start_time < 1
    assert (
        spans == [(start, start + 30) for start in range(0, 31 * 90, 31)]
        and len(item_ids) == 2_000
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"window": 12, "coverage": 0.5}, {"shard_bytes": 700, "shards_per_scan": 3}],
)
def test_contamination_matches_brute_force(spark, limits):
    rng = random.Random(2)
    questions = [
        corpus.random_words(rng, count, vocabulary=60)
        for count in (1, 2, 3, 9, 10, 11, 40, 40, 80, 80, 200)
    ]
    questions.append(questions[-1][5:40])
    items = [
        *enumerate(map(" ".join, questions)),
        (20, None),
        (21, "?!"),
        (None, "echo3, echo4"),
        (2, "ONE"),
    ]
    texts = []
    for _ in range(120):
        question = rng.choice(questions)
        start = rng.choice([0, rng.randrange(len(question))])
        words = [
            *corpus.random_words(rng, 9),
            *question[start : start + rng.randint(1, 25)],
            *corpus.random_words(rng, 5, 60),
        ]
        texts.append(
            rng.choice([" ", "_", ", "]).join(words).replace("w", rng.choice("wW"))
        )
    texts.append(" ".join(corpus.random_words(rng, 100_000) + questions[7]))
    records = list(enumerate(texts)) + corpus.edge_case_texts(1000)

    result_df = find_contamination(
        corpus.create_texts_df(spark, records),
        create_df(spark, ITEMS_SCHEMA, items),
        **limits,
    )
    result_rows = rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "clean_text"
    )
    actual = [(*row, normalised(clean_text)) for *row, clean_text in result_rows]
    expected = brute_force(
        records, items, limits.get("window", 10), limits.get("coverage", 1.0)
    )
    assert corpus.sort_nulls_first(actual) == corpus.sort_nulls_first(expected)


def test_skewed_duplicates_are_spread_across_tasks_between_scans(spark, monkeypatch):
    monkeypatch.setattr(busy_keys, "BROADCAST_FILE_BYTES", 0)
    items = create_df(spark, ITEMS_SCHEMA, [(1, "one"), (2, "three")])
    operator = partial(
        find_contamination, benchmark=items, shard_bytes=6, shards_per_scan=1
    )
    _, hit_counts, duplicate_counts = zip(
        *corpus.count_duplicates_per_task(spark, operator, "n_hit")
    )
    assert (
        set(hit_counts) == {2}
        and sum(duplicate_counts) == 1_000
        and max(duplicate_counts) < 600
    )


def test_removes_small_leaks_and_drops_heavily_contaminated_documents(spark):
    items = create_df(spark, ITEMS_SCHEMA, [(1, "What is two plus two?")])
    docs = [
        (1, "A long preface here.\nWHAT is two, plus two? And an ending."),
        (2, "what is two plus two"),
        (3, None),
    ]
    assert rows(
        decontaminate(corpus.create_texts_df(spark, docs), items, max_hit_share=0.5)
    ) == [
        (1, "A long preface here.\nAnd an ending."),
        (3, None),
    ]


def test_handles_empty_tables_and_conflicting_columns(spark):
    assert (
        find_contamination(
            corpus.create_texts_df(spark, []),
            create_df(spark, ITEMS_SCHEMA, [(1, "a")]),
        ).count()
        == 0
    )
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, corpus.edge_case_texts(0)), "n_hit"
    )
    corpus.assert_conflicting_columns_preserved(
        find_contamination(docs, create_df(spark, ITEMS_SCHEMA, []))
    )
    assert rows(decontaminate(docs, create_df(spark, ITEMS_SCHEMA, []))) == rows(docs)


def test_overlap_report_matches_brute_force_without_shuffle(spark):
    items = [
        (row["item_id"], row["text"]) for row in corpus.load_test_table("benchmark")
    ]
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids, _ in brute_force(
            corpus.load_test_texts(), items
        )
    ]
    report = benchmark_overlap(spark, get_data_dir("sf0.01"))
    assert rows(report) == sorted(expected) and any(row[-1] for row in expected)
    assert (
        "Exchange" not in physical_plan(report)
        and physical_plan(report).count("ArrowEvalPython") == 1
    )
