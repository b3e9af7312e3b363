"""Test that blocks stay small under any kind of skew and that splitting a large group does not change results."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import corpus
from tests.support import rows
from watchfloor.llm import blocks
from watchfloor.llm.blocks import BlockedCorpus
from watchfloor.llm.jaccard import JaccardJoin
from watchfloor.llm.substring_dedup import remove_repeated_passages
from watchfloor.llm.words import mix64, unique_counts
from watchfloor.shipping import distribute_package

NUM_DUPLICATES = 600
BLOCK_BYTES = 40_000
DUPLICATE_TEXT = " ".join(f"common{i}" for i in range(20))


def create_skewed_corpus(spark, ids):
    """Create a corpus with the same text for each of ``ids``, plus twice as many unique texts."""
    rng = random.Random(1)
    unique_records = [
        (10_000 + i, " ".join(corpus.random_words(rng, 15)))
        for i in range(2 * len(ids))
    ]
    return corpus.create_texts_df(
        spark, [(doc_id, DUPLICATE_TEXT) for doc_id in ids] + unique_records
    )


@pytest.mark.parametrize(
    "ids",
    [range(NUM_DUPLICATES), [7] * NUM_DUPLICATES, [None] * NUM_DUPLICATES],
    ids=["own", "repeated", "null"],
)
def test_skewed_duplicates_are_spread_across_blocks(spark, ids):
    docs = create_skewed_corpus(spark, ids)
    blocked = BlockedCorpus(docs, BLOCK_BYTES)
    max_block_rows = (
        blocked.rows.groupBy("block").count().agg(F.max("count")).first()[0]
    )
    assert max_block_rows < 3 * docs.count() / blocked.count
    assert rows(blocked.rows, "doc_id", "text") == rows(docs)


def test_substring_dedup_ignores_matches_between_duplicate_rows_across_blocks(spark):
    cleaned_df = remove_repeated_passages(
        create_skewed_corpus(spark, [7] * NUM_DUPLICATES + [8, None]),
        block_bytes=BLOCK_BYTES,
    )
    assert rows(cleaned_df.filter("n_removed > 0"), "doc_id", "n_removed") == [
        (None, 20),
        (8, 20),
    ]


def test_jaccard_dedup_keeps_one_duplicate_row_across_blocks(spark):
    components_df = JaccardJoin(
        create_skewed_corpus(spark, [7] * NUM_DUPLICATES + [8, None]),
        block_bytes=BLOCK_BYTES,
    ).components()
    counts_df = (
        components_df.filter("component_id = 7").groupBy("doc_id", "kept").count()
    )
    assert rows(counts_df) == [
        (None, False, 1),
        (7, False, NUM_DUPLICATES - 1),
        (7, True, 1),
        (8, False, 1),
    ]


@pytest.mark.parametrize("most_receivers", [256, 5, 3])
def test_frequencies_are_independent_of_hop_count(spark, monkeypatch, most_receivers):
    rng = random.Random(2)
    lines = [
        [number, *(int(rng.paretovariate(0.5)) for _ in range(9))]
        for number in range(10**6, 10**6 + 300)
    ]
    distribute_package(spark)
    monkeypatch.setattr(blocks, "MOST_RECEIVERS", most_receivers)
    blocked = BlockedCorpus(
        corpus.create_texts_df(
            spark, [(0, " ".join(map(str, line))) for line in lines]
        ),
        4_000,
    )

    def parse_block(block):
        numbers = np.array(b" ".join(block.texts).split()).astype(np.int64)
        return SimpleNamespace(
            numbers=numbers, fingerprints=mix64(numbers.view(np.uint64))
        )

    def build_frequency_table(parsed_block, frequencies):
        return pa.table({"number": parsed_block.numbers, "frequency": frequencies})

    counts = Counter(number for line in lines for number in line)
    actual = rows(
        blocked.visit_with_frequencies(
            parse_block, build_frequency_table, "number long, frequency tinyint"
        )
    )
    assert blocked.count == 24 and actual == sorted(
        (n, counts[n].bit_length() - 1) for n in counts.elements()
    )


def test_block_sends_one_message_per_bucket_digit_value():
    bucketed_keys = blocks._to_bucketed_keys(
        mix64(np.arange(100_000, dtype=np.uint64)), 23**2
    )
    first_hop = blocks._build_count_reports(
        77, *unique_counts(bucketed_keys), stride=23
    )
    second_hop = blocks._relay_reports(first_hop.slice(5, 1), stride=1)
    assert first_hop["bucket"].to_pylist() == list(range(77 % 23, 23**2, 23))
    assert second_hop["bucket"].to_pylist() == list(range(5 * 23, 6 * 23))
