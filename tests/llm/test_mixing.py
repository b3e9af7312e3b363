"""Test source mixing against hand-computed targets and fair queueing invariants."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, when, xxhash64

from tests.llm import corpus
from tests.support import get_data_dir, create_df, rows
from watchfloor.llm.mixing import SourceMix
from watchfloor.llm.queries import source_mix
from watchfloor.session import sql_settings

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def make_ten_word_docs(**counts):
    sources = [
        None if name == "unnamed" else name
        for name, count in counts.items()
        for _ in range(count)
    ]
    return [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)]


def sum_taken_by_source(mix):
    return rows(
        mix.decisions().groupBy("source", "source_size", "target").agg(F.sum("taken"))
    )


def test_unused_budget_of_exhausted_sources_is_redistributed_by_weight(spark):
    """Sources Z, a, é and null have weights 5, 2, 1 and 5. Of the 6,000-word budget, Z is capped at 200, then null at 2,800."""
    docs = create_df(
        spark, SOURCE_DOCS_SCHEMA, make_ten_word_docs(a=150, Z=10, é=100, unnamed=140)
    )
    assert sum_taken_by_source(SourceMix(docs, (5, 2, 1), 1.5, 2)) == [
        (None, 1400, 2800.0, 2800),
        ("Z", 100, 200.0, 200),
        ("a", 1500, 2000.0, 2000),
        ("é", 1000, 1000.0, 1000),
    ]


def test_named_weights_with_unreachable_budget(spark):
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, make_ten_word_docs(a=4, b=5, unnamed=6))
    mix = SourceMix(
        docs, {"a": 1, None: 3}, budget_share=5, max_epochs=3, size=length("text")
    )
    assert sum_taken_by_source(mix) == [
        (None, 120, 360.0, 360),
        ("a", 80, 240.0, 240),
        ("b", 100, 0.0, 0),
    ]


def test_mix_matches_reference_fair_queue(spark):
    """The reference implementation relies on Spark only for the random document order."""
    rng = random.Random(7)
    records = [
        (i, "w " * rng.randint(0, 40), rng.choice("abbbbbcccd")) for i in range(400)
    ]
    docs = create_df(spark, SOURCE_DOCS_SCHEMA, records)
    weights = dict(zip("abcd", (5, 2, 1, 5)))
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len(text.split())
    budget, targets, active_sources = 1.5 * sizes.total(), {}, set(weights)
    while active_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in active_sources
        )
        capped_targets = {
            source: 2 * sizes[source]
            for source in active_sources
            if weights[source] * budget_per_weight > 2 * sizes[source]
        }
        targets |= capped_targets or {
            source: weights[source] * budget_per_weight for source in active_sources
        }
        active_sources -= set(targets)

    doc_hash = xxhash64(lit(0), "doc_id", "text")
    cumulative_sizes = Counter()
    queue = []
    for epoch in range(2):
        for sort_key, doc_id, text, source in rows(
            docs.select(xxhash64(doc_hash, lit(epoch)), "*")
        ):
            queue.append([epoch, sort_key % 2**64, doc_id, len(text.split()), source])
    for entry in sorted(queue):
        cumulative_sizes[entry[-1]] += entry[-2]
        entry.insert(0, cumulative_sizes[entry[-1]] / targets[entry[-1]])
    sampled_sizes, position = Counter(), 0
    for *_, doc_id, size, _ in sorted(queue):
        position += size
        sampled_sizes[doc_id] += size * (position <= budget)
    decisions = rows(
        SourceMix(docs, (5, 2, 1), 1.5, 2).decisions(), "doc_id", "target", "taken"
    )
    assert decisions == [
        (doc_id, pytest.approx(targets[source]), sampled_sizes[doc_id])
        for doc_id, _, source in records
    ]


def test_fair_queue_invariants_hold_under_any_partitioning(spark):
    rng = random.Random(1)
    records = [
        (i, "w " * rng.randint(0, 40), rng.choice("aaaabcd")) for i in range(1_500)
    ]
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        mix = SourceMix(
            create_df(spark, SOURCE_DOCS_SCHEMA, records).repartition(5),
            (5, 2, 1),
            1.5,
            2,
        )
    targets = dict(rows(mix.sources, "source", "target"))
    queue = rows(mix.queue, "position", "finish", "source", "size", "doc_id")
    positions, finish_times, sources, sizes, doc_ids = map(list, zip(*queue))
    assert positions == list(accumulate(sizes)) and finish_times == sorted(finish_times)
    assert 0 <= sum(targets.values()) - positions[-1] + 1e-6 < 40
    cumulative_sizes = Counter()
    for finish_time, source, size in zip(finish_times, sources, sizes):
        cumulative_sizes[source] += size
        assert finish_time == cumulative_sizes[source] / targets[source]
        assert all(
            finish_time * target - cumulative_sizes[other] <= 40 + 1e-6
            for other, target in targets.items()
        )

    reversed_input_mix = SourceMix(
        create_df(spark, SOURCE_DOCS_SCHEMA, records[::-1]), (5, 2, 1), 1.5, 2
    )
    assert rows(reversed_input_mix.documents()) == sorted(
        records[doc_id] for doc_id in doc_ids
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts_df = corpus.create_texts_df(
        spark, [*corpus.edge_case_texts(0), (99, "long " * 200_000)]
    )
    docs = corpus.with_conflicting_columns(
        texts_df.withColumn("source", when(length("text") < 4, "blank")), "size"
    )
    mix = SourceMix(docs, [1], budget_share=2, max_epochs=2)
    decisions = rows(mix.decisions(), "text", "size", "taken")
    assert len(decisions) == docs.count()
    assert all(
        size == len(corpus.split_words(text)) and sampled_size == 2 * size
        for text, size, sampled_size in decisions
    )
    assert mix.documents().columns == docs.columns
    corpus.assert_conflicting_columns_preserved(mix.documents(), "size")


@pytest.mark.parametrize("records", [[], [(1, None, "a"), (2, " ", None)]])
def test_empty_or_blank_input_selects_no_documents(spark, records):
    mix = SourceMix(create_df(spark, SOURCE_DOCS_SCHEMA, records), (5, 2, 1), 1.5, 2)
    assert rows(mix.decisions(), "size", "source_size", "target", "taken") == [
        (0, 0, 0.0, 0)
    ] * len(records)
    assert mix.documents().count() == 0


def test_report_totals_are_within_one_document_of_targets(spark):
    report = source_mix(spark, get_data_dir("sf0.01"))
    sizes = [
        (doc_id, len(corpus.split_words(text)))
        for doc_id, text in corpus.load_test_texts()
    ]
    assert rows(report, "doc_id", "size") == sorted(sizes)
    assert report.filter("taken > 2 * size").count() == 0
    source_stats = rows(
        report.groupBy("source", "source_size", "target").agg(
            F.sum("taken"), F.max("size")
        )
    )
    assert sum(row[2] for row in source_stats) == pytest.approx(
        1.5 * sum(row[1] for row in source_stats)
    )
    assert all(
        abs(sampled_size - target) <= max_doc_size
        for _, _, target, sampled_size, max_doc_size in source_stats
    )
