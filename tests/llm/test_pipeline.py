"""Test the corpus pipeline stage by stage and end to end."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.support import create_arrow_table, get_data_dir, create_df, rows
from watchfloor.llm.frames import save_step
from watchfloor.llm.queries import curve_shards, repeated_passages


def write_corpus(data_dir, documents, benchmark_items):
    pq.write_table(
        create_arrow_table(corpus.DOCUMENTS_SCHEMA, documents),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        create_arrow_table("item_id long, text string", benchmark_items),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, tmp_path):
    rng = random.Random(1)
    clean_word_lists = [corpus.random_words(rng, 200) for _ in range(30)]
    benchmark_words = corpus.random_words(rng, 25)
    texts = dict(
        enumerate(map(" ".join, [*clean_word_lists, corpus.random_words(rng, 60_000)]))
    )
    texts |= {
        40: None,
        41: "",
        42: "1234 ?!",
        50: texts[0],
        51: " ".join(corpus.apply_random_edits(rng, clean_word_lists[1], 1)),
    }
    texts |= {
        60: " ".join(corpus.random_words(rng, 99) + benchmark_words),
        None: "a document without an id",
    }
    sources = rng.choices(["a", "b", None], k=len(texts))
    records = [
        (doc_id, texts[doc_id], None if doc_id == 3 else "xx", source, None)
        for doc_id, source in zip(texts, sources)
    ]
    data_dir = write_corpus(tmp_path, [], [(1, " ".join(benchmark_words))])
    conflicting_columns = ("score", "kept", "size", "n_words")
    docs = corpus.with_conflicting_columns(
        create_df(spark, corpus.DOCUMENTS_SCHEMA, [*records, records[2]]),
        *conflicting_columns,
    )

    results = [Counter((*row[:2], "xx", *row[3:]) for row in rows(docs))]
    columns = docs.columns
    shard_columns = ["curve_index", "shard", "slot", "read_order"]
    for name, stage in corpus_pipeline.STAGES:
        docs = save_step(stage(spark, docs, data_dir))
        assert docs.columns == (
            columns + shard_columns if name == "sharding" else columns
        )
        results.append(Counter(row[: len(columns)] for row in rows(docs)))
    original, language_tagged, deduped, decontaminated, mixed, sharded = results
    removed_ids = [
        sorted(row[0] for row in (before - after).elements())
        for before, after in zip(results, results[1:4])
    ]
    assert removed_ids == [[40, 41, 42], [2, 50, 51], [60]]
    assert decontaminated <= deduped <= language_tagged <= original
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 2
    assert sharded == mixed and len(set(rows(docs, "shard", "slot"))) == mixed.total()


def test_pipeline_returns_empty_result_when_all_rows_are_filtered(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [(None,) * 5], [])).count()
        == 0
    )


def test_cli_writes_sixteen_balanced_shards(spark, tmp_path):
    corpus_pipeline.main([get_data_dir("sf0.001"), str(tmp_path / "shards")])
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    sizes = dict(rows(shards_df.groupBy("shard").count()))
    assert (
        list(sizes) == list(range(16))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    ordered_ids = [
        doc_id for *_, doc_id in rows(shards_df, "shard", "read_order", "doc_id")
    ]
    assert (
        sum(
            prev_id == next_id for prev_id, next_id in zip(ordered_ids, ordered_ids[1:])
        )
        < (len(ordered_ids) - len(set(ordered_ids))) / 4
    )


@pytest.mark.parametrize("job", [repeated_passages, curve_shards])
def test_results_are_unchanged_after_shuffle_output_loss(spark, request, job):
    expected = rows(job(spark, get_data_dir("sf0.001")))
    request.getfixturevalue("shuffle_output_keeps_vanishing")
    assert rows(job(spark, get_data_dir("sf0.001"))) == expected
