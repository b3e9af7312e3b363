"""Test exact deduplication against a reference that groups by the full text."""

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import col

from tests.llm import corpus
from tests.support import get_data_dir, physical_plan, rows
from watchfloor.llm.exact_dedup import (
    split_into_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from watchfloor.llm.queries import exact_duplicates
from watchfloor.llm.queries_sql import EXACT_DUPLICATES


def random_lines(rng, count):
    return [
        " ".join(corpus.random_words(rng, 8)) + rng.choice(".\n!") for _ in range(count)
    ]


def chunk_texts(spark, texts):
    docs = corpus.create_texts_df(spark, list(enumerate(texts)))
    return [
        chunks
        for _, chunks in rows(docs.select("doc_id", split_into_chunks(col("text"))))
    ]


def test_chunks_reconstruct_text_and_respect_max_length(spark):
    texts = ["", ".", "\n\n\r\n", "😀" * 3_000, "x" * 700_000, "same line\n" * 50_000]
    texts.append("".join(random_lines(random.Random(1), 500)))
    for text, chunks in zip(texts, chunk_texts(spark, texts), strict=True):
        assert "".join(chunks) == text and all(
            0 < len(chunk) <= 2**18 for chunk in chunks
        )


def test_insertion_changes_few_chunks(spark):
    original = random_lines(random.Random(2), 2_000)
    before, after = chunk_texts(
        spark, ["".join(original), "".join(["A new first line.\n", *original])]
    )
    assert len(before) > 60 and len(set(after) - set(before)) <= 2


@pytest.mark.parametrize("identifier_bytes", [8, 1])
def test_duplicate_groups_match_grouping_by_text(spark, identifier_bytes):
    """One-byte identifiers force many initial collisions between chunks."""
    rng = random.Random(3)
    parts = ["".join(random_lines(rng, 40)) for _ in range(3)]
    texts = [
        "".join(rng.choices(parts, k=3)) + rng.choice(["", " ", "é", "e\u0301"])
        for _ in range(200)
    ]
    texts += (
        [f"short {i % 300}" for i in range(400)]
        + ["a crowd"] * 300
        + [parts[0] * 400] * 2
    )
    records = list(
        zip(rng.sample(range(-999, 999), len(texts)), texts)
    ) + corpus.edge_case_texts(1000)
    ids_by_text = {}
    for doc_id, text in records:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }

    result = find_exact_duplicates(
        corpus.create_texts_df(spark, records), identifier_bytes=identifier_bytes
    )
    expected = [
        (doc_id, keep_ids[text or ""], len(ids_by_text[text or ""]))
        for doc_id, text in records
    ]
    assert rows(result, "doc_id", "keep_id", "group_size") == corpus.sort_nulls_first(
        expected
    )
    assert rows(result.filter("kept"), "doc_id") == corpus.sort_nulls_first(
        (keep_id,) for keep_id in keep_ids.values()
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    assert find_exact_duplicates(corpus.create_texts_df(spark, [])).count() == 0
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, [(1, "a"), (2, "a"), (2, "a"), (3, None)]), "kept"
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns and rows(
        deduped_df, "doc_id", "text"
    ) == [(2, "a"), (3, None)]
    corpus.assert_conflicting_columns_preserved(deduped_df, "kept")


def test_report_matches_sql_and_uses_no_python_udfs(spark):
    report = exact_duplicates(spark, get_data_dir("sf0.01"))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_data_dir('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        assert rows(report) == rows(conn.sql(EXACT_DUPLICATES).to_arrow_table())
    assert not re.search("Python|Arrow", physical_plan(report))
