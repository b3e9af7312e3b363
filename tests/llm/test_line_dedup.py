"""Test line deduplication against a pure-Python reference that computes each line's document frequency."""

import random
import re
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm import corpus
from tests.support import get_data_dir, create_df, physical_plan, rows
from watchfloor.llm.line_dedup import LineIndex, remove_repeated_lines
from watchfloor.llm.queries import repeated_lines
from watchfloor.llm.queries_sql import REPEATED_LINES
from watchfloor.llm.sorted_runs import SortedRuns
from watchfloor.sources.versioned import BatchLog

RESULT_COLUMNS = ("doc_id", "n_lines", "n_dropped", "dropped_lines", "kept_text")


def normalise_line(line):
    return corpus.ascii_lower(line).strip(" \t\n\x0b\x0c\r")


def brute_force(records, min_length, min_documents):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in records:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalise_line(line)].add(doc_id)

    def is_dropped(doc_id, key):
        keep_id = max(doc_ids_by_line[key] - {None}, default=None)
        return (
            len(key) >= min_length
            and len(doc_ids_by_line[key]) >= min_documents
            and doc_id != keep_id
        )

    results = []
    for doc_id, text in records:
        lines = (text or "").split("\n")
        dropped_indices = {
            i
            for i, line in enumerate(lines)
            if is_dropped(doc_id, normalise_line(line))
        }
        kept_text = "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        results.append(
            (
                doc_id,
                len(lines),
                len(dropped_indices),
                sorted(dropped_indices),
                kept_text if dropped_indices else text,
            )
        )
    return corpus.sort_nulls_first(results)


def entries(spark, keep_id, keys):
    return create_df(
        spark, "hash binary, keeper long", [(key.to_bytes(2), keep_id) for key in keys]
    )


@pytest.mark.parametrize(("batches", "min_documents"), [(1, 2), (5, 5)])
def test_line_dedup_matches_brute_force_for_any_batch_count(
    spark, batches, min_documents
):
    rng = random.Random(batches)
    line_pool = [" ".join(corpus.random_words(rng, 2)) for _ in range(200)]
    line_pool += ["", "😀" * 9, "😀" * 10, "É" * 10, "é" * 10] * 3

    def random_line():
        content = rng.choice([str, str, corpus.ascii_lower, str.upper])(
            rng.choice(line_pool)
        )
        return (
            rng.choice(["", "", " \t", "\x0b", "\xa0"])
            + content
            + rng.choice(["", "", "\r", "\x0c ", "\x1c"])
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randrange(16)))
        + "\nthe same footer" * (n % 3)
        for n in range(300)
    ]
    texts.append("\n".join(random_line() for _ in range(40_000)))
    records = list(
        zip(rng.sample(range(-500, 500), len(texts)), texts)
    ) + corpus.edge_case_texts(1000)
    records += [
        (None, texts[1]),
        (None, texts[2]),
        records[4],
        (records[5][0], texts[7]),
    ]
    result = remove_repeated_lines(
        corpus.create_texts_df(spark, records), 10, min_documents, batches
    )
    assert rows(result, *RESULT_COLUMNS) == brute_force(records, 10, min_documents)


def test_document_frequency_counts_distinct_doc_ids(spark):
    rare_line = "four " * 9
    frequent_line = "five " * 9
    records = [
        (doc_id, f"{rare_line}\n{frequent_line}\n{rare_line}")
        for doc_id in (1, 1, 2, 3, 4)
    ] + [(5, f"{frequent_line}\n{frequent_line}")]
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, records),
        "hash",
        "holder",
        "lost",
        "col",
        "N_LINES",
    )
    result = remove_repeated_lines(docs)
    assert rows(result, "doc_id", "dropped_lines") == [
        (1, [1]),
        (1, [1]),
        (2, [1]),
        (3, [1]),
        (4, [1]),
        (5, []),
    ]
    corpus.assert_conflicting_columns_preserved(result, "hash", "holder", "lost", "col")
    assert remove_repeated_lines(corpus.create_texts_df(spark, [])).count() == 0


def test_runs_are_sorted_disjoint_and_compacted_by_level(spark, tmp_path):
    runs, seen = SortedRuns(spark, str(tmp_path), fan_in=2, buckets=3), set()
    for batch_id in range(7):
        keys = set(random.Random(batch_id).sample(range(900), 200))
        inserted_df = runs.add(batch_id, entries(spark, batch_id, keys))
        assert rows(inserted_df) == [
            (key.to_bytes(2), batch_id) for key in sorted(keys - seen)
        ]
        seen |= keys
    assert runs.spans(7) == [range(0, 4), range(4, 6), range(6, 7)]
    files = [
        file
        for span in runs.spans(7)
        for file in tmp_path.glob(f"{span[0]:08d}-{span[-1]:08d}/*/*.parquet")
    ]
    hashes_per_file = [pq.read_table(file)["hash"].to_pylist() for file in files]
    assert len(files) == 9 and all(
        hashes == sorted(hashes) for hashes in hashes_per_file
    )
    assert sorted(sum(hashes_per_file, [])) == [key.to_bytes(2) for key in sorted(seen)]
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("sorted_run")
    ]


def test_anti_join_with_runs_shuffles_and_sorts_only_new_batch(
    spark, tmp_path, monkeypatch
):
    runs = SortedRuns(spark, str(tmp_path), fan_in=2, buckets=3)
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    for batch_id in range(4):
        runs.add(
            batch_id, entries(spark, batch_id, range(batch_id * 50, batch_id * 50 + 99))
        )
    last_plan = plans[-1]
    assert len(re.findall("SortMergeJoin.*LeftAnti", last_plan)) == 2
    assert last_plan.count("Exchange") == last_plan.count("Sort [") == 1


def test_index_resumes_after_failure_and_earlier_batches_take_precedence(
    spark, tmp_path, monkeypatch
):
    batch_records = [
        [(1, "menu\nfirst"), (2, "menu")],
        [(7, "menu\nfooter")],
        [(8, "footer\nmenu\nlast")],
    ]
    batches = [corpus.create_texts_df(spark, records) for records in batch_records]
    path = str(tmp_path / "it's odd")
    LineIndex(spark, path, min_length=1, buckets=2).add(0, batches[0])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(BatchLog, "write", lambda *_: 1 / 0)
        LineIndex(spark, path, min_length=1).add(1, batches[2])

    index = LineIndex(spark, path, min_length=1, fan_in=2, buckets=3)
    with pytest.raises(ValueError, match="batch 1 must be added"):
        index.add(2, batches[2])
    for batch_id, batch_df in enumerate(batches):
        index.add(batch_id, batch_df)
    deduped_df = index.remove_repeats(
        corpus.create_texts_df(spark, [*sum(batch_records, []), (9, "menu")]),
        min_documents=2,
    )
    assert rows(deduped_df, "doc_id", "kept_text") == [
        (1, "first"),
        (2, "menu"),
        (7, "footer"),
        (8, "last"),
        (9, "menu"),
    ]


def test_report_matches_sql_despite_shuffle_output_loss(
    spark, shuffle_output_keeps_vanishing
):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{get_data_dir('sf0.01')}/documents.parquet").create_view(
            "documents"
        )
        expected = rows(conn.sql(REPEATED_LINES).to_arrow_table())
    assert rows(repeated_lines(spark, get_data_dir("sf0.01"))) == expected and any(
        row[2] for row in expected
    )
