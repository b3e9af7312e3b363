"""Helpers for building small corpora to test the corpus operators. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import get_data_dir, create_df, rows
from watchfloor.session import SHUFFLE_PARTITIONS_KEY, sql_settings

TEXTS_SCHEMA = "doc_id long, text string"
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = [
    "row",
    "block",
    "key",
    "weight",
    "node",
    "result",
    "count",
    "label",
    "_salt",
    "digest",
    "a.b",
    "odd`name",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def sliding_windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def random_words(rng: random.Random, count: int, vocabulary: int = 5_000) -> list[str]:
    """Generate random words of varying length, some with uppercase or non-ASCII characters."""
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    return [
        ("w", "Wörd", "a-rather-long-word-", "語😀")[word_id % 4] + str(word_id)
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    edited = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(edited) + 1)
        edited[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 2)
        )
    return edited


def join_with_random_whitespace(rng: random.Random, words: list[str]) -> str:
    return "".join(
        word + rng.choice([" "] * 8 + ["\n", "\t ", "\r\n", "\x0b\x0c"])
        for word in words
    )


def edge_case_texts(first_id: int) -> list[tuple]:
    """Return records covering nulls, blank texts, whitespace-like characters, and duplicate rows and IDs."""
    line = " ".join(f"echo{i}" for i in range(30))
    texts = [
        None,
        None,
        "",
        " \n\t",
        "one",
        "ONE",
        "no\xa0break\u2003here\x1c",
        "\x00",
        "ha " * 300,
        "ha " * 200,
    ]
    duplicates = [(first_id + 50, line)] * 3 + [
        (first_id + 50, "same id, other text"),
        (None, line),
        (None, None),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicates,
        (None, "a row without an id " * 5),
    ]


def create_texts_df(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return create_df(spark, TEXTS_SCHEMA, records).repartition(3)


def with_conflicting_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*",
        *(lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]),
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *extra_columns: str
) -> None:
    table = result_df.toArrow()
    assert len(set(map(str.lower, table.column_names))) == table.num_columns
    assert all(
        set(table[name].to_pylist()) == {"mine"}
        for name in [*CONFLICTING_COLUMNS, *extra_columns]
    )


def count_duplicates_per_task(
    spark: SparkSession, operator: Callable[[DataFrame], DataFrame], column: str
) -> list[tuple]:
    """Run an operator on 3,000 texts, a third of them "one two three", with AQE and auto-broadcast joins disabled.

    Returns (partition ID, ``column`` value, row count) tuples for the duplicated text.
    """
    docs = spark.range(0, 3_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'one two three', concat('page', id)) AS text"
    )
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with sql_settings(spark, {**conf_overrides, SHUFFLE_PARTITIONS_KEY: "16"}):
        result_df = (
            operator(docs).select("text", spark_partition_id(), column).checkpoint()
        )
        return rows(
            result_df.groupBy(result_df.columns)
            .count()
            .filter("text = 'one two three'")
            .drop("text")
        )


def load_test_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet").to_pylist()


def load_test_texts(scale: str = "sf0.01") -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in load_test_table("documents", scale)]


def sort_nulls_first(records) -> list[tuple]:
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
