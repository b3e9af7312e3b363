"""Build training shards from raw documents: language filtering, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. A stage processes the full output of the previous stage and preserves its columns, including any
extra ones; the last stage also adds columns. All stages accept empty input. This module is part of ``watchfloor.llm``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, octet_length, xxhash64

from watchfloor.llm.decontamination import decontaminate
from watchfloor.llm.frames import save_step, text_or_empty
from watchfloor.llm.jaccard import drop_near_duplicates
from watchfloor.llm.language import filter_by_language_score, train_language_model
from watchfloor.llm.mixing import SourceMix
from watchfloor.llm.queries import read_corpus_table
from watchfloor.llm.sharding import assign_shards, write_shards
from watchfloor.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep the documents that meet the score threshold.

    The threshold is low enough to accept very short and bilingual texts. Null texts and texts without letters are
    dropped. A null ``lang`` does not drop a row; it is filled with the predicted language unless all labels are null.
    Duplicate rows get the same result. Very long texts are scored in full and do not displace other texts from the
    training sample.
    """
    return filter_by_language_score(
        docs, train_language_model(docs), min_score=0.35, fill=True
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each connected component, using a Jaccard threshold of 0.8 on five-word shingles.

    Duplicate rows are reduced to one. Texts without words never match and are all kept. Long texts are compared in
    full.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    The text around a leaked question often contains its answer, so the whole document is dropped regardless of length.
    Null texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontaminate(
        docs,
        read_corpus_table(spark, sf_dir, "benchmark"),
        max_hit_share=0.0,
        window=10,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to 150% of its word count, assigning sources the weights 5, 2, 1 in turn.

    Each document is sampled at most twice. The null source sorts last, and texts without words are dropped. Duplicate
    rows are selected or skipped together. Texts are never truncated, so a source may miss its target by the length of
    a very long document.
    """
    return SourceMix(
        docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2
    ).documents()


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` for 16 shards clustered by language, source and size.

    Every row gets its own slot regardless of length, and nulls sort first. Similar documents, including duplicates,
    get adjacent slots, so a trainer should read each shard by ``read_order``, a deterministic shuffle of its slots.
    Input columns with any of these four names are overwritten.
    """
    text_bytes = octet_length(text_or_empty())
    tiebreakers = [crc32(text_or_empty()), "doc_id"]
    sharded_df = assign_shards(
        docs, ["lang", "source", text_bytes], 16, ties=tiebreakers, row_bytes=text_bytes
    )
    return sharded_df.withColumn("read_order", xxhash64("shard", "slot"))


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written as Parquet to the shared directory and read back."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = save_step(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one subfolder for each shard"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_shards(run(spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
