"""Predefined reports over a directory containing the ``documents``, ``benchmark`` and ``labels`` tables.

Each report applies one operator to all documents and returns one narrow row per document. Long values are replaced
by digests so that results are cheap to store and compare across runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from watchfloor.llm.decontamination import find_contamination
from watchfloor.llm.exact_dedup import find_exact_duplicates
from watchfloor.llm.frames import save_step, normalise_whitespace, text_or_empty
from watchfloor.llm.jaccard import JaccardJoin
from watchfloor.llm.language import identify_language, train_language_model
from watchfloor.llm.line_dedup import remove_repeated_lines
from watchfloor.llm.mixing import SourceMix
from watchfloor.llm.periodic_runs import find_periodic_runs, most_repeated_run
from watchfloor.llm.resampling import (
    HashedNGramFeatures,
    fit_importance,
    rank_by_importance,
)
from watchfloor.llm.secrets import PATTERN_KINDS, scan_secrets
from watchfloor.llm.sharding import assign_shards
from watchfloor.llm.substring_dedup import remove_repeated_passages
from watchfloor.llm.token_counts import count_tokens
from watchfloor.llm.toxicity import score_toxicity, train_from_labels
from watchfloor.llm.training import in_fold
from watchfloor.sources.tables import get_table_path
from watchfloor.sources.workspace import create_scratch_dir


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document, with round-robin source weights 5, 2, 1 and a budget of 150% of all words."""
    mix = SourceMix(
        read_corpus_table(spark, data_dir),
        weights=(5, 2, 1),
        budget_share=1.5,
        max_epochs=2,
    )
    return mix.decisions().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts by kind and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        size(filter_by_kind("random")).cast("long").alias("n_random"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which benchmark items match."""
    contamination = find_contamination(
        _read_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_path: str | None = None,
    cache_path: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a context length of ``limit`` tokens.

    The tokenizer defaults to ``$TOKENIZER_DIR/word_bpe_49k.json``, and the cache to a new scratch directory.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("long")
    )
    with_counts = count_tokens(
        docs, tokenizer_path, cache_path or create_scratch_dir(spark, "token-counts")
    )
    return with_counts.select(
        "doc_id", "n_bytes", "n_tokens", (col("n_tokens") > limit).alias("over_limit")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy: the document with the same text and the largest id."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The texts and labels of one fold in five are held out from training."""
    docs = _read_texts(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_from_labels(
        docs.filter(~held_out),
        read_corpus_table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= 0.5).cast("int")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed for matching 13-grams in earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=13)
    digest = sha2(normalise_whitespace(col("kept_text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards with equal row counts, clustered by language, source and size.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard would move every boundary.
    """
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    sharded = assign_shards(
        save_step(metadata),
        ["lang", "source", "size"],
        shards=16,
        ties=["text_crc32", "doc_id"],
    )
    constants = {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    return sharded.withColumns(constants).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fold in three is held out from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using a Jaccard threshold of 0.85 on four-word shingles."""
    join = JaccardJoin(_read_texts(spark, data_dir), width=4, threshold=0.85)
    return join.components().select("doc_id", "n_shingles", "component_id", "kept")


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's importance weight against the benchmark, and its rank if it is in the 5% sample."""
    docs = _read_texts(spark, data_dir)
    target = read_corpus_table(spark, data_dir, "benchmark")
    model = fit_importance(docs, target, HashedNGramFeatures(longest=3, buckets=10_000))
    ranked = rank_by_importance(docs, model, share=0.05, min_words=20, seed=42)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count and most repeated run, with digests of all runs and of the remaining words."""
    runs = col("runs")
    with_runs = find_periodic_runs(
        docs.select("doc_id", "text"), min_repeats=4, min_words=6
    )
    formatted_runs = transform(
        runs,
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    return with_runs.withColumn("top", most_repeated_run(runs)).select(
        "doc_id",
        size(runs).cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        sha2(normalise_whitespace(coalesce("collapsed_text", lit(""))), 256).alias(
            "collapsed_sha256"
        ),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines removed for appearing in five or more documents, and hash the remaining lines."""
    deduplicated = remove_repeated_lines(
        _read_texts(spark, data_dir), min_length=40, min_documents=5
    )
    digest = sha2(coalesce("kept_text", lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")
