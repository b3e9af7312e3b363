"""Test importance resampling against a pure-Python reference that counts every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm import corpus
from tests.support import get_data_dir, rows
from watchfloor.llm import resampling
from watchfloor.llm.gram_table import NGramHashTable
from watchfloor.llm.grams import WordBuffer
from watchfloor.llm.queries import importance_draw
from watchfloor.llm.resampling import (
    HashedNGramFeatures,
    ImportanceModel,
    fit_importance,
    rank_by_importance,
    resample,
)
from watchfloor.llm.words import NOT_SPACE, TokenizedTexts

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def hash_ngrams_to_buckets(text, max_ngram_size, num_buckets):
    words = split_words(text)
    ngrams = (
        " ".join(ngram)
        for width in range(1, max_ngram_size + 1)
        for ngram in corpus.sliding_windows(words, width)
    )
    return [zlib.crc32(ngram.encode()) % num_buckets for ngram in ngrams]


def brute_force(
    records,
    target_texts,
    max_ngram_size=3,
    num_buckets=10_000,
    share=Fraction(5, 100),
    min_words=20,
    seed=42,
):
    features = [
        hash_ngrams_to_buckets(text, max_ngram_size, num_buckets) for _, text in records
    ]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(
        bucket
        for text in target_texts
        for bucket in hash_ngrams_to_buckets(text, max_ngram_size, num_buckets)
    )
    corpus_total = corpus_counts.total() + num_buckets
    target_total = target_counts.total() + num_buckets
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in corpus_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, eligible = [], []
    for (doc_id, text), doc_features in zip(records, features):
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in doc_features)
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        results.append([doc_id, len(doc_features), weight, score, None])
        if len(split_words(text)) >= min_words:
            eligible.append(results[-1])
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: math.floor(share * len(eligible))], 1):
        row[4] = rank
    return corpus.sort_nulls_first(map(tuple, results))


def build_ngrams(words):
    """Return the n-grams of words joined by random whitespace, and a function that encodes selected n-grams as bytes."""
    text = corpus.join_with_random_whitespace(random.Random(0), words).encode()

    def encode_ngrams(starts, widths):
        return [
            " ".join(words[start : start + width]).encode()
            for start, width in zip(starts, widths)
        ]

    return (
        WordBuffer(TokenizedTexts([text]), NOT_SPACE).grams(0, len(words), longest=3),
        encode_ngrams,
    )


def test_keys_are_chained_xxhash64_at_every_length():
    def hash_ngram(ngram):
        key, *remaining_hashes = map(xxh64_intdigest, ngram.split())
        for word_hash in remaining_hashes:
            key = xxh64_intdigest(word_hash.to_bytes(8, "little"), seed=key)
        return key

    ngrams, encode_ngrams = build_ngrams(
        [random.Random(n).randbytes(50).hex()[: n % 100 + 1] for n in range(500)]
    )
    assert ngrams.keys.tolist() == list(
        map(hash_ngram, encode_ngrams(ngrams.first, ngrams.widths))
    )


@pytest.mark.parametrize("lost_bits", [0, 2**64 - 8, 2**64 - 1])
def test_table_has_one_slot_per_distinct_ngram_despite_hash_collisions(lost_bits):
    one_byte_variants = ["x" * i + "y" + "x" * (24 - i) for i in range(25)]
    ngrams, encode_ngrams = build_ngrams(
        (
            corpus.random_words(random.Random(1), 200, 60)
            + one_byte_variants
            + ["a", "a\0"]
        )
        * 3
    )
    colliding_ngrams = replace(ngrams, keys=ngrams.keys | np.uint64(lost_bits))
    table = NGramHashTable(
        colliding_ngrams,
        lambda *args: [zlib.crc32(ngram) % 97 for ngram in encode_ngrams(*args)],
    )
    texts = encode_ngrams(ngrams.first, ngrams.widths)
    counts = Counter(texts)
    assert len(table.taken) == len(counts) == len(set(zip(texts, table.slots)))
    assert table.counts[table.slots].tolist() == [counts[ngram] for ngram in texts]
    assert table.buckets[table.slots].tolist() == [
        zlib.crc32(ngram) % 97 for ngram in texts
    ]


@pytest.mark.parametrize("batch_words", [1, 2, 7, 10_000])
def test_ngrams_span_batches_but_not_documents(monkeypatch, batch_words):
    monkeypatch.setattr(resampling, "BATCH_WORDS", batch_words)
    texts = [
        "",
        "One",
        "one, TWO",
        "...",
        "É é_x9 " * 9,
        "a b c d e",
        "",
        " ".join("x" * n for n in range(120, 135)),
    ]
    model = ImportanceModel(
        HashedNGramFeatures(longest=4, buckets=1_000), gains=np.arange(1_000) - 500
    )
    expected = [
        (len(split_words(text)), hash_ngrams_to_buckets(text, 4, 1_000))
        for text in texts
    ]
    assert [
        tuple(row.values())
        for row in model.weigh([text.encode() for text in texts]).to_pylist()
    ] == [
        (num_words, len(features), sum(features) - 500 * len(features))
        for num_words, features in expected
    ]


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_ranks_match_brute_force_on_edge_case_rows(spark, share):
    rng = random.Random(2)
    texts = [
        corpus.join_with_random_whitespace(
            rng, corpus.random_words(rng, rng.randrange(40), 60)
        )
        for _ in range(150)
    ]
    records = [
        *enumerate(texts, -5),
        (999, " ".join(corpus.random_words(rng, 60_000))),
        *corpus.edge_case_texts(1000),
    ]
    records += [(2000, texts[0] + " a crowd of equal rows")] * 80
    docs = corpus.create_texts_df(spark, records)
    target_df = corpus.create_texts_df(spark, [*enumerate(texts[:30]), (0, None)])
    model = fit_importance(docs, target_df, HashedNGramFeatures(longest=2, buckets=64))
    ranked_df = rank_by_importance(docs, model, share=share, min_words=5, seed=7)
    assert rows(ranked_df, *RESULT_COLUMNS) == brute_force(
        records, texts[:30], 2, 64, Fraction(str(share)), min_words=5, seed=7
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    records = [(doc_id, "word") for doc_id in range(3_000)]
    docs = corpus.create_texts_df(spark, records)
    expected = brute_force(records, [], share=Fraction(1, 2), min_words=1)
    assert len({score for *_, score, rank in expected if rank}) < 1_400
    assert (
        rows(
            rank_by_importance(
                docs, fit_importance(docs, docs.limit(0)), 0.5, min_words=1
            ),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_resample_selects_documents_similar_to_target_and_preserves_columns(spark):
    rng = random.Random(3)
    texts = [
        " ".join(corpus.random_words(rng, 30, vocabulary=20 if n % 10 == 0 else 5_000))
        for n in range(300)
    ]
    docs = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, list(enumerate(texts[:100]))), "rank", "number"
    )
    target_df = corpus.create_texts_df(spark, list(enumerate(texts[100::10])))
    sampled_df = resample(docs, target_df, share=0.1)
    assert (
        sampled_df.columns == docs.columns
        and rows(sampled_df, "doc_id", "text") == list(enumerate(texts))[:100:10]
    )
    corpus.assert_conflicting_columns_preserved(sampled_df, "rank", "number")
    assert resample(docs.limit(0), target_df).count() == 0


def test_report_matches_brute_force(spark):
    target_texts = [item["text"] for item in corpus.load_test_table("benchmark")]
    assert rows(importance_draw(spark, get_data_dir("sf0.01"))) == brute_force(
        corpus.load_test_texts(), target_texts
    )
