"""Tests for cached token counts, using the tokenizer libraries as the reference."""

import os
import random
from functools import partial

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm import corpus
from tests.support import get_data_dir, rows
from watchfloor.llm import token_counts as module
from watchfloor.llm.queries import token_counts
from watchfloor.llm.token_counts import TokenizerFile, count_tokens
from watchfloor.operators import busy_keys

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(name, texts):
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(
                    texts
                ),
            )
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    rng = random.Random(1)
    fragments = [" ", "  ", "\n", "\x0b", "\x1c", "\x85", "\xa0"]
    fragments += ["e", "́", "ΟΔΟΣ", "İ", "'s", "'", "ll", "12", "!?"]
    fragments += [
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "😀",
        "\x00",
        "word",
        "\u1100",
        "\u1161",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(500)]
    records = [
        *enumerate([*texts, " ".join(corpus.random_words(rng, 20_000))]),
        *corpus.edge_case_texts(1000),
    ]
    counts = reference_token_counts(name, [text for _, text in records])
    result_df = count_tokens(
        corpus.create_texts_df(spark, records),
        get_tokenizer_path(name),
        str(tmp_path),
        keep_text=True,
    )
    expected = corpus.sort_nulls_first(
        (*row, count) for row, count in zip(records, counts)
    )
    assert rows(result_df, "doc_id", "text", "n_tokens") == expected


def test_only_tokenizers_that_drop_whitespace_count_by_word():
    assert [
        TokenizerFile(get_tokenizer_path(name)).by_word
        for name in (WORD_BPE, BYTE_BPE, PIECE_BPE)
    ] == [True, False, False]


@pytest.mark.parametrize("few_misses", [0, 100])
def test_appends_only_distinct_cache_misses(spark, tmp_path, monkeypatch, few_misses):
    monkeypatch.setattr(module, "_FEW_MISSES", few_misses)
    cache_path = str(tmp_path / "cache")

    def run_and_get_cache_stats(texts, name=WORD_BPE):
        result_df = count_tokens(
            corpus.create_texts_df(spark, list(enumerate(texts))),
            get_tokenizer_path(name),
            cache_path,
        )
        _, counts, cache_hits = zip(
            *rows(result_df, "doc_id", "n_tokens", "was_cached")
        )
        assert list(counts) == reference_token_counts(name, texts)
        return list(cache_hits), spark.read.parquet(cache_path).count()

    assert run_and_get_cache_stats(["a b", " a\n b", "a b", "c"]) == ([False] * 4, 2)
    assert run_and_get_cache_stats(["a\tb", "d", "c"]) == ([True, False, True], 3)
    assert run_and_get_cache_stats(["c"], BYTE_BPE) == ([False], 4)
    spark.read.parquet(cache_path).write.parquet(
        cache_path, mode="append", partitionBy="tokenizer_digest"
    )
    assert run_and_get_cache_stats(["c", "d"]) == ([True, True], 8)


def test_duplicate_texts_are_spread_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(busy_keys, "BROADCAST_FILE_BYTES", 0)
    count_fn = partial(
        count_tokens,
        tokenizer_path=get_tokenizer_path(WORD_BPE),
        cache_path=str(tmp_path),
        keep_text=True,
    )
    _, n_tokens, duplicate_counts = zip(
        *corpus.count_duplicates_per_task(spark, count_fn, "n_tokens")
    )
    assert (
        set(n_tokens) == {3}
        and sum(duplicate_counts) == 1_000
        and max(duplicate_counts) < 600
    )


def test_handles_empty_input_and_conflicting_columns(spark, tmp_path):
    assert (
        count_tokens(
            corpus.create_texts_df(spark, []),
            get_tokenizer_path(WORD_BPE),
            str(tmp_path),
        ).count()
        == 0
    )
    docs_df = corpus.with_conflicting_columns(
        corpus.create_texts_df(spark, corpus.edge_case_texts(0)), "n_tokens", "content"
    )
    corpus.assert_conflicting_columns_preserved(
        count_tokens(docs_df, get_tokenizer_path(WORD_BPE), str(tmp_path)), "content"
    )


def test_query_matches_reference_tokenizer(spark):
    records = corpus.load_test_texts("sf0.001")
    counts = reference_token_counts(WORD_BPE, [text for _, text in records])
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(records, counts)
    ]
    assert rows(token_counts(spark, get_data_dir("sf0.001"))) == sorted(expected)
