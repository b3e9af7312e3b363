"""Token counting with a cache keyed by content digest, so each text is encoded only once per tokenizer.

The cache is an append-only Parquet table of ``content_digest`` and ``n_tokens``, partitioned by ``tokenizer_digest``.
Interrupted, retried or concurrent runs leave duplicate rows at worst, which are harmless.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import cached_property
from importlib.metadata import version
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
)
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from watchfloor.llm.frames import (
    pack_row,
    save_step,
    normalise_whitespace,
    unpack_row,
    text_or_empty,
)
from watchfloor.llm.words import TokenizedTexts, lengths_to_offsets, iter_text_chunks
from watchfloor.operators.busy_keys import salted_join
from watchfloor.operators.frames import no_broadcast
from watchfloor.shipping import distribute_package
from watchfloor.sources.files import make_directory

_CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"
_OUTPUT_COLUMNS = ("n_tokens", "was_cached")

# Maximum number of cache misses to broadcast (about 1 MB of digests).
_FEW_MISSES = 20_000

# These limits keep each worker's word cache under 200 MB.
_MAX_CACHED_WORDS = 1_250_000
_MAX_CACHED_WORD_BYTES = 48
_WORD_CHUNK_BYTES = 4 * 2**20

# Normalizers that never cross whitespace boundaries, and pre-tokenizers that also discard whitespace.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "NFKC"},
    {"type": "NFKD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

TokenCountFn = Callable[[list[bytes]], np.ndarray]


class TokenizerFile:
    """A ``tokenizers`` file (.json) or a SentencePiece model (.model), loaded on the driver.

    ``digest`` depends on the file contents and the library version. ``by_word`` is true if the tokenizer ignores
    whitespace, so a text's token count is the sum of its per-word counts.
    """

    def __init__(self, path: str):
        self.library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if self.library is None:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        self.content = Path(path).read_bytes()
        self.by_word = self.library == "tokenizers" and _is_whitespace_insensitive(
            json.loads(self.content)
        )
        header = f"{self.library} {version(self.library)} {self.by_word}\n".encode()
        self.digest = hashlib.sha256(header + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Normalise whitespace if it cannot affect the token count."""
        return normalise_whitespace(text) if self.by_word else text

    @cached_property
    def counter(self) -> TokenCountFn:
        """A function that counts tokens in UTF-8 texts, without added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            processor = SentencePieceProcessor(model_proto=self.content)
            return _make_per_text_counter(lambda text: len(processor.encode(text)))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        count = _make_per_text_counter(
            lambda text: len(tokenizer.encode(text, add_special_tokens=False))
        )
        return _make_word_caching_counter(count) if self.by_word else count


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache_path: str, keep_text: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``was_cached``, which is true if the count was cached before this call.

    Each distinct uncached text is encoded once, and its count is appended to the cache before this function returns.
    Null and empty texts have 0 tokens, and ``doc_id`` is not used. ``text`` is dropped unless ``keep_text`` is set,
    which costs an extra shuffle of the text. The join is salted to spread heavily duplicated texts across tasks.
    """
    spark = docs.sparkSession
    tokenizer = TokenizerFile(tokenizer_path)
    distribute_package(spark)
    make_directory(spark, cache_path)
    cache = (
        spark.read.schema(_CACHE_SCHEMA)
        .parquet(cache_path)
        .filter(col("tokenizer_digest") == tokenizer.digest)
    )
    cached_counts = cache.groupBy("content_digest").agg(
        F.min("n_tokens").alias("n_tokens")
    )

    content = tokenizer.normalised(text_or_empty())
    dropped_cols = [] if keep_text else ["text"]
    row_id = monotonically_increasing_id().alias("number")
    rows = save_step(
        docs.select(pack_row(docs, dropped_cols), _content_digest(content), row_id)
    )
    cache_lookup = save_step(
        rows.select("content_digest")
        .distinct()
        .join(cached_counts, "content_digest", "left")
    )
    counts = cache_lookup.dropna().withColumn("was_cached", lit(True))

    misses = cache_lookup.filter(col("n_tokens").isNull()).select("content_digest")
    if num_misses := misses.count():
        contents = docs.select(content.alias("content")).select(
            "content", _content_digest(col("content"))
        )
        new_counts = save_step(
            _count_content_tokens(
                _select_uncached_contents(contents, misses, num_misses), tokenizer
            )
        )
        cache_entries = new_counts.withColumn("tokenizer_digest", lit(tokenizer.digest))
        cache_entries.write.parquet(
            cache_path, mode="append", partitionBy="tokenizer_digest"
        )
        counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
    joined = salted_join(rows, counts, "content_digest", "number", "left")
    return joined.select(
        *unpack_row(docs, [*dropped_cols, *_OUTPUT_COLUMNS]), *_OUTPUT_COLUMNS
    )


def _content_digest(content: Column) -> Column:
    """Return the SHA-256 digest as a non-nullable column, so joins don't recompute it for a null check."""
    return coalesce(unhex(sha2(content, 256)), lit(b"")).alias("content_digest")


def _select_uncached_contents(
    contents: DataFrame, misses: DataFrame, num_misses: int
) -> DataFrame:
    """Return the distinct contents that are missing from the cache.

    A small set of misses is broadcast to filter the scan, so a warm cache avoids shuffling the cached texts.
    Otherwise the deduplication and the join share one shuffle.
    """
    if num_misses <= _FEW_MISSES:
        return contents.join(
            broadcast(misses), "content_digest", "left_semi"
        ).dropDuplicates(["content_digest"])
    return contents.dropDuplicates(["content_digest"]).join(
        no_broadcast(misses), "content_digest", "left_semi"
    )


def _count_content_tokens(contents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    broadcast_tokenizer = contents.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            count = broadcast_tokenizer.value.counter
            counts = np.concatenate(
                [
                    count(texts)
                    for texts in iter_text_chunks(batch["content"], _WORD_CHUNK_BYTES)
                ]
            )
            yield pa.record_batch(
                {"content_digest": batch["content_digest"], "n_tokens": counts}
            )

    return contents.mapInArrow(
        count_batch_tokens, "content_digest binary, n_tokens long"
    )


def _make_per_text_counter(count_text_tokens: Callable[[str], int]) -> TokenCountFn:
    return lambda texts: np.array(
        [count_text_tokens(text.decode(errors="replace")) for text in texts], np.int64
    )


def _make_word_caching_counter(count: TokenCountFn) -> TokenCountFn:
    """Return a counter that sums each text's per-word token counts, memoising them in a bounded cache."""
    word_cache: dict[bytes, int] = {}

    def count_by_word(texts: list[bytes]) -> np.ndarray:
        if len(word_cache) > _MAX_CACHED_WORDS:
            word_cache.clear()
        words = TokenizedTexts(texts)
        distinct_words, word_ids = words.vocabulary
        vocabulary = distinct_words.to_pylist()
        token_counts = np.fromiter(
            map(word_cache.get, vocabulary, repeat(-1)), np.int64, len(vocabulary)
        )
        is_miss = token_counts < 0
        uncached_words = distinct_words.filter(is_miss).to_pylist()
        token_counts[is_miss] = count(uncached_words)
        word_cache.update(
            entry
            for entry in zip(uncached_words, token_counts[is_miss].tolist())
            if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
        )
        return np.diff(lengths_to_offsets(token_counts[word_ids])[words.bounds])

    return count_by_word


def _is_whitespace_insensitive(spec: dict) -> bool:
    def get_steps(stage: dict | None, sequence_key: str) -> list[dict]:
        return stage.get(sequence_key, [stage]) if stage else []

    def is_plain_byte_mapping(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    splitter, *remaining_steps = get_steps(
        spec.get("pre_tokenizer"), "pretokenizers"
    ) or [None]
    return (
        splitter in _WORD_SPLITTERS
        and all(map(is_plain_byte_mapping, remaining_steps))
        and all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps(spec.get("normalizer"), "normalizers")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec.get("added_tokens", [])
        )
    )
