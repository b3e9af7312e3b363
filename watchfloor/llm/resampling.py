"""Importance resampling towards a target distribution, using hashed word n-grams (Xie et al., NeurIPS 2023).

The corpus and the target are each scanned to count n-grams per bucket. A bucket's *gain* is the log ratio of its
smoothed target and corpus frequencies. A second corpus scan sums the gains for each document. Selecting the highest
sums after adding Gumbel noise samples documents without replacement, in proportion to their importance.

Tasks intern their n-grams batch by batch in an ``NGramHashTable``. The only state between scans is one value per
bucket, and only documents near or above the sampling cutoff are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    conv,
    desc,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    sha2,
    signum,
    substring,
    when,
)

from watchfloor.llm.frames import (
    pack_row,
    save_step,
    unpack_row,
    text_or_empty,
    with_struct_fields,
)
from watchfloor.llm.gram_checksums import NGramChecksums
from watchfloor.llm.gram_table import NGramHashTable
from watchfloor.llm.grams import WordBuffer
from watchfloor.llm.training import text_scorer
from watchfloor.llm.words import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    iter_text_chunks,
)
from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import with_global_row_number
from watchfloor.shipping import distribute_package

# Number of n-gram start positions (words) per batch, regardless of text length.
BATCH_WORDS = 5_000

# Gains, weights and scores are fixed-point natural logarithms (integer thousandths), so their sums are exact.
_MILLI = 1000

_WEIGHT_COLUMNS = ("n_words", "n_features", "weight")
_BINS_PER_DOUBLING = 32


@dataclass(frozen=True)
class HashedNGramFeatures:
    """Space-joined n-grams of 1 to ``longest`` words, each hashed into one of ``buckets`` buckets.

    A to Z are lowercased, and every non-alphanumeric ASCII character is a word delimiter.
    """

    longest: int = 3
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or self.buckets < 1:
            raise ValueError("longest and buckets must be at least 1")

    def count(self, docs: DataFrame) -> list[int]:
        """Count the features in each bucket across all texts."""
        distribute_package(docs.sparkSession)
        partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
            self._count_in_task, "bucket long, count long"
        )
        totals = dict(partial_counts.groupBy("bucket").sum("count").collect())
        return [totals.get(bucket, 0) for bucket in range(self.buckets)]

    def tables(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[NGramHashTable, np.ndarray]]:
        """Yield each batch's hash table and the index of the text that each n-gram belongs to."""
        word_buffer = WordBuffer(words, NOT_SPACE_OR_PUNCTUATION)
        checksums = NGramChecksums(*words.vocabulary)
        for start in range(0, len(words), BATCH_WORDS):
            ngrams = word_buffer.grams(
                start, min(start + BATCH_WORDS, len(words)), self.longest
            )
            table = NGramHashTable(
                ngrams, lambda starts, widths: checksums(starts, widths) % self.buckets
            )
            yield table, words.text_numbers[ngrams.first]

    def _count_in_task(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(self.buckets, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"]):
                for table, _ in self.tables(_words(texts)):
                    np.add.at(
                        counts, table.buckets[table.taken], table.counts[table.taken]
                    )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": counts[nonempty_buckets]}
        )


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios (``gains``), positive where a bucket is more frequent in the target than in the corpus."""

    features: HashedNGramFeatures
    gains: np.ndarray

    def weigh(self, texts: list[bytes]) -> pa.Array:
        words = _words(texts)
        feature_counts, weights = np.zeros((2, len(texts)), np.int64)
        for table, text_indices in self.features.tables(words):
            np.add.at(weights, text_indices, self.gains[table.buckets[table.slots]])
            feature_counts += np.bincount(text_indices, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [words.counts, feature_counts, weights], _WEIGHT_COLUMNS
        )


def fit_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNGramFeatures = HashedNGramFeatures(),
) -> ImportanceModel:
    """Fit a model on the corpus and target ``text`` columns. Either input may be empty; duplicate rows all count."""
    corpus_counts = features.count(docs)
    target_counts = features.count(target)
    corpus_total, target_total = (
        float(sum(counts) + features.buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (n_target + 1) * corpus_total / ((n_corpus + 1) * target_total)
        for n_corpus, n_target in zip(corpus_counts, target_counts)
    )
    return ImportanceModel(
        features,
        np.array([math.floor(_MILLI * math.log(ratio)) for ratio in ratios], np.int64),
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the sum of feature gains). All are 0 for a null or empty text."""
    return with_struct_fields(
        docs,
        text_scorer(
            docs, model.weigh, ", ".join(f"{name} long" for name in _WEIGHT_COLUMNS)
        ),
        _WEIGHT_COLUMNS,
    )


def rank_by_importance(
    docs: DataFrame,
    model: ImportanceModel,
    share: float = 0.05,
    min_words: int = 20,
    seed: int = 42,
    keep_text: bool = False,
) -> DataFrame:
    """Apply ``compute_importance_weights`` and add a noisy ``score`` and a one-based ``rank`` (null if not sampled).

    Samples the top-scoring ``share`` of documents with at least ``min_words`` words, rounded down. Ties go to the
    smaller ``doc_id``. Noise depends only on ``seed`` and the id; a null id is hashed as an empty string and loses ties.
    Duplicate rows count separately and get consecutive ranks. The result includes ``text`` only if ``keep_text`` is set.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    added_cols = [*_WEIGHT_COLUMNS, "score", "rank"]
    excluded_cols = added_cols if keep_text else [*added_cols, "text"]
    weighted = compute_importance_weights(
        docs.select("doc_id", "text", pack_row(docs, without=excluded_cols)), model
    ).drop("text")
    # A unique row id lets the sort split rows with the same score and doc_id across partitions, avoiding skew.
    sort_cols = {
        "score": col("weight") + _gumbel_noise(seed),
        "number": monotonically_increasing_id(),
    }
    scored = save_step(weighted.withColumns(sort_cols))

    is_eligible = col("n_words") >= min_words
    sample_size, cutoff = _get_sample_size_and_cutoff(
        scored.filter(is_eligible), Fraction(share).limit_denominator(10**9)
    )
    is_candidate = is_eligible & (col("score") >= cutoff)
    ordered = scored.filter(is_candidate).orderBy(
        desc("score"), asc_nulls_last("doc_id"), "number"
    )
    ranked = with_global_row_number(ordered, "rank", save_step).withColumn(
        "rank", when(col("rank") <= sample_size, col("rank"))
    )
    return stack([ranked, scored.filter(~is_candidate)]).select(
        *unpack_row(docs, without=excluded_cols), *added_cols
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNGramFeatures = HashedNGramFeatures(),
    **sampling_options,
) -> DataFrame:
    """Return the sampled documents, unchanged. ``sampling_options`` accepts ``share``, ``min_words`` and ``seed``."""
    packed = docs.select("doc_id", "text", pack_row(docs))
    ranked = rank_by_importance(
        packed, fit_importance(docs, target, features), **sampling_options
    )
    return ranked.filter(col("rank").isNotNull()).select(*unpack_row(docs))


def _words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_SPACE_OR_PUNCTUATION, lower=True)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-_MILLI * log(-log(uniform)))


def _get_sample_size_and_cutoff(
    eligible: DataFrame, share: Fraction
) -> tuple[int, int]:
    """Return the sample size and a lower bound on sampled scores, using a histogram of at most about 4,000 bins."""
    score = col("score")
    score_bin = signum(score) * floor(_BINS_PER_DOUBLING * log2(F.abs(score) + 1))
    histogram = (
        eligible.groupBy(score_bin.alias("band"))
        .agg(F.min(score), F.count("*"))
        .drop("band")
        .collect()
    )
    sample_size = remaining = math.floor(share * sum(count for _, count in histogram))
    for min_score, count in sorted(histogram, reverse=True):
        remaining -= count
        if remaining <= 0:
            return sample_size, min_score
    return 0, 0
