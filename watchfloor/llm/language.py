"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted on the executors, over all labelled documents. The weights are fitted on a bounded
sample by follow-the-regularised-leader (FTRL) with elastic-net penalties (McMahan et al., KDD 2013), which leaves most
of them at zero. Temperature scaling on a holdout set then calibrates the scores as probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from watchfloor.llm.frames import pack_row, unpack_row, with_struct_fields
from watchfloor.llm.training import (
    MAX_SCORED_BYTES,
    SparseRows,
    bounded_sample,
    text_scorer,
)
from watchfloor.llm.words import iter_text_chunks, unique_counts
from watchfloor.shipping import distribute_package

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_STRETCH = 2**18
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_CALIBRATION_SHARE = 5
_BATCH_ROWS = 32
_SMOOTHING = 0.1

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has one row per hashed n-gram in ``features`` and one column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: SparseRows) -> np.ndarray:
        return (
            _reindex_features(vectors, self._places).times(self.weights)
            / self.temperature
        )

    def predict(self, texts: list[bytes]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            normalised = _normalise_texts(texts)
            probabilities = _softmax(
                self.logits(_tf_idf(_count_ngrams(normalised), self.idf))
            )
            has_letter = pc.match_substring_regex(
                pa.array(normalised), r"\pL"
            ).to_numpy(zero_copy_only=False)
            labels[has_letter] = np.array(self.languages, object)[
                probabilities.argmax(axis=1)[has_letter]
            ]
            scores[has_letter] = probabilities.max(axis=1)[has_letter]
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )

    @cached_property
    def _places(self) -> np.ndarray:
        return _build_feature_index(self.features)


def train_language_model(
    docs: DataFrame,
    sample_rows: int = 4_000,
    sample_bytes: int = 16 * 2**20,
    l1: float = 0.02,
    l2: float = 0.1,
    learning_rate: float = 0.5,
    epochs: int = 3,
    most_weights: int = 2**24,
) -> LanguageModel:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Weights are fitted on at most ``sample_rows`` distinct texts and about ``sample_bytes``, split evenly across any
    number of languages, but with at least one text each. Each language gets a weight for every n-gram in the sample.
    If the total would exceed ``most_weights`` (only possible above 64 languages by default), only the most frequent
    n-grams are used. With no eligible documents, the model has no languages and always predicts ``und``.
    """
    distribute_package(docs.sparkSession)
    labelled = docs.select(col("lang").cast("string").alias("label"), "text")
    labelled = labelled.filter(col("label").isNotNull() & _has_letter())
    label_counts = dict(labelled.groupBy("label").count().collect())
    if not label_counts:
        return LanguageModel([], np.empty(0), np.empty(0, np.int64), np.empty((0, 0)))
    languages = sorted(label_counts)
    idf = _inverse_document_frequencies(labelled, sum(label_counts.values()))

    sample = bounded_sample(
        labelled, max(sample_rows // len(languages), 1), sample_bytes // len(languages)
    )
    chunks = iter_text_chunks(sample["text"].combine_chunks(), MAX_SCORED_BYTES)
    vectors = SparseRows.stack(
        [_tf_idf(_count_ngrams(_normalise_texts(texts)), idf) for texts in chunks]
    )
    class_ids = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
    is_holdout = np.zeros(len(class_ids), np.bool_)
    for class_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(class_ids == class_id)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True

    observed, doc_freqs = unique_counts(vectors.columns)
    features = np.sort(
        observed[
            np.argsort(-doc_freqs, kind="stable")[
                : max(most_weights // len(languages), 1)
            ]
        ]
    )
    reindexed = _reindex_features(vectors, _build_feature_index(features))
    optimiser = _FtrlOptimiser(len(features), len(languages), l1, l2, learning_rate)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        train_indices = rng.permutation(np.flatnonzero(~is_holdout))
        for start in range(0, len(train_indices), _BATCH_ROWS):
            batch = train_indices[start : start + _BATCH_ROWS]
            optimiser.learn(reindexed.take(batch), class_ids[batch])
    nonzero_indices, weights = optimiser.nonzero_weights()
    model = LanguageModel(languages, idf, features[nonzero_indices], weights)
    holdout = np.flatnonzero(is_holdout)
    return replace(
        model,
        temperature=_fit_temperature(
            model.logits(vectors.take(holdout)), class_ids[holdout]
        ),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, using only ``text``.

    Texts that are null or have no letters get ``und`` and 0. Ties go to the first language in code point order.
    """
    return with_struct_fields(
        docs,
        text_scorer(docs, model.predict, "lang_pred string, score double"),
        ["lang_pred", "score"],
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5, fill: bool = False
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``.

    Rows are unchanged unless ``fill`` is set, which replaces a null ``lang`` with the prediction. A model with no
    languages drops only the texts that have no letters.
    """
    if not model.languages:
        return docs.filter(_has_letter())
    scored_df = identify_language(docs.select(pack_row(docs), "text"), model)
    filtered_df = scored_df.filter((col("score") > 0) & (col("score") >= min_score))
    if fill:
        predicted = col("lang_pred").cast(docs.select("lang").schema[0].dataType)
        filtered_df = filtered_df.withColumn(
            "row", col("row").withField("lang", coalesce("row.lang", predicted))
        )
    return filtered_df.select(*unpack_row(docs))


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _build_feature_index(features: np.ndarray) -> np.ndarray:
    feature_index = np.full(_NUM_FEATURES, -1, np.int32)
    feature_index[features] = np.arange(len(features))
    return feature_index


def _reindex_features(vectors: SparseRows, feature_index: np.ndarray) -> SparseRows:
    columns = feature_index[vectors.columns]
    return SparseRows(vectors.lengths, columns, vectors.values).only(columns >= 0)


class _FtrlOptimiser:
    """FTRL-Proximal optimiser for the softmax loss. Each step updates only the features present in its batch."""

    def __init__(
        self,
        num_features: int,
        num_classes: int,
        l1: float,
        l2: float,
        learning_rate: float,
    ):
        self._l1 = l1
        self._l2 = l2
        self._rate = learning_rate
        self._pulls = np.zeros((num_features, num_classes), np.float32)
        self._squares = np.zeros((num_features, num_classes), np.float32)

    def learn(self, batch: SparseRows, class_ids: np.ndarray) -> None:
        features, inverse = np.unique(batch.columns, return_inverse=True)
        weights = self._weights(features)
        errors = _softmax(
            SparseRows(batch.lengths, inverse, batch.values).times(weights)
        )
        errors[np.arange(len(batch)), class_ids] -= 1
        gradient = np.stack(
            [
                np.bincount(inverse, error[batch.rows] * batch.values)
                for error in errors.T
            ],
            axis=1,
        )
        old_sum_sq = self._squares[features]
        new_sum_sq = old_sum_sq + gradient**2
        self._pulls[features] += (
            gradient
            - (np.sqrt(new_sum_sq) - np.sqrt(old_sum_sq)) / self._rate * weights
        )
        self._squares[features] = new_sum_sq

    def nonzero_weights(self) -> tuple[np.ndarray, np.ndarray]:
        features = np.flatnonzero((np.abs(self._pulls) > self._l1).any(axis=1))
        return features, self._weights(features)

    def _weights(self, features: np.ndarray) -> np.ndarray:
        linear_terms = self._pulls[features]
        soft_thresholded = np.sign(linear_terms) * np.maximum(
            np.abs(linear_terms) - self._l1, 0
        )
        return -soft_thresholded / (
            (_SMOOTHING + np.sqrt(self._squares[features])) / self._rate + self._l2
        )


def _fit_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    """Find the temperature that minimises log loss. Platt's label smoothing keeps it finite at perfect accuracy."""
    num_rows, num_classes = logits.shape
    if not num_rows:
        return 1.0
    targets = np.full(logits.shape, 1 / (num_rows + num_classes))
    targets[np.arange(num_rows), class_ids] *= num_rows + 1
    candidates = np.geomspace(0.05, 20, 121)
    losses = [
        -(targets * np.log(_softmax(logits / candidate) + 1e-300)).sum()
        for candidate in candidates
    ]
    return float(candidates[np.argmin(losses)])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _inverse_document_frequencies(labelled: DataFrame, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for texts in iter_text_chunks(batch["text"], MAX_SCORED_BYTES):
                np.add.at(doc_counts, _count_ngrams(_normalise_texts(texts)).columns, 1)
        observed = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": observed, "holders": doc_counts[observed]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def _normalise_texts(texts: list[bytes]) -> list[str]:
    """Lowercase and pad texts, replacing ASCII non-letters with spaces because they carry no language signal."""
    return [
        f" {text.translate(_LETTERS_ONLY_TABLE).decode(errors='replace').lower()} "
        for text in texts
    ]


def _count_ngrams(texts: list[str]) -> SparseRows:
    """Count the occurrences of each hashed n-gram per text. Very long texts are processed in chunks."""
    joined = "".join(texts)
    ends = np.cumsum([len(text) for text in texts])
    keys, counts = unique_counts(_ngram_keys(joined, ends, 0))
    for start in range(_STRETCH, len(joined), _STRETCH):
        chunk_keys, chunk_counts = unique_counts(_ngram_keys(joined, ends, start))
        keys, inverse = np.unique(
            np.concatenate([keys, chunk_keys]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, chunk_counts]))
    lengths = np.bincount(keys >> _FEATURE_BITS, minlength=len(texts))
    return SparseRows(lengths, keys & (_NUM_FEATURES - 1), counts.astype(np.float32))


def _ngram_keys(joined: str, ends: np.ndarray, start: int) -> np.ndarray:
    """Pack the text index and hash of each n-gram starting in this chunk. Batches have few enough texts for 32 bits."""
    code_points = np.frombuffer(
        joined[start : start + _STRETCH + _MAX_NGRAM_LENGTH].encode("utf-32-le"),
        np.uint32,
    )
    lengths = np.diff(np.clip(ends - start, 0, len(code_points)), prepend=0)
    text_bits = np.repeat(
        np.arange(len(ends), dtype=np.uint32) << _FEATURE_BITS, lengths
    )
    keys = []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            (hashes[:-1] >> 7) + hashes[:-1] + code_points[offset:]
        ) * _HASH_MULTIPLIER
        is_valid = text_bits[offset:] == text_bits[: len(hashes)]
        is_valid[_STRETCH:] = False
        keys.append((text_bits[offset:] | hashes >> (32 - _FEATURE_BITS))[is_valid])
    return np.concatenate(keys)


def _tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return SparseRows(
        counts.lengths, counts.columns, values / np.repeat(norms, counts.lengths)
    )
