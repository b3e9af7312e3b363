"""Toxicity scoring with positive-unlabelled (PU) learning.

No negative labels are required. The risk on non-toxic text is estimated as the risk on unlabelled text minus the
contribution of its toxic fraction, and is constrained to be non-negative (Kiryo et al., "Positive-Unlabeled Learning
with Non-Negative Risk Estimator", 2017). The classifier is linear in word and word stem counts, capped at three.
Counts are not normalised by length, so a toxic paragraph contributes as much in a long document as it does alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, struct

from watchfloor.llm.frames import save_step, with_struct_fields
from watchfloor.llm.training import (
    MAX_SCORED_BYTES,
    SparseRows,
    bounded_sample,
    text_scorer,
)
from watchfloor.llm.words import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    iter_text_chunks,
    mix64,
    unique_counts,
)
from watchfloor.operators.frames import broadcast_if_small

_FEATURE_BITS = 24
_STEM_BYTES = (4, 5, 6, 7)
_MAX_TERM_COUNT = 3

# Log-likelihood ratio threshold for feature selection.
_MIN_LIKELIHOOD_RATIO = 3.0

# Regularisation strengths (in units of one toxic example's loss), Adam's learning rate, and the scale applied to
# gradient ascent when the estimated risk is negative.
_L1, _L2 = 0.3, 0.1
_LEARNING_RATE = 0.1
_GRADIENT_ASCENT_SCALE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per hashed feature. ``features`` is sorted in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> pa.Array:
        counts = _term_counts(texts, self._wanted)
        terms = self.weights[self.features.searchsorted(counts.columns)] * counts.values
        return pa.array(_sigmoid(counts.row_sums(terms) + self.bias))

    @cached_property
    def _wanted(self) -> np.ndarray:
        return _feature_mask(self.features)


def train_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    sample_rows: int = 8_000,
    sample_bytes: int = 24 * 2**20,
    max_features: int = 5_000,
    steps: int = 400,
) -> ToxicityModel:
    """Train on the ``text`` column of both DataFrames. ``prior`` is the fraction of ``unlabelled`` that is toxic.

    At most ``sample_rows`` distinct texts and about ``sample_bytes`` are sampled from each DataFrame. If either is
    empty, or no feature discriminates between them, every text gets the prior as its score.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    examples = toxic.select("text", lit(True).alias("label")).union(
        unlabelled.select("text", lit(False))
    )
    sample = bounded_sample(examples, sample_rows, sample_bytes)
    return fit_toxicity_model(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        prior,
        max_features,
        steps,
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, **train_kwargs
) -> ToxicityModel:
    """Train with the documents labelled ``toxic`` = 1 as positives, and all documents as the unlabelled set.

    The other labels are only used to estimate the prior. A document is toxic if any of its labels is; null ids and
    null labels are ignored. ``train_kwargs`` are passed to ``train_toxicity_model``.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic") == 1).alias("toxic")
    )
    prior = doc_labels.agg(avg(col("toxic").cast("int"))).first()[0] or 0.0
    toxic_ids = broadcast_if_small(
        save_step(doc_labels.filter("toxic").select("doc_id"))
    )
    return train_toxicity_model(
        docs.join(toxic_ids, "doc_id", "left_semi"), docs, prior, **train_kwargs
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on the text. Null and empty texts score like texts with no model features."""
    return with_struct_fields(
        docs, struct(text_scorer(docs, model.score, "double").alias("score")), ["score"]
    )


def fit_toxicity_model(
    texts: pa.Array, is_toxic: np.ndarray, prior: float, max_features: int, steps: int
) -> ToxicityModel:
    """Fit a model to a sample in which the texts not marked ``is_toxic`` are unlabelled."""
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    prior_logit = float(np.log(prior / (1 - prior)))
    has_both_classes = is_toxic.any() and not is_toxic.all()
    features = (
        _select_features(texts, is_toxic, max_features)
        if has_both_classes
        else np.empty(0, np.uint32)
    )
    if not len(features):
        return ToxicityModel(features, np.empty(0), prior_logit)
    feature_mask = _feature_mask(features)
    counts = SparseRows.stack(
        [
            _term_counts(chunk, feature_mask)
            for chunk in iter_text_chunks(texts, MAX_SCORED_BYTES)
        ]
    )
    feature_matrix = SparseRows(
        counts.lengths, features.searchsorted(counts.columns), counts.values
    )
    initial_params = np.append(np.zeros(len(features)), prior_logit)
    fitted_params = _run_projected_adam(
        partial(_risk_gradient, feature_matrix, is_toxic, prior), initial_params, steps
    )
    nonzero_indices = np.flatnonzero(fitted_params[:-1])
    return ToxicityModel(
        features[nonzero_indices],
        fitted_params[nonzero_indices],
        float(fitted_params[-1]),
    )


def _risk_gradient(
    counts: SparseRows, is_toxic: np.ndarray, prior: float, parameters: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the regularised non-negative PU risk. The last parameter is the bias.

    Toxic texts use the logistic loss. Non-toxic texts use the bounded sigmoid loss, since their risk is a difference
    of two noisy means. A negative difference can only come from overfitting, so that term switches to gradient ascent.
    """
    weights = parameters[:-1]
    toxic_example_weight = prior / is_toxic.sum()
    toxic_loss_weights = is_toxic * toxic_example_weight
    non_toxic_loss_weights = ~is_toxic / (~is_toxic).sum() - toxic_loss_weights
    scores = _sigmoid(
        counts.row_sums(weights[counts.columns] * counts.values) + parameters[-1]
    )
    direction = 1 if non_toxic_loss_weights @ scores >= 0 else -_GRADIENT_ASCENT_SCALE
    logit_gradient = (
        direction * non_toxic_loss_weights * scores - toxic_loss_weights
    ) * (1 - scores)
    penalty_gradient = toxic_example_weight * (_L1 + _L2 * weights)
    weight_gradient = np.bincount(
        counts.columns, logit_gradient[counts.rows] * counts.values, len(weights)
    )
    return np.append(weight_gradient + penalty_gradient, logit_gradient.sum())


def _run_projected_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], parameters: np.ndarray, steps: int
) -> np.ndarray:
    """Run Adam with non-negative weights, so that padding with non-toxic text cannot mask a toxic passage."""
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        gradient = gradient_fn(parameters)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters = parameters - _LEARNING_RATE * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _select_features(
    texts: pa.Array, is_toxic: np.ndarray, max_features: int
) -> np.ndarray:
    """Select features significantly more common in toxic texts than unlabelled ones, using a likelihood-ratio test."""

    def count_doc_frequencies(
        text_mask: np.ndarray, feature_mask: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        chunks = iter_text_chunks(texts.filter(text_mask), MAX_SCORED_BYTES)
        return unique_counts(
            np.concatenate(
                [_term_counts(chunk, feature_mask).columns for chunk in chunks]
            )
        )

    features, toxic_counts = count_doc_frequencies(is_toxic, None)
    shared_features, counts = count_doc_frequencies(~is_toxic, _feature_mask(features))
    unlabelled_counts = np.zeros_like(toxic_counts)
    unlabelled_counts[features.searchsorted(shared_features)] = counts
    expected = is_toxic.mean()
    observed = toxic_counts / (toxic_counts + unlabelled_counts)
    llr = toxic_counts * np.log(observed / expected) + unlabelled_counts * np.log(
        (1 - observed) / (1 - expected) + 1e-300
    )
    significant_indices = np.flatnonzero(
        (observed > expected) & (llr > _MIN_LIKELIHOOD_RATIO)
    )
    return np.sort(
        features[
            significant_indices[
                np.argsort(-llr[significant_indices], kind="stable")[:max_features]
            ]
        ]
    )


def _feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(2**_FEATURE_BITS, np.bool_)
    mask[features] = True
    return mask


def _term_counts(texts: list[bytes], feature_mask: np.ndarray | None) -> SparseRows:
    """Return capped counts of each text's hashed words and stems, filtered by ``feature_mask`` if given."""
    words = TokenizedTexts(
        [text.decode(errors="replace").lower().encode() for text in texts],
        NOT_SPACE_OR_PUNCTUATION,
    )
    lengths = words.ends - words.starts
    hashes = [
        words.hashes(),
        *(mix64(words.heads(stem_len)[lengths > stem_len]) for stem_len in _STEM_BYTES),
    ]
    text_indices = np.concatenate(
        [
            words.text_numbers,
            *(words.text_numbers[lengths > stem_len] for stem_len in _STEM_BYTES),
        ]
    )
    features = (np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)).astype(
        np.int64
    )
    if feature_mask is not None:
        is_selected = feature_mask[features]
        features = features[is_selected]
        text_indices = text_indices[is_selected]
    packed_keys, counts = unique_counts(
        text_indices.astype(np.int64) << _FEATURE_BITS | features
    )
    columns = (packed_keys & (2**_FEATURE_BITS - 1)).astype(np.uint32)
    lengths = np.bincount(packed_keys >> _FEATURE_BITS, minlength=len(texts))
    return SparseRows(
        lengths, columns, np.minimum(counts, _MAX_TERM_COUNT).astype(np.int8)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
