"""Shared classifier utilities: fold assignment, bounded sampling, sparse matrices and distributed scoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from watchfloor.llm.frames import save_step, text_or_empty, with_group_aggregates
from watchfloor.llm.words import lengths_to_offsets, iter_text_chunks, concat_ranges
from watchfloor.shipping import distribute_package

# Bytes of text passed to a model at once, sized so that intermediate arrays fit in the CPU cache.
MAX_SCORED_BYTES = 2**17

# A text counts as very long if its size exceeds the per-label byte budget divided by this value.
_LONG_TEXT_BUDGET_DIVISOR = 16

_COLUMN_BATCH_SIZE = 16


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def bounded_sample(
    examples: DataFrame, rows_per_label: int, bytes_per_label: int
) -> pa.Table:
    """Collect distinct, untruncated texts for each non-null ``label``, within both limits, in pseudorandom order.

    Sampling is deterministic and depends only on text hashes and sizes. Texts that exceed the remaining budget are
    skipped, and very long texts are considered last. If none of a label's candidates fits, the shortest one is
    used. Returns ``label``, ``text`` and ``draw``, the text's hash.
    """
    hashed_examples = (
        examples.select("label", text_or_empty().alias("text"))
        .dropna()
        .withColumn("draw", xxhash64("text"))
    )
    text_sizes = save_step(
        hashed_examples.groupBy("label", "draw").agg(
            F.max(octet_length("text")).cast("long").alias("size")
        )
    )
    candidates = (
        _presample_by_hash(text_sizes, rows_per_label).toArrow().sort_by("draw")
    )
    sizes = candidates["size"].to_numpy()
    is_selected = np.zeros(len(sizes), np.bool_)
    for label_indices in candidates.to_pandas().groupby("label").indices.values():
        is_selected[
            label_indices[
                _select_within_budget(
                    sizes[label_indices], rows_per_label, bytes_per_label
                )
            ]
        ] = True
    selected_keys = examples.sparkSession.createDataFrame(
        candidates.filter(is_selected)
    )
    sample = hashed_examples.join(
        broadcast(selected_keys), ["label", "draw"], "left_semi"
    ).dropDuplicates(["label", "draw"])
    return sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])


def _select_within_budget(
    sizes: np.ndarray, max_rows: int, max_bytes: int
) -> list[int]:
    selected_indices, remaining_bytes = [], max_bytes
    for index in np.argsort(
        sizes * _LONG_TEXT_BUDGET_DIVISOR > max_bytes, kind="stable"
    ).tolist():
        if len(selected_indices) < max_rows and sizes[index] <= remaining_bytes:
            selected_indices.append(index)
            remaining_bytes -= sizes[index]
    return selected_indices or [int(sizes.argmin())]


def _presample_by_hash(text_sizes: DataFrame, rows_per_label: int) -> DataFrame:
    """Keep about twice ``rows_per_label`` rows for each label. Hashes are uniform, so a threshold avoids a sort."""
    normalised_hash = col("draw") / 2.0**64 + 0.5
    with_label_counts = with_group_aggregates(
        text_sizes, "label", "draw", tickets=count("*")
    )
    return with_label_counts.where(
        normalised_hash * col("tickets") <= 2 * rows_per_label + 50
    ).select(*text_sizes.columns)


def text_scorer(
    docs: DataFrame, score_fn: Callable[[list[bytes]], pa.Array], return_type: str
) -> Column:
    """Broadcast a fixed-size model and apply it to the ``text`` column in chunks of bounded size."""
    distribute_package(docs.sparkSession)
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(score_fn)

    @arrow_udf(return_type)
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            yield pa.concat_arrays(
                [
                    broadcast_scorer.value(chunk)
                    for chunk in iter_text_chunks(texts, MAX_SCORED_BYTES)
                ]
            )

    return score_texts(text_or_empty())


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix. Row ``r`` has ``lengths[r]`` consecutive entries of ``columns`` and ``values``."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @staticmethod
    def stack(parts: list[SparseRows]) -> SparseRows:
        return SparseRows(
            *map(
                np.concatenate,
                zip(*((part.lengths, part.columns, part.values) for part in parts)),
            )
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def take(self, row_indices: np.ndarray) -> SparseRows:
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def only(self, mask: np.ndarray) -> SparseRows:
        """Filter entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            np.diff(lengths_to_offsets(mask)[lengths_to_offsets(self.lengths)]),
            self.columns[mask],
            self.values[mask],
        )

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching its columns to bound the size of intermediate arrays."""
        column_batches = np.array_split(
            matrix,
            range(_COLUMN_BATCH_SIZE, matrix.shape[1], _COLUMN_BATCH_SIZE),
            axis=1,
        )
        return np.hstack(
            [
                self.row_sums(batch[self.columns] * self.values[:, None])
                for batch in column_batches
            ]
        )

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` by row, given one scalar or vector per entry."""
        sums = np.zeros((len(self), *terms.shape[1:]))
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            terms, lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        )
        return sums
