"""Detect and collapse periodic runs: consecutive repeats of a phrase of any length, as in spam or looping model output.

Each text's words are streamed through the repetition detectors in ``square_catching``. The corpus is scanned once,
without a shuffle.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, col, get, when
from pyspark.sql.pandas.types import from_arrow_type

from watchfloor.llm.frames import pack_row, unpack_row, with_struct_fields
from watchfloor.llm.square_catching import Run, find_maximal_runs
from watchfloor.llm.training import text_scorer
from watchfloor.llm.words import TokenizedTexts, remove_word_spans

_RUN_TYPE = pa.struct(dict.fromkeys(Run._fields, pa.int64()))
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "runs": pa.list_(_RUN_TYPE),
        "n_dropped": pa.int64(),
        "collapsed_text": pa.string(),
    }
)


def find_periodic_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Find runs of at least ``min_words`` words whose smallest period occurs at least ``min_repeats`` times.

    Words are split on ASCII whitespace and compared without normalisation. Runs are maximal, but runs with different
    periods may overlap or nest. Adds ``n_words``; ``runs``, with ``start`` (zero-based word index), ``length`` and
    ``period``, sorted by start and period; and ``collapsed_text``, which omits the ``n_dropped`` words that any run has
    after its first period. Each word is removed along with its trailing whitespace.

    A null or empty text has no words or runs, and ``collapsed_text`` equals the input. Rows are processed independently.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    detect = partial(_detect_runs, min_repeats=min_repeats, min_words=min_words)
    with_runs = with_struct_fields(
        docs,
        text_scorer(docs, detect, from_arrow_type(_RESULT_TYPE).simpleString()),
        _RESULT_TYPE.names,
    )
    return with_runs.withColumn("collapsed_text", coalesce("collapsed_text", "text"))


def collapse_periodic_runs(
    docs: DataFrame, max_dropped_share: float = 1.0, **thresholds
) -> DataFrame:
    """Collapse each run to one period, dropping documents that would lose over ``max_dropped_share`` of their words.

    ``thresholds`` are passed to ``find_periodic_runs``. The result has the same columns as the input.
    """
    with_runs = find_periodic_runs(
        docs.select(pack_row(docs, without=["text"]), "text"), **thresholds
    )
    filtered = with_runs.where(col("n_dropped") <= max_dropped_share * col("n_words"))
    return filtered.withColumn("text", col("collapsed_text")).select(
        *unpack_row(docs, beside=["text"])
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the highest exact length-to-period ratio (the first on ties), or null if there are no runs."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), pick_more_repeated)


def _detect_runs(texts: list[bytes], min_repeats: int, min_words: int) -> pa.Array:
    """Detect runs in each text. Texts without runs get a null ``collapsed_text`` to avoid sending them back to the JVM."""
    results = []
    for text in texts:
        words = text.split()
        runs = [
            run
            for run in find_maximal_runs(words, min_repeats)
            if run.length >= min_words
        ]
        runs.sort(key=lambda run: (run.start, run.period))
        results.append(
            (len(words), runs, *(_collapse_runs(text, runs) if runs else (0, None)))
        )
    return pa.array(results, _RESULT_TYPE)


def _collapse_runs(text: bytes, runs: list[Run]) -> tuple[int, str]:
    words = TokenizedTexts([text])
    drop_mask = np.zeros(len(words), np.bool_)
    for start, length, period in runs:
        drop_mask[start + period : start + length] = True
    spans = np.flatnonzero(np.diff(drop_mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return int(drop_mask.sum()), remove_word_spans(text, words, 0, spans).decode(
        errors="replace"
    )
