"""Benchmark decontamination: training text is streamed through a suffix automaton of the test items.

The benchmark is split into shards of bounded size, and the executors build an automaton for each. Each corpus scan
broadcasts a bounded number of automata. If a single scan covers them all, no documents are shuffled. Otherwise,
documents are joined to their earlier hits on digest, with heavily duplicated texts salted by input partition.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from watchfloor.llm.frames import (
    pack_row,
    save_step,
    unpack_row,
    text_or_empty,
    with_struct_fields,
)
from watchfloor.llm.suffix_automaton import SuffixAutomaton
from watchfloor.llm.words import (
    NOT_SPACE_OR_PUNCTUATION,
    TokenizedTexts,
    as_bytes,
    changes,
    remove_word_spans,
    iter_text_chunks,
    run_starts_and_lengths,
)
from watchfloor.operators.busy_keys import salted_join
from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import with_global_running_sum
from watchfloor.shipping import distribute_package

# An automaton takes about 10x the size of its items in memory, and about 200x while it is being built.
SHARD_BYTES = 2**20
SHARDS_PER_SCAN = 16

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_SCAN_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "hit_spans": pa.list_(_SPAN_TYPE),
        "item_ids": pa.list_(pa.string()),
        "clean_text": pa.string(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
    shards_per_scan: int = SHARDS_PER_SCAN,
) -> DataFrame:
    """Find spans that match ``window`` consecutive words of a benchmark item, or a ``coverage`` fraction of its words.

    ``benchmark`` has ``item_id`` and ``text`` columns. In both inputs, A-Z is lowercased and every non-alphanumeric
    ASCII character is a word separator. Adds ``n_words``, ``n_hit`` (the matched word count), ``hit_spans``
    (zero-based, end-exclusive word ranges), the matching ``item_ids`` as sorted strings, and ``clean_text`` with the
    matched words removed.

    Items without words match nothing. Rows that share an ``item_id`` are reported as one item. Matches of an item
    with a null id are removed but not listed in ``item_ids``. Null text has no words and a null ``clean_text``.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError(
            "window must be at least 1, and coverage above 0 and at most 1"
        )
    distribute_package(docs.sparkSession)
    matchers = _build_matchers(benchmark, window, coverage, shard_bytes)
    num_scans = (matchers.agg(F.max("shard")).first()[0] or 0) // shards_per_scan + 1
    *earlier_scans, last_scan = (
        matchers.where(floor(col("shard") / shards_per_scan) == scan)
        for scan in range(num_scans)
    )

    rows = docs.select(
        pack_row(docs), "text", sha2(text_or_empty(), 256).alias("digest")
    )
    if earlier_scans:
        hits = stack(
            _save_hits(rows.drop("row"), _scan_shards(shards, lit(None)))
            for shards in earlier_scans
        )
        prior_hits = save_step(
            hits.groupBy("digest").agg(collect_list("hit").alias("known"))
        )
        rows = salted_join(
            rows.withColumn("origin", spark_partition_id()),
            prior_hits,
            "digest",
            "origin",
            "left",
        )
    scanned = with_struct_fields(
        rows,
        _scan_shards(last_scan, col("known") if earlier_scans else lit(None)),
        _SCAN_RESULT_TYPE.names,
    )
    cleaned = scanned.withColumn("clean_text", coalesce("clean_text", "text"))
    return cleaned.select(
        *unpack_row(docs, without=_SCAN_RESULT_TYPE.names), *_SCAN_RESULT_TYPE.names
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, max_hit_share: float = 0.0, **options
) -> DataFrame:
    """Drop documents whose fraction of matched words exceeds ``max_hit_share``, and remove the matches from the rest.

    ``options`` are passed to ``find_contamination``. The result has the same columns as the input.
    """
    scanned = find_contamination(
        docs.select(pack_row(docs), "text"), benchmark, **options
    )
    cleaned = scanned.where(col("n_hit") <= max_hit_share * col("n_words")).withColumn(
        "text", col("clean_text")
    )
    return cleaned.select(*unpack_row(docs, beside=["text"]))


def _build_matchers(
    benchmark: DataFrame, window: int, coverage: float, shard_bytes: int
) -> DataFrame:
    """Build a pickled ``matcher`` for each ``shard``. A shard exceeds ``shard_bytes`` by at most one item."""

    def build_matcher(items: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": items["shard"][:1],
                "matcher": [pickle.dumps(_Matcher(items, window, coverage))],
            }
        )

    items = benchmark.select(
        col("item_id").cast("string"), text_or_empty().alias("text")
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text")).cast("long") + 1
    with_offsets = with_global_running_sum(
        items.distinct().orderBy("item_id", xxhash64("text")), "upto", item_bytes
    )
    sharded = with_offsets.withColumn(
        "shard", floor((col("upto") - item_bytes) / shard_bytes)
    )
    return save_step(
        sharded.groupBy("shard").applyInArrow(
            build_matcher, "shard long, matcher binary"
        )
    )


def _save_hits(rows: DataFrame, scan_result: Column) -> DataFrame:
    matched = with_struct_fields(rows, scan_result, ["hit_spans", "item_ids"]).where(
        size("hit_spans") > 0
    )
    return save_step(
        matched.select(
            "digest", struct("hit_spans", "item_ids").alias("hit")
        ).distinct()
    )


def _scan_shards(shards: DataFrame, prior_hits: Column) -> Column:
    """Match each row against the shards of one scan and merge the result with ``prior_hits`` from earlier scans."""
    broadcast_matchers = shards.sparkSession.sparkContext.broadcast(
        [row["matcher"] for row in shards.collect()]
    )

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matchers = list(map(pickle.loads, broadcast_matchers.value))
        for texts, batch_prior_hits in batches:
            hits = iter(batch_prior_hits.to_pylist())
            yield pa.array(
                [
                    result
                    for chunk in iter_text_chunks(texts)
                    for result in _match_texts(matchers, chunk, hits)
                ],
                _SCAN_RESULT_TYPE,
            )

    return scan(text_or_empty(), prior_hits)


def _match_texts(
    matchers: list[_Matcher],
    texts: list[bytes],
    prior_hits: Iterator[list[dict] | None],
) -> Iterator[tuple]:
    """Yield a scan result per text. ``clean_text`` is null without hits, to avoid sending unchanged text to the JVM."""
    words = _normalise_words(texts)
    spans = [[] for _ in texts]
    item_ids = [set() for _ in texts]
    for matcher in matchers:
        for text_index, hit_spans, hit_ids in matcher.matches(words):
            spans[text_index] += hit_spans
            item_ids[text_index] |= hit_ids
    for text_index, (word_count, hits) in enumerate(
        zip(words.counts.tolist(), prior_hits)
    ):
        for hit in hits or ():
            spans[text_index] += [
                (span["start"], span["end"]) for span in hit["hit_spans"]
            ]
            item_ids[text_index].update(hit["item_ids"])
        merged = _merge(spans[text_index])
        clean_text = (
            remove_word_spans(texts[text_index], words, text_index, merged).decode(
                errors="replace"
            )
            if merged
            else None
        )
        yield word_count, sum(end - start for start, end in merged), merged, sorted(
            item_ids[text_index] - {None}
        ), clean_text


class _Matcher:
    """Matcher for one shard of normalised items: a vocabulary and a suffix automaton over its token ids."""

    def __init__(self, items: pa.Table, window: int, coverage: float):
        words = _normalise_words(as_bytes(items["text"]).to_pylist())
        self._vocabulary, tokens = words.vocabulary
        self._item_ids = items["item_id"].filter(words.counts > 0).to_pylist()
        coverage_fraction = Fraction(coverage).limit_denominator(10**6)
        sequences = [
            (
                tokens[offset : offset + count].tolist(),
                min(window, math.ceil(coverage_fraction * count)),
            )
            for offset, count in zip(words.bounds.tolist(), words.counts.tolist())
            if count
        ]
        self._shortest = min((width for _, width in sequences), default=window)
        self._automaton = SuffixAutomaton(sequences)

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, list[tuple[int, int]], set[str | None]]]:
        """Yield each candidate text's index, merged spans and item ids. A window's items are looked up once per text."""
        for text_index, runs in groupby(
            self._runs_of_known_words(words), key=itemgetter(0)
        ):
            spans, windows = [], set()
            for _, offset, tokens in runs:
                for start, end, window in self._automaton.windows_in(tokens):
                    _merge_span(spans, offset + start, offset + end)
                    windows.add(window)
            items = set().union(*map(self._automaton.items_with, windows))
            yield text_index, spans, {self._item_ids[item] for item in items}

    def _runs_of_known_words(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield in-vocabulary runs long enough to hold a window, since an out-of-vocabulary word resets the automaton."""
        distinct_words, word_indices = words.vocabulary
        tokens = (
            pc.index_in(distinct_words, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[word_indices]
        )
        starts, lengths = run_starts_and_lengths(
            changes(tokens >= 0, words.text_numbers)
        )
        is_candidate = (tokens[starts] >= 0) & (lengths >= self._shortest)
        starts = starts[is_candidate]
        lengths = lengths[is_candidate]
        text_indices = words.text_numbers[starts]
        offsets = starts - words.bounds[text_indices]
        for text_index, offset, start, length in zip(
            text_indices.tolist(), offsets.tolist(), starts.tolist(), lengths.tolist()
        ):
            yield text_index, offset, tokens[start : start + length].tolist()


def _normalise_words(texts: list[bytes]) -> TokenizedTexts:
    return TokenizedTexts(texts, NOT_SPACE_OR_PUNCTUATION, lower=True)


def _merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans, key=itemgetter(1)):
        _merge_span(merged, start, end)
    return merged


def _merge_span(merged: list[tuple[int, int]], start: int, end: int) -> None:
    """Append a span, merging it with any overlapping or adjacent spans. Spans must be added in order of ``end``."""
    while merged and start <= merged[-1][1]:
        start = min(start, merged.pop()[0])
    merged.append((start, end))
