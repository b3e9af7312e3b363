"""Mix sources according to target weights using weighted fair queueing.

Each source enqueues its documents in random order, once per allowed epoch. An entry's virtual finish time is the
source's cumulative token count, including that entry, divided by the source's target. All entries are
range-sorted by finish time and the queue is truncated at the token budget. Every prefix of the result matches the
target proportions to within one document per source.

Only sizes and hashes are shuffled. The entries selected from a source form a prefix of its queue, so a single
cutoff per source determines how many times each document is sampled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sign,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from watchfloor.llm.frames import (
    WORD_PATTERN,
    pack_row,
    save_step,
    shuffle_partitions,
    unpack_row,
    text_or_empty,
)
from watchfloor.operators.frames import broadcast_if_small
from watchfloor.operators.ordered import (
    with_global_row_number,
    running_sums,
    with_global_running_sum,
)

# An entry's sort key within its source (``turn``) is its epoch followed by this many random bits.
_RANDOM_BITS = 52
_MAX_EPOCHS = 2 ** (63 - _RANDOM_BITS)

_RESULT_COLUMNS = ("size", "source_size", "target", "copies", "taken")


class SourceMix:
    """Allocate a token budget of ``budget_share`` times the corpus size across the values of the ``source`` column.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin to the sources
    in code point order, nulls last. No source is read more than ``max_epochs`` times; any shortfall is redistributed
    to the other sources by weight. ``size`` is a document's token count and defaults to its word count.

    Null is treated as a regular source. Documents of size 0 or null are never sampled. The order depends only on
    ``seed``, ``doc_id`` and ``text``, so runs are reproducible and duplicate rows are selected or skipped together.

    ``sources`` holds each source's ``source_size``, ``weight`` and ``target``. ``queue`` holds the selected entries:
    ``source``, ``doc_id``, ``epoch``, ``size``, ``finish``, and the mix's cumulative token count as ``position``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Mapping[str | None, float] | Sequence[float],
        budget_share: float = 1.0,
        max_epochs: int = 1,
        size: Column | None = None,
        seed: int = 0,
    ):
        weight_values = list(
            weights.values() if isinstance(weights, Mapping) else weights
        )
        if (
            not weight_values
            or min(weight_values) < 0
            or budget_share < 0
            or not 1 <= max_epochs <= _MAX_EPOCHS
        ):
            raise ValueError(
                f"weights and budget_share must not be negative, and max_epochs is 1 to {_MAX_EPOCHS}"
            )
        self._docs, self._max_epochs = docs, max_epochs
        token_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN))
            if size is None
            else coalesce(size, lit(0))
        )
        source = col("source").cast("string")
        self._rows = docs.select(
            struct(
                source.isNull().alias("unnamed"),
                coalesce(source, lit("")).alias("name"),
            ).alias("key"),
            "doc_id",
            xxhash64(lit(seed), "doc_id", "text").alias("identity"),
            token_count.cast("long").alias("size"),
            pack_row(docs),
        )
        entries = save_step(
            self._rows.groupBy("key", "doc_id", "identity").agg(
                F.sum("size").alias("size")
            )
        )
        weighted_sources = _with_weights(
            entries.groupBy("key").agg(F.sum("size").alias("source_size")), weights
        )
        budget = budget_share * (
            weighted_sources.agg(F.sum("source_size")).first()[0] or 0
        )
        self._targets = _with_targets(weighted_sources, budget, max_epochs)
        self._taken = self._fair_queue(entries).filter(col("position") <= budget)

        source_name = when(~col("key.unnamed"), col("key.name")).alias("source")
        self.sources = self._targets.select(
            source_name, "source_size", "weight", "target"
        )
        self.queue = self._taken.select(
            source_name, "doc_id", "epoch", "size", "finish", "position"
        )

    def decisions(self) -> DataFrame:
        """Return every document with ``size``, ``source_size``, ``target``, ``copies`` and sampled tokens (``taken``)."""
        return self._with_copies().select(
            *unpack_row(self._docs, without=_RESULT_COLUMNS), *_RESULT_COLUMNS
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with each document unchanged and repeated as many times as it was sampled."""
        repeated = self._with_copies().select(
            "row", explode(array_repeat(lit(0), col("copies")))
        )
        return repeated.select(*unpack_row(self._docs))

    def _turns(self) -> Column:
        def build_sort_key(epoch: Column) -> Column:
            random_bits = shiftrightunsigned(
                xxhash64("identity", epoch), 64 - _RANDOM_BITS
            )
            return shiftleft(epoch.cast("long"), _RANDOM_BITS) + random_bits

        return transform(sequence(lit(0), lit(self._max_epochs - 1)), build_sort_key)

    def _fair_queue(self, entries: DataFrame) -> DataFrame:
        """Order entries by virtual finish time. Running sums use blocks to spread a large source across all tasks."""
        candidates = entries.filter("size > 0").select(
            "key", "doc_id", "size", posexplode(self._turns()).alias("epoch", "turn")
        )
        block = shiftright(
            "turn", _RANDOM_BITS - (4 * shuffle_partitions(entries)).bit_length()
        )
        cumulative = running_sums(
            candidates, ["key"], ["turn"], block, served=col("size")
        )
        targets = broadcast_if_small(
            self._targets.filter("target > 0").select("key", "target")
        )
        finish_time = (col("served") / col("target")).alias("finish")
        scheduled = cumulative.join(targets, "key").select(
            *candidates.columns, finish_time
        )
        return with_global_running_sum(
            scheduled.orderBy("finish", "turn", "key"),
            "position",
            col("size"),
            keep=save_step,
        )

    def _with_copies(self) -> DataFrame:
        max_sort_keys = self._taken.groupBy("key").agg(F.max("turn").alias("last_turn"))
        cutoffs = broadcast_if_small(
            save_step(self._targets.join(max_sort_keys, "key", "left"))
        )
        copy_count = F.size(
            F.filter(self._turns(), lambda sort_key: sort_key <= col("last_turn"))
        )
        with_copies = self._rows.join(cutoffs, "key", "left").withColumn(
            "copies", copy_count * sign("size").cast("int")
        )
        return with_copies.withColumn("taken", col("copies") * col("size"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = map_from_arrays(
            lit([*by_name]).cast("array<string>"),
            lit([*by_name.values()]).cast("array<double>"),
        )
        mapped_weight = coalesce(try_element_at(weight_map, col("key.name")), lit(0.0))
        weight = when(col("key.unnamed"), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return save_step(sources.withColumn("weight", weight))
    cyclic_weight = lit([float(weight) for weight in weights])[
        ((col("rank") - 1) % len(weights)).cast("int")
    ]
    return (
        with_global_row_number(sources.orderBy("key"), "rank", keep=save_step)
        .withColumn("weight", cyclic_weight)
        .drop("rank")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise tokens per unit weight until unexhausted sources use the remaining budget."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    tokens_per_weight, prev_exhausted_count = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * tokens_per_weight
        exhausted_count, exhausted_tokens, remaining_weight = sources.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, capacity)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if exhausted_count <= prev_exhausted_count or not remaining_weight:
            return sources.withColumn(
                "target", least(capacity.cast("double"), weight * tokens_per_weight)
            )
        tokens_per_weight = (budget - (exhausted_tokens or 0)) / remaining_weight
        prev_exhausted_count = exhausted_count
