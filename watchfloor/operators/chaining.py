"""Gap-based sessionization: consecutive timestamps share a session if they are within the session gap.

Time is bucketed into *slots* as wide as the gap. Alarms in the same slot always share a session, so they are first
pre-aggregated into one *span* per key and slot, which benefits from map-side combining. Spans are then partitioned by
key and *block* (a few thousand slots) for sorting, never by key alone. A span that reaches a later block is replicated
to it, so each block can detect session starts independently. Only partial sessions that cross a block boundary, at
most two per block, are then merged across the key's blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    sequence,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import floor_div
from watchfloor.functions.times import time_bucket, to_micros
from watchfloor.operators.ordered import BLOCK, Materializer, with_preceding_max

# With a gap at least this large, a key has at most 8,640 slots per day, so pre-aggregating by slot is worthwhile.
COARSE_GAP_SECONDS = 10

SLOTS_PER_BLOCK = 4096

_MAX_BLOCK_MICROS = 2**60


def slot_index(timestamp: Column | str, gap_seconds: float) -> Column:
    return time_bucket(timestamp, max(to_micros(gap_seconds), 1))


def block_index(
    timestamp: Column | str, gap_seconds: float, offset_micros: Column | int = 0
) -> Column:
    width = min(max(SLOTS_PER_BLOCK * to_micros(gap_seconds), BLOCK), _MAX_BLOCK_MICROS)
    return floor_div(unix_micros(timestamp) + offset_micros, width)


def aggregate_into_slots(
    alarms: DataFrame,
    key: str,
    gap_seconds: float,
    *agg_exprs: Column,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Aggregate alarms into one span per key and slot, with ``start_ts``, ``end_ts``, ``alarm_count`` and ``agg_exprs``.

    ``apart`` lists additional grouping columns, which should have low cardinality.
    """
    return alarms.groupBy(
        key, slot_index("alarm_ts", gap_seconds).alias("slot"), *apart
    ).agg(
        F.min("alarm_ts").alias("start_ts"),
        F.max("alarm_ts").alias("end_ts"),
        count("*").alias("alarm_count"),
        *agg_exprs,
    )


def flag_session_starts(spans: DataFrame, key: str, gap_seconds: float) -> DataFrame:
    """Add each span's ``block`` and an ``opens_chain`` flag for the first span of each session. Spans may overlap."""
    span_range = _SpanBlockRange(gap_seconds)
    return _mark(
        span_range.spread(spans, key), [key, "block"], to_micros(gap_seconds)
    ).filter(col("block") == span_range.home)


def label_sessions(spans: DataFrame, key: str, gap_seconds: float) -> DataFrame:
    """Add ``chain_start``, the start time of the span's session. Span start times must be unique per key."""
    session_start = when(col("opens_chain"), col("start_ts"))
    flagged = flag_session_starts(spans, key, gap_seconds)
    labelled = with_preceding_max(
        flagged,
        "chain_start",
        session_start,
        [key],
        unix_micros("start_ts"),
        col("block"),
    )
    return labelled.withColumn("chain_start", coalesce(session_start, "chain_start"))


def merge_sessions(
    spans: DataFrame,
    key: str,
    gap_seconds: float,
    *agg_exprs: Column,
    sets: Mapping[str, str] | None = None,
    keep: Materializer | None = None,
) -> DataFrame:
    """Merge spans into one row per session, with ``start_ts``, ``end_ts``, ``alarm_count`` and ``agg_exprs``.

    Spans may overlap. Each of the ``agg_exprs`` must ignore nulls and be aliased to its input column, because it is
    reapplied to merge partial sessions. ``sets`` maps each output array to the column whose sorted distinct values it
    collects. ``keep`` eagerly materializes the per-block sessions so they are computed only once, which helps when
    the result is read more than once, for example by a sort.
    """
    gap_micros, sets = to_micros(gap_seconds), sets or {}
    collect_exprs = [
        expr(f"sort_array(collect_set({column})) AS {name}")
        for name, column in sets.items()
    ]
    union_exprs = [
        expr(f"sort_array(array_distinct(flatten(collect_set({name})))) AS {name}")
        for name in sets
    ]
    span_range = _SpanBlockRange(gap_seconds)
    block_keys = [key, "block"]
    replicated = span_range.spread(spans, key)
    block_window = Window.partitionBy(*block_keys)
    block_sessions = merge_sessions_single_pass(
        replicated, block_keys, gap_micros, *agg_exprs, *collect_exprs
    )
    if keep:
        block_sessions = boundary_candidates = keep(block_sessions)
    else:
        # Both query branches reuse one shuffle. The second sessionizes only the few blocks with a boundary crossing.
        block_range = _SpanBlockRange(
            gap_seconds,
            F.min("start_ts").over(block_window),
            F.max("end_ts").over(block_window),
        )
        crossed_blocks = replicated.withColumn("crossed", block_range.crosses).filter(
            "crossed"
        )
        boundary_candidates = merge_sessions_single_pass(
            crossed_blocks, block_keys, gap_micros, *agg_exprs, *collect_exprs
        )
    complete_sessions = block_sessions.filter(~span_range.crosses).drop("block")
    partial_sessions = boundary_candidates.filter(span_range.crosses)
    return complete_sessions.union(
        merge_sessions_single_pass(
            partial_sessions, [key], gap_micros, *agg_exprs, *union_exprs
        )
    )


def merge_sessions_single_pass(
    spans: DataFrame, keys: Sequence[str], gap_micros: int | str, *agg_exprs: Column
) -> DataFrame:
    """Merge spans into one row per session. Each key must have few enough spans to sort in a single task.

    ``gap_micros`` is either a constant or the name of the key column that holds the gap.
    """
    session_start = expr(
        f"max(if(opens_chain, start_ts, NULL)) OVER {_time_ordered_window_sql(keys, 'CURRENT ROW')}"
    )
    base_aggs = expr("max(end_ts) AS end_ts"), expr("sum(alarm_count) AS alarm_count")
    labelled = _mark(spans, keys, gap_micros).withColumn("start_ts", session_start)
    return labelled.groupBy(*keys, "start_ts").agg(*base_aggs, *agg_exprs)


class _SpanBlockRange:
    """A span's block range, from the block it starts in (``home``) to the one containing its end plus the gap (``last``)."""

    def __init__(
        self,
        gap_seconds: float,
        start: Column | str = "start_ts",
        end: Column | str = "end_ts",
    ):
        self.home = block_index(start, gap_seconds)
        self.last = block_index(end, gap_seconds, to_micros(gap_seconds))
        self.crosses = self.home != self.last

    def spread(self, spans: DataFrame, key: str) -> DataFrame:
        """Replicate each span to every ``block`` in its range, nulling all but the key and timestamps in the replicas."""
        replicated = spans.withColumn("block", explode(sequence(self.home, self.last)))
        is_start_block = col("block") == self.home
        payload_cols = [
            name for name in spans.columns if name not in (key, "start_ts", "end_ts")
        ]
        return replicated.withColumns(
            {name: when(is_start_block, col(name)) for name in payload_cols}
        )


def _mark(spans: DataFrame, keys: Sequence[str], gap_micros: int | str) -> DataFrame:
    gap_sql = f"unix_micros(start_ts) - unix_micros(max(end_ts) OVER {_time_ordered_window_sql(keys, '1 PRECEDING')})"
    return spans.withColumn(
        "opens_chain", expr(f"coalesce({gap_sql} > {gap_micros}, true)")
    )


def _time_ordered_window_sql(keys: Sequence[str], frame_end: str) -> str:
    return f"(PARTITION BY {', '.join(keys)} ORDER BY start_ts ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
