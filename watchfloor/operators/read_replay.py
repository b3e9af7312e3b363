"""Point-in-time replay of logged reads against the store as of each read's arrival.

Joining each read to every alarm of its camera would be quadratic for high-volume cameras. Instead, reads are
numbered per camera, so each alarm version is visible to a contiguous range of read numbers. As in a segment tree,
the range is split into aligned *segments* with power-of-two lengths, and each segment keeps only its latest
alarms. A read falls in one segment per level, so it merges a logarithmic number of short lists.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from watchfloor.functions.numbers import floor_log2, int_div, power_of_two
from watchfloor.functions.times import timestamp_lit
from watchfloor.operators.frames import no_broadcast, stack
from watchfloor.operators.ordered import running_sums
from watchfloor.operators.recent import (
    explode_alarm_lists,
    list_tail,
    build_recent_lists,
)
from watchfloor.operators.requests import MAX_READ_LIMIT, arrival_block
from watchfloor.operators.upserts import with_replaced_version
from watchfloor.sources.workspace import materialize

# Longer segments replicate their list to each chunk of 2**8 reads, which bounds the rows per join key.
_MAX_SEGMENT_LEVEL = 8

_ANSWER_FIELDS = ("event_ts", "alarm_id", "alarm_type")
_VERSION_COLUMNS = ["camera_id", *_ANSWER_FIELDS, "written_by", "written_at_index"]


def replay_reads(reads: DataFrame, payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per read and alarm in its response, given the initial store and the accepted payloads."""
    reads = reads.filter(col("limit").isNotNull())
    is_read = col("limit").isNotNull()
    timeline = materialize(stack([reads, _visibility_changes(payloads, stored)]))
    running_counts = _running_sums_by_arrival(timeline, reads=is_read.cast("long"))
    # Number reads in reverse so that the range starts at 0 in the common case of an alarm that is never replaced.
    numbered = materialize(
        running_counts.withColumn("later_reads", col("reads_total") - col("reads"))
    )
    ranges = _visible_ranges(
        numbered.filter(~is_read), stored, numbered.filter(is_read)
    )
    return _resolve_read_results(numbered.filter(is_read), _segment_lists(ranges))


def cache_hit_rates(
    reads: DataFrame,
    payloads: DataFrame,
    stored: DataFrame,
    sizes: Sequence[int] = (5, 10, 20, 50, 100, 1000),
) -> DataFrame:
    """Compute the hit rate that a per-camera cache of each size would have had on the logged reads.

    A hit requires the cache to hold at least as many alarms as were requested. A read therefore
    misses if its limit exceeds either the cache size or its camera's alarm count at the time of the read.
    """
    # Seed the timeline with one row per camera from the initial store, ordered before all requests.
    initial_counts = (
        stored.groupBy("camera_id")
        .count()
        .withColumn("received_at", timestamp_lit(datetime.min))
    )
    valid_reads = reads.filter(col("limit").isNotNull())
    timeline = materialize(
        stack([initial_counts, valid_reads, _visibility_changes(payloads, stored)])
    )
    count_delta = (
        when(col("appears"), 1)
        .when(~col("appears"), -1)
        .otherwise(coalesce("count", lit(0)))
    )
    has_enough_alarms = col("alarms") >= col("limit")
    hits = {
        size: count_if(has_enough_alarms & (col("limit") <= size)) for size in sizes
    }
    rates = [
        struct(
            lit(size).alias("cache_size"),
            count("*").alias("read_count"),
            hits[size].alias("hit_count"),
            try_divide(hits[size], count("*")).alias("hit_rate"),
        )
        for size in sizes
    ]
    return (
        _running_sums_by_arrival(timeline, alarms=count_delta)
        .filter(col("limit").isNotNull())
        .agg(array(*rates).alias("rates"))
        .select(inline("rates"))
    )


def _running_sums_by_arrival(timeline: DataFrame, **values: Column) -> DataFrame:
    return running_sums(
        timeline,
        ["camera_id"],
        ["received_at", "request_id"],
        arrival_block(),
        **values,
    )


def _visibility_changes(payloads: DataFrame, stored: DataFrame) -> DataFrame:
    """Emit change rows per payload: ``appears`` is true for the new version and false for any version it replaces."""

    def build_change(version: Column, appears: bool) -> Column:
        return struct(
            *(
                version[name].alias(name)
                for name in ("camera_id", "event_ts", "alarm_type")
            ),
            version["request_id"].alias("written_by"),
            version["payload_index"].alias("written_at_index"),
            lit(appears).alias("appears"),
        )

    changes = array(
        build_change(struct(*payloads.columns), True),
        build_change(col("replaced"), False),
    )
    return (
        with_replaced_version(payloads, stored)
        .select("received_at", "request_id", "alarm_id", inline(changes))
        .filter(col("camera_id").isNotNull())
    )


def _visible_ranges(
    changes: DataFrame, stored: DataFrame, reads: DataFrame
) -> DataFrame:
    """Return the read numbers ``[low, high)`` each version is visible to. Stored rows are visible from the start."""
    bounds = (
        stack([changes, stored.select("camera_id", *_ANSWER_FIELDS)])
        .groupBy(*_VERSION_COLUMNS)
        .agg(
            F.max(when(~col("appears"), col("later_reads"))).alias("low"),
            F.max(when(col("appears"), col("later_reads"))).alias("high"),
        )
    )
    return (
        bounds.join(reads.select("camera_id", "reads_total").distinct(), "camera_id")
        .withColumns(
            {"low": coalesce("low", lit(0)), "high": coalesce("high", "reads_total")}
        )
        .filter(col("low") < col("high"))
    )


def _segment_lists(ranges: DataFrame) -> DataFrame:
    """Collect the latest ``alarms`` per camera and segment. Segment ``i`` of a level starts at ``i * 2**level``."""
    level = col("level")
    length = power_of_two(col("level"))
    start = int_div(col("low") + length - 1, length)
    end = int_div(col("high"), length)
    # At each level, keep the segments that are fully inside the range but whose sibling is not.
    boundary_segments = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    segments = (
        ranges.withColumn(
            "level", explode(sequence(lit(0), floor_log2(col("high") - col("low"))))
        )
        .filter(start < end)
        .withColumn("segment", explode(boundary_segments))
        .filter(col("segment").isNotNull())
    )
    lists = build_recent_lists(
        segments, MAX_READ_LIMIT, ["camera_id", "level", "segment"], _ANSWER_FIELDS
    )
    num_chunks = power_of_two(greatest(level - _MAX_SEGMENT_LEVEL, lit(0)))
    chunks = sequence(
        col("segment") * num_chunks, (col("segment") + 1) * num_chunks - 1
    )
    return lists.withColumn("segment", explode(chunks)).withColumn(
        "level", least(level, lit(_MAX_SEGMENT_LEVEL))
    )


def _resolve_read_results(reads: DataFrame, lists: DataFrame) -> DataFrame:
    limit = col("limit")
    levels = sequence(
        lit(0), least(floor_log2(col("reads_total")), lit(_MAX_SEGMENT_LEVEL))
    )
    results = (
        reads.select(
            "request_id",
            "camera_id",
            "limit",
            "later_reads",
            explode(levels).alias("level"),
        )
        .withColumn("segment", int_div(col("later_reads"), power_of_two(col("level"))))
        .join(no_broadcast(lists), ["camera_id", "level", "segment"])
        # Truncate the lists before grouping, because a sort-based aggregation would sort entire input rows.
        .withColumn("alarms", list_tail(col("alarms"), limit))
        .groupBy("request_id", "camera_id", "limit")
        .agg(sort_array(flatten(collect_list("alarms"))).alias("alarms"))
        .select(
            "request_id", "camera_id", list_tail(col("alarms"), limit).alias("alarms")
        )
    )
    return explode_alarm_lists(results).select(
        "request_id", "seq_no", "camera_id", "alarm_id", "event_ts", "alarm_type"
    )
