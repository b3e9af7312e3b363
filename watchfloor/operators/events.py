"""Sessionize alarms into events: sequences of one camera's alarms, each within a gap limit of the previous one.

Operators handle an event once instead of each of its alarms, so events are the unit of most analytics.
Camera ids may be integers or strings. The gap limit is inclusive, and duplicate alarms are each counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    greatest,
    inline,
    lag,
    lead,
    length,
    lit,
    lpad,
    max_by,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import total
from watchfloor.functions.times import (
    SECOND,
    micros_between,
    seconds_between,
    to_micros,
    utc_day,
)
from watchfloor.operators.chaining import (
    COARSE_GAP_SECONDS,
    block_index,
    aggregate_into_slots,
    flag_session_starts,
    merge_sessions,
    merge_sessions_single_pass,
    slot_index,
)
from watchfloor.operators.floods import has_hot_block, with_balanced_blocks
from watchfloor.operators.frames import no_broadcast, observed, scalar_aggregate, stack
from watchfloor.operators.ordered import (
    Materializer,
    with_global_row_number,
    running_sums,
    with_global_running_sum,
    with_lag,
)
from watchfloor.operators.verdicts import with_verdicts
from watchfloor.schemas import FALSE_ALARM, TRUE_ALARM
from watchfloor.sources.workspace import materialize

DEFAULT_GAP_SECONDS = 60

# Collect each event's distinct alarm types into an array column.
ALARM_TYPE_SET_COLUMNS = {"alarm_types": "alarm_type"}


def aggregate_slots_by_type(alarms: DataFrame, gap_seconds: float) -> DataFrame:
    """Return one span per camera, slot and alarm type. This is much cheaper than collecting a set per slot."""
    return aggregate_into_slots(alarms, "camera_id", gap_seconds, apart=["alarm_type"])


def sessionize(
    alarms: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
    keep: Materializer | None = None,
) -> DataFrame:
    """Return one row per event: camera, first and last alarm time, alarm count and sorted distinct alarm types.

    Pass ``keep`` if the result will be read more than once; see :func:`~watchfloor.operators.chaining.merge_sessions`.
    """
    return merge_sessions(
        aggregate_slots_by_type(alarms, gap_seconds),
        "camera_id",
        gap_seconds,
        sets=ALARM_TYPE_SET_COLUMNS,
        keep=keep,
    )


def event_spans(
    alarms: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Return the events of :func:`sessionize` without the alarm types, which are the most expensive part."""
    return merge_sessions(
        aggregate_into_slots(alarms, "camera_id", gap_seconds), "camera_id", gap_seconds
    )


def with_alarm_types_as_string(events: DataFrame) -> DataFrame:
    """Convert the ``alarm_types`` array to a comma-separated string."""
    return events.withColumn("alarm_types", array_join("alarm_types", ","))


def event_starts(
    alarms: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Return the ``camera_id`` and ``start_ts`` of every event, for analytics that only count events."""
    slots = aggregate_into_slots(alarms, "camera_id", gap_seconds)
    return (
        flag_session_starts(slots, "camera_id", gap_seconds)
        .filter("opens_chain")
        .select("camera_id", "start_ts")
    )


def daily_event_counts(
    alarms: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Count ``events`` per camera and UTC ``day`` number of their start. Days without events have no row."""
    starts = event_starts(alarms, gap_seconds)
    return starts.groupBy("camera_id", utc_day("start_ts").alias("day")).agg(
        count("*").alias("events")
    )


def event_id(rank: Column) -> Column:
    """Format an event id as ``EVT-`` followed by the rank, zero-padded to at least six digits."""
    digits = rank.cast("string")
    return concat(lit("EVT-"), lpad(digits, greatest(length(digits), lit(6)), "0"))


def numbered_events(
    alarms: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Materialize :func:`sessionize`, sorted by camera and start time, and prepend a consecutive ``event_id``."""
    return numbered_events_with_latest_ts(alarms, gap_seconds)[0]


def numbered_events_with_latest_ts(
    alarms: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> tuple[DataFrame, Column]:
    """Return :func:`numbered_events` and the latest alarm timestamp as a literal, observed during materialization."""
    events = sessionize(alarms, gap_seconds, keep=materialize)
    sorted_events, observation = observed(
        events.orderBy("camera_id", "start_ts"), end=F.max(unix_micros("end_ts"))
    )
    ranked = with_global_row_number(sorted_events, "rank").select(
        event_id(col("rank")).alias("event_id"), *events.columns
    )
    return ranked, timestamp_micros(lit(observation.get["end"]).cast("long"))


def label_alarms(
    alarms: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Label each alarm with its event id and its ``seq_no`` within the event, ordered by time and alarm id.

    Alarms are only sorted within their slot, so an event of any length is labelled in parallel.
    """
    block_keys = ["camera_id", "block"]
    events_started = col("opened")
    flagged = flag_session_starts(
        aggregate_into_slots(alarms, "camera_id", gap_seconds), "camera_id", gap_seconds
    )
    slots = materialize(
        flagged.withColumn(
            "opened",
            count_if("opens_chain").over(
                Window.partitionBy(*block_keys).orderBy("start_ts")
            ),
        )
        .withColumn(
            "so_far",
            F.sum("alarm_count").over(
                Window.partitionBy(*block_keys, events_started).orderBy("start_ts")
            ),
        )
        .select(*block_keys, "slot", "alarm_count", "opened", "so_far")
    )
    ranked = slots.join(no_broadcast(_compute_block_offsets(slots)), block_keys).select(
        "camera_id",
        "slot",
        (col("events_before") + events_started).alias("rank"),
        expr("so_far - alarm_count + if(opened = 0, alarms_before, 0)").alias(
            "earlier_alarms"
        ),
    )
    return (
        _with_slot_row_number(alarms, gap_seconds)
        .join(no_broadcast(ranked), ["camera_id", "slot"])
        .select(
            "alarm_id",
            "camera_id",
            event_id(col("rank")).alias("event_id"),
            (col("earlier_alarms") + col("place")).alias("seq_no"),
        )
    )


def _compute_block_offsets(slots: DataFrame) -> DataFrame:
    """For each block, count the preceding events across all cameras and the alarms carried over from the last one."""
    blocks = slots.groupBy("camera_id", "block").agg(
        F.max("opened").alias("events"),
        max_by("so_far", "slot").alias("alarms_of_last"),
    )
    ranked = with_global_running_sum(
        blocks.orderBy("camera_id", "block"), "last_rank", col("events")
    )
    alarm_offsets = ranked.select(
        "camera_id",
        (col("block") + 1).alias("next_block"),
        F.sum("alarms_of_last")
        .over(Window.partitionBy("last_rank").orderBy("block"))
        .alias("alarms_before"),
    ).withColumnRenamed("next_block", "block")
    event_offsets = ranked.select(
        "camera_id", "block", (col("last_rank") - col("events")).alias("events_before")
    )
    return event_offsets.join(
        no_broadcast(alarm_offsets), ["camera_id", "block"], "left"
    )


def _with_slot_row_number(alarms: DataFrame, gap_seconds: float) -> DataFrame:
    slot_keys = ["camera_id", "slot"]
    order = ["alarm_ts", "alarm_id"]
    slotted_alarms = alarms.select(
        "camera_id", *order, slot_index("alarm_ts", gap_seconds).alias("slot")
    )
    if has_hot_block(alarms):
        alarms_with_block = with_balanced_blocks(slotted_alarms, ["camera_id", *order])
        return running_sums(
            alarms_with_block, slot_keys, order, col("block"), place=lit(1)
        )
    return slotted_alarms.withColumn(
        "place", row_number().over(Window.partitionBy(*slot_keys).orderBy(*order))
    )


def event_outcomes(
    alarms: DataFrame, dispositions: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Roll up alarm verdicts to events. An event is a true alarm if any of its alarms is."""
    slots = aggregate_into_slots(
        with_verdicts(alarms, dispositions),
        "camera_id",
        gap_seconds,
        count_if("judged").alias("judged_count"),
        *_verdict_aggregates(),
    )
    events = merge_sessions(
        slots,
        "camera_id",
        gap_seconds,
        F.sum("judged_count").alias("judged_count"),
        *_verdict_aggregates(),
    )
    verdict = (
        when(col("is_true"), TRUE_ALARM)
        .when(col("is_false"), FALSE_ALARM)
        .otherwise("unresolved")
    )
    return events.select(
        "camera_id",
        "start_ts",
        "alarm_count",
        "judged_count",
        verdict.alias("verdict"),
        seconds_between("start_ts", "acknowledged_at").alias("first_ack_seconds"),
        "dispatched",
    )


def _verdict_aggregates() -> list[Column]:
    flags = [
        bool_or(flag).alias(flag) for flag in ("is_true", "is_false", "dispatched")
    ]
    return [*flags, F.min("acknowledged_at").alias("acknowledged_at")]


def idle_periods(alarms: DataFrame, min_idle_seconds: float = 72 * 3600) -> DataFrame:
    """Find each camera's idle periods longer than ``min_idle_seconds``. Ongoing ones end at the latest alarm overall."""
    slots = aggregate_into_slots(alarms, "camera_id", min_idle_seconds)
    reversed_block = -block_index("start_ts", min_idle_seconds)
    return (
        with_lag(
            slots,
            "resumed",
            col("start_ts"),
            ["camera_id"],
            [desc("slot")],
            reversed_block,
        )
        .withColumnRenamed("end_ts", "idle_from")
        .withColumn(
            "idle_until",
            coalesce("resumed", scalar_aggregate(alarms, F.max("alarm_ts"))),
        )
        .filter(micros_between("idle_from", "idle_until") > to_micros(min_idle_seconds))
        .select(
            "camera_id",
            "idle_from",
            "idle_until",
            seconds_between("idle_from", "idle_until").alias("idle_seconds"),
            col("resumed").isNull().alias("still_idle"),
        )
    )


def sweep_gap_limits(
    alarms: DataFrame, gaps_seconds: Sequence[int] = (0, 15, 30, 60, 120, 300, 900)
) -> DataFrame:
    """Compare gap limits by the number and size of the events that each one produces."""
    fine_gaps = [gap for gap in gaps_seconds if gap < COARSE_GAP_SECONDS]
    coarse_gaps = [gap for gap in gaps_seconds if gap >= COARSE_GAP_SECONDS]
    return stack(
        _summarise_event_sizes(_events_by_gap_limit(alarms, gaps), gaps)
        for gaps in (fine_gaps, coarse_gaps)
        if gaps
    )


def _events_by_gap_limit(alarms: DataFrame, gaps: Sequence[int]) -> DataFrame:
    """Return the events for each limit, tagged with its ``gap`` in microseconds. All limits share one sort per block."""
    min_gap, gap = min(gaps), col("gap")
    slots = aggregate_into_slots(alarms, "camera_id", min_gap)
    if not max(gaps):
        # With a zero gap limit, each slot is a single timestamp and already a complete event.
        return slots.withColumn("gap", lit(0))
    block_window = Window.partitionBy("camera_id", "block").orderBy("slot")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    slots = slots.withColumn("block", block_index("start_ts", min_gap)).withColumns(
        {
            "pause_before": micros_between(
                lag("end_ts").over(block_window), "start_ts"
            ),
            "pause_after": micros_between(
                "end_ts", lead("start_ts").over(block_window)
            ),
            "alarms_so_far": F.sum("alarm_count").over(running_window),
        }
    )
    event_ends = []
    for limit in dict.fromkeys(map(to_micros, gaps)):
        is_start, is_end = (
            coalesce(col(gap_col) > limit, lit(True))
            for gap_col in ("pause_before", "pause_after")
        )
        start_ts = F.max(when(is_start, col("start_ts"))).over(running_window)
        alarms_before = F.max(
            when(is_start, col("alarms_so_far") - col("alarm_count"))
        ).over(running_window)
        alarm_count = (col("alarms_so_far") - alarms_before).alias("alarm_count")
        event_ends.append(
            when(
                is_end,
                struct(
                    lit(limit).cast("long").alias("gap"),
                    start_ts.alias("start_ts"),
                    alarm_count,
                ),
            )
        )
    slots_with_ends = slots.withColumn("endings", array(*event_ends))
    block_events = slots_with_ends.select(
        "camera_id", "end_ts", inline("endings")
    ).filter(gap.isNotNull())
    is_complete = block_index(
        "start_ts", min_gap, -gap - to_micros(min_gap)
    ) == block_index("end_ts", min_gap, gap)
    return stack(
        [
            block_events.filter(is_complete),
            merge_sessions_single_pass(
                block_events.filter(~is_complete), ["camera_id", "gap"], "gap"
            ),
        ]
    )


def _summarise_event_sizes(events: DataFrame, gaps: Sequence[int]) -> DataFrame:
    summaries = []
    for gap in gaps:
        matches_gap = col("gap") == to_micros(gap)
        alarm_count, duration = (
            when(matches_gap, value) for value in (col("alarm_count"), col("length"))
        )
        summaries.append(
            struct(
                lit(gap).alias("gap_seconds"),
                count(alarm_count).alias("event_count"),
                count_if(alarm_count == 1).alias("single_alarm_events"),
                F.max(alarm_count).alias("max_alarm_count"),
                (F.max(duration) / SECOND).alias("max_duration_seconds"),
            )
        )
    events_with_duration = events.withColumn(
        "length", micros_between("start_ts", "end_ts")
    )
    return events_with_duration.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def noise_reduction(
    alarms: DataFrame,
    cameras: DataFrame,
    sites: DataFrame,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Compute the fraction by which sessionization reduces each site's alarm load."""
    per_camera = (
        flag_session_starts(
            aggregate_into_slots(alarms, "camera_id", gap_seconds),
            "camera_id",
            gap_seconds,
        )
        .groupBy("camera_id")
        .agg(
            F.sum("alarm_count").alias("alarm_count"),
            count_if("opens_chain").alias("event_count"),
        )
    )
    per_site = (
        cameras.join(per_camera, "camera_id", "left")
        .groupBy("site_id")
        .agg(
            count("*").alias("camera_count"),
            total("alarm_count").alias("alarm_count"),
            total("event_count").alias("event_count"),
        )
    )
    return (
        sites.select("site_id", "customer_id")
        .join(per_site, "site_id", "left")
        .fillna(0, ["camera_count", "alarm_count", "event_count"])
        .withColumn("reduction", 1 - try_divide("event_count", "alarm_count"))
    )
