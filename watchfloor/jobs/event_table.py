"""An incrementally updated event table that merges new alarms without rereading historical ones."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    size,
    timestamp_micros,
    when,
)

from watchfloor.functions.times import DAY, add_micros, to_micros, utc_day
from watchfloor.operators.chaining import merge_sessions
from watchfloor.operators.events import (
    DEFAULT_GAP_SECONDS,
    ALARM_TYPE_SET_COLUMNS,
    aggregate_slots_by_type,
)
from watchfloor.operators.frames import broadcast_if_small, stack
from watchfloor.operators.ordered import last_per_key
from watchfloor.sources.versioned import NO_VERSION, KeyedTable
from watchfloor.sources.workspace import materialize

_EVENT_COLUMNS = ["camera_id", "start_ts", "end_ts", "alarm_count", "alarm_types"]
_SCHEMA = (
    "camera_id string, start_ts timestamp, end_ts timestamp, alarm_count bigint, alarm_types array<string>, "
    "added_alarms bigint, stored_events bigint"
)
_MAX_DAY_RANGES = 16


class EventTable:
    """An event table stored at ``path``, always equivalent to sessionizing all ingested alarms at once.

    This holds because an event's start and end timestamps fully determine the effect of a new alarm: it can
    fall inside the event, extend it, or merge it with an adjacent event.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = DEFAULT_GAP_SECONDS
    ) -> None:
        self.gap_seconds = gap_seconds
        self.table = KeyedTable(
            spark, path, _SCHEMA, ["camera_id", "start_ts"], sort_by=["start_ts"]
        )

    def merge(self, batch_id: int, alarms: DataFrame) -> None:
        """Merge a batch of alarms, however late they arrive. Batch IDs increase from 0, and replays are skipped."""
        last_batch_id = self.table.version
        if batch_id <= last_batch_id:
            return
        new_intervals = aggregate_slots_by_type(alarms, self.gap_seconds).withColumn(
            "is_stored", lit(False)
        )
        if last_batch_id == NO_VERSION:
            self.table.replace(batch_id, self._chain(new_intervals))
            return
        new_intervals = materialize(new_intervals)
        changed_events = self._chain(
            stack([new_intervals, self._stored_near(new_intervals)])
        ).filter(col("added_alarms") > 0)
        # Upsert each changed event under its start timestamp, and tombstone the other keys merged into it.
        keyed_events = changed_events.withColumn(
            "key", explode(array_union(array("start_ts"), "stored_starts"))
        )
        changes = keyed_events.withColumn(
            "deleted", col("key") != col("start_ts")
        ).withColumn("start_ts", col("key"))
        self.table.upsert(batch_id, changes)

    def events(self) -> DataFrame:
        """Return all events, with each one's counts of alarms added by the last batch and previously stored events."""
        in_last_batch = col("batch") == self.table.version
        return self.table.read().select(
            *_EVENT_COLUMNS,
            when(in_last_batch, col("added_alarms")).otherwise(0).alias("added_alarms"),
            when(in_last_batch, col("stored_events"))
            .otherwise(1)
            .alias("stored_events"),
        )

    def _stored_near(self, new_intervals: DataFrame) -> DataFrame:
        """Return stored events for the cameras and days that new alarms may affect, as one interval per alarm type."""
        gap_micros = to_micros(self.gap_seconds)
        days = sequence(
            utc_day(add_micros("start_ts", -gap_micros)),
            utc_day(add_micros("end_ts", gap_micros)),
        )
        affected_camera_days = materialize(
            new_intervals.select("camera_id", explode(days).alias("day")).distinct()
        )
        overlap_predicates = [
            (col("end_ts") >= _day_start(first_day))
            & (col("start_ts") < _day_start(last_day + 1))
            for first_day, last_day in _get_day_ranges(affected_camera_days)
        ]
        # Files are clustered by time, so the scan skips those that overlap no affected day.
        candidates = (
            self.table.all_versions()
            .filter(reduce(or_, overlap_predicates, lit(False)))
            .withColumn(
                "day", explode(sequence(utc_day("start_ts"), utc_day("end_ts")))
            )
            .join(
                broadcast_if_small(affected_camera_days),
                ["camera_id", "day"],
                "left_semi",
            )
        )
        # Events only grow and a tombstone spans the merged event, so the candidates include each key's latest version.
        return (
            last_per_key(candidates, self.table.keys, ["batch"])
            .filter("deleted IS NOT TRUE")
            .select(
                *_EVENT_COLUMNS, posexplode("alarm_types").alias("place", "alarm_type")
            )
            .withColumns(
                {
                    "alarm_count": when(col("place") == 0, col("alarm_count")),
                    "is_stored": lit(True),
                }
            )
        )

    def _chain(self, intervals: DataFrame) -> DataFrame:
        is_stored = col("is_stored")
        added_alarms = when(~is_stored, col("alarm_count"))
        stored_start = when(is_stored, col("start_ts"))
        return merge_sessions(
            intervals.withColumns(
                {"added_alarms": added_alarms, "stored_start": stored_start}
            ),
            "camera_id",
            self.gap_seconds,
            F.sum("added_alarms").alias("added_alarms"),
            sets={**ALARM_TYPE_SET_COLUMNS, "stored_starts": "stored_start"},
        ).withColumn("stored_events", size("stored_starts"))


def _get_day_ranges(affected_camera_days: DataFrame) -> list[tuple[int, int]]:
    """Return up to ``_MAX_DAY_RANGES`` ranges covering all affected days, split at the largest gaps.

    Only distinct days are collected to the driver, so the date range bounds the size of the collect.
    """
    days = sorted(
        day for (day,) in affected_camera_days.select("day").distinct().collect()
    )
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(days)
        if next_day - prev_day > 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_DAY_RANGES - 1]
    boundaries = sorted(
        [*days[:1], *(day for gap in largest_gaps for day in gap), *days[-1:]]
    )
    return list(zip(boundaries[0::2], boundaries[1::2]))


def _day_start(day: int) -> Column:
    return timestamp_micros(lit(day * DAY))
