"""Maintain each camera's latest alarms in bounded state, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import last_per_key
from watchfloor.operators.recent import (
    LIST_SCHEMA,
    validate_list_size,
    explode_alarm_lists,
    build_recent_lists,
)
from watchfloor.sources.versioned import KeyedTable
from watchfloor.sources.workspace import materialize
from watchfloor.streaming.base import EVERY_MINUTE, StreamJob, Trigger

DEFAULT_LIST_SIZE = 50

_ALARM = ["camera_id", "alarm_id"]


class LatestAlarmsStream(StreamJob):
    """Retains at most ``size`` alarms per camera and emits the camera's full list whenever it changes.

    A redelivered alarm replaces its previous version, even if the new version is too old for the list. This
    requires joining the whole batch to the stored entries on alarm id, which spreads a high-volume camera across
    all tasks. State is therefore a keyed table rather than Spark's state store, which would send each camera to
    a single task.

    Alarms evicted from the list are not retained, so a stream whose corrections move alarms back in time or to other
    cameras needs the store-backed ``LatestAlarmsCache``.
    """

    def __init__(
        self, spark: SparkSession, path: str, size: int = DEFAULT_LIST_SIZE
    ) -> None:
        super().__init__(spark, path)
        self.size = validate_list_size(size)
        self.table = KeyedTable(
            spark, f"{path}/lists", LIST_SCHEMA, ["camera_id"], sort_by=["camera_id"]
        )

    def start(
        self, alarms: DataFrame, *, trigger: Trigger = EVERY_MINUTE
    ) -> list[StreamingQuery]:
        return [self._each_batch("lists", alarms, self._merge, trigger)]

    def entries(self) -> DataFrame:
        """Return each camera's last emitted list, one row per alarm."""
        return explode_alarm_lists(self.table.read().drop("batch"))

    def _merge(self, alarms: DataFrame, batch_id: int) -> None:
        incoming_alarms = materialize(
            last_per_key(alarms, _ALARM, ["ingested_at", "event_ts"])
        )
        prev_lists = materialize(
            self.table.matching(incoming_alarms.select("camera_id"), batch_id - 1).drop(
                "batch"
            )
        )
        unchanged_alarms = explode_alarm_lists(prev_lists).join(
            incoming_alarms, _ALARM, "left_anti"
        )
        new_lists = build_recent_lists(
            stack([unchanged_alarms, incoming_alarms]), self.size
        )
        self.table.upsert(
            batch_id, new_lists.join(prev_lists, ["camera_id", "alarms"], "left_anti")
        )
