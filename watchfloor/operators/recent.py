"""Most recent alarms per camera: the top N by ``(event_ts, alarm_id)``, returned oldest first.

A *list* is one row per camera with an ``alarms`` array in that order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from watchfloor.operators.frames import stack
from watchfloor.operators.ordered import top_n_per_key
from watchfloor.operators.requests import DEFAULT_READ_LIMIT, MAX_READ_LIMIT
from watchfloor.sources.workspace import materialize

ENTRY_FIELDS = ("event_ts", "alarm_id", "alarm_type", "metadata")
LIST_SCHEMA = (
    "camera_id string, "
    "alarms array<struct<event_ts: timestamp, alarm_id: string, alarm_type: string, metadata: string>>"
)

_READ_SALT_BUCKETS = 256


def validate_list_size(size: int) -> int:
    if size < 1:
        raise ValueError(f"a list must hold at least one alarm, got {size}")
    return size


def build_recent_lists(
    stored: DataFrame,
    size: int,
    keys: Sequence[str] = ("camera_id",),
    fields: Sequence[str] = ENTRY_FIELDS,
) -> DataFrame:
    """Collect the latest ``size`` alarms per key into a list. Rows are pruned before the shuffle."""
    latest = top_n_per_key(
        stored.select(*keys, *fields), keys, [desc("event_ts"), desc("alarm_id")], size
    )
    return latest.groupBy(*keys).agg(
        sort_array(collect_list(struct(*fields))).alias("alarms")
    )


def list_tail(alarms: Column, size: Column | int) -> Column:
    """Return the last ``size`` entries of a list, or the whole list if it is shorter."""
    return F.slice(alarms, greatest(F.size(alarms) - size + 1, lit(1)), size)


def explode_alarm_lists(lists: DataFrame) -> DataFrame:
    """Explode lists into one row per alarm, with ``seq_no`` starting at 1 for the oldest."""
    key_columns = [name for name in lists.columns if name != "alarms"]
    entries = lists.select(*key_columns, posexplode("alarms").alias("place", "entry"))
    return entries.select(*key_columns, (col("place") + 1).alias("seq_no"), "entry.*")


def recent_events(
    stored: DataFrame, limit: int = DEFAULT_READ_LIMIT, camera_id: str | None = None
) -> DataFrame:
    """Return the latest ``limit`` stored alarms per camera, optionally filtered to one camera."""
    if not 1 <= limit <= MAX_READ_LIMIT:
        raise ValueError(f"limit must be from 1 to {MAX_READ_LIMIT}, got {limit}")
    if camera_id is not None:
        stored = stored.filter(col("camera_id") == camera_id)
    return explode_alarm_lists(build_recent_lists(stored, limit))


def serve_read_requests(reads: DataFrame, stored: DataFrame) -> DataFrame:
    """Serve parsed read requests, each with its own camera and limit, from a single snapshot of the store.

    A camera's list is sliced once per distinct limit and salt. Salting the join key spreads the reads of a
    hot camera across many tasks.
    """
    join_keys = ["camera_id", "limit", "salt"]
    reads = reads.withColumn(
        "salt", pmod(xxhash64("request_id"), lit(_READ_SALT_BUCKETS))
    )
    lists = build_recent_lists(stored, MAX_READ_LIMIT, fields=("event_ts", "alarm_id"))
    results = (
        reads.select(*join_keys)
        .distinct()
        .join(lists, "camera_id")
        .select(
            *join_keys, list_tail(col("alarms.alarm_id"), col("limit")).alias("ids")
        )
    )
    is_valid = col("limit").isNotNull()
    ids = coalesce("ids", array())
    return reads.join(results, join_keys, "left").select(
        "request_id",
        "camera_id",
        when(is_valid, "ok").otherwise("invalid_limit").alias("status"),
        when(is_valid, F.size(ids).cast("long")).alias("returned_count"),
        when(is_valid, array_join(ids, ",")).alias("alarm_ids"),
    )


def refresh_recent_lists(
    lists: DataFrame,
    upserted: DataFrame,
    load_stored: Callable[[DataFrame], DataFrame],
    size: int,
) -> DataFrame:
    """Return updated lists for the cameras affected by an upsert. A camera with no alarms left gets an empty list.

    ``upserted`` holds the current row of each upserted alarm, and ``load_stored`` returns the post-upsert alarms
    of the given cameras. Most lists are updated incrementally. A previously full list that shrank, or whose first
    entry is now older than before, may be missing an alarm, so only those lists are rebuilt from the store.
    """
    added = build_recent_lists(upserted, size).withColumnRenamed("alarms", "gained")
    removed = (
        explode_alarm_lists(lists)
        .join(upserted, "alarm_id", "left_semi")
        .groupBy("camera_id")
        .agg(collect_list(struct(*ENTRY_FIELDS)).alias("lost"))
    )
    old = _coalesce_to_empty_array("alarms")
    new = col("merged")
    merged = sort_array(
        concat(
            array_except(old, _coalesce_to_empty_array("lost")),
            _coalesce_to_empty_array("gained"),
        )
    )
    needs_rebuild = (F.size(old) >= size) & (
        (F.size(new) < size) | (_oldest_entry_key(new) < _oldest_entry_key(old))
    )
    affected = materialize(
        added.join(removed, "camera_id", "full")
        .join(lists, "camera_id", "left")
        .withColumn("merged", list_tail(merged, size))
        .select("camera_id", new.alias("alarms"), needs_rebuild.alias("incomplete"))
    )
    to_rebuild = affected.filter("incomplete").select("camera_id")
    reloaded = build_recent_lists(load_stored(to_rebuild), size)
    rebuilt = to_rebuild.join(reloaded, "camera_id", "left").withColumn(
        "alarms", _coalesce_to_empty_array("alarms")
    )
    return stack([affected.filter(~col("incomplete")).drop("incomplete"), rebuilt])


def _coalesce_to_empty_array(column: str) -> Column:
    return coalesce(column, array())


def _oldest_entry_key(alarms: Column) -> Column:
    first = get(alarms, 0)
    return struct(
        first["event_ts"].alias("event_ts"), first["alarm_id"].alias("alarm_id")
    )
