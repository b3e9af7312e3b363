"""Detect cameras at the same site that fire together: shared incidents, co-firing pairs and groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from watchfloor.functions.times import micros_between, to_micros
from watchfloor.operators.chaining import (
    aggregate_into_slots,
    label_sessions,
    slot_index,
)
from watchfloor.operators.components import connected_components
from watchfloor.operators.events import DEFAULT_GAP_SECONDS, event_starts
from watchfloor.operators.frames import no_broadcast
from watchfloor.sources.workspace import materialize

CAMERAS_PER_TILE = 2000


def site_incidents(
    alarms: DataFrame, cameras: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Sessionize alarms by site and return the sessions that involve at least two cameras.

    Sessionization runs on one row per site and slot. Distinct cameras are counted in a separate
    aggregation to avoid collecting a large set for sites with many cameras.
    """
    camera_slots = materialize(
        aggregate_into_slots(alarms, "camera_id", gap_seconds).join(
            cameras.select("camera_id", "site_id"), "camera_id"
        )
    )
    site_slots = camera_slots.groupBy("site_id", "slot").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts")
    )
    incidents = label_sessions(site_slots, "site_id", gap_seconds).select(
        "site_id", "slot", "chain_start"
    )
    return (
        camera_slots.join(no_broadcast(incidents), ["site_id", "slot"])
        .groupBy("site_id", "chain_start")
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("alarm_count").alias("alarm_count"),
            count_distinct("camera_id").alias("camera_count"),
            F.min(when(col("start_ts") == col("chain_start"), col("camera_id"))).alias(
                "first_camera_id"
            ),
        )
        .filter(col("camera_count") > 1)
        .withColumnRenamed("chain_start", "start_ts")
    )


def co_firing_pairs(
    alarms: DataFrame,
    cameras: DataFrame,
    within_seconds: float = 60,
    min_matches: int = 3,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Find same-site camera pairs whose events start at most ``within_seconds`` apart at least ``min_matches`` times."""
    starts = _site_event_starts(alarms, cameras, gap_seconds)
    event_counts = starts.groupBy("camera_id").count()
    return (
        _count_pair_matches(starts, within_seconds, min_matches)
        .join(event_counts.toDF("camera_a", "events_a"), "camera_a")
        .join(event_counts.toDF("camera_b", "events_b"), "camera_b")
        .select(
            "camera_a", "camera_b", "site_id", "match_count", "events_a", "events_b"
        )
    )


def co_firing_groups(
    alarms: DataFrame,
    cameras: DataFrame,
    within_seconds: float = 60,
    min_matches: int = 3,
    gap_seconds: float = DEFAULT_GAP_SECONDS,
) -> DataFrame:
    """Assign each camera to its connected component in the co-firing graph, identified by the lowest camera id."""
    edges = _count_pair_matches(
        _site_event_starts(alarms, cameras, gap_seconds), within_seconds, min_matches
    )
    members = connected_components(
        edges.select("camera_a", "camera_b")
    ).withColumnRenamed("node", "camera_id")
    groups = members.groupBy("component").agg(
        F.min("camera_id").alias("lowest"), count("*").alias("size")
    )
    return cameras.join(members.join(groups, "component"), "camera_id", "left").select(
        "camera_id",
        "site_id",
        coalesce("lowest", "camera_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )


def _site_event_starts(
    alarms: DataFrame, cameras: DataFrame, gap_seconds: float
) -> DataFrame:
    """Return event starts with their site and ``tiles``, the number of salt buckets for that site's cameras."""
    salt_counts = cameras.groupBy("site_id").agg(
        ceil(count("*") / CAMERAS_PER_TILE).alias("tiles")
    )
    camera_sites = cameras.select("camera_id", "site_id").join(salt_counts, "site_id")
    return materialize(
        event_starts(alarms, gap_seconds).join(camera_sites, "camera_id")
    )


def _count_pair_matches(
    starts: DataFrame, within_seconds: float, min_matches: int
) -> DataFrame:
    """Count matching events per camera pair with a band join on site, time slot and salt (``tile``).

    The earlier event is joined to its own slot and the next, so only events in the same or adjacent slots
    are compared and the cost scales with the number of matches rather than the size of the site.
    Salting distributes the matches across tasks even if all cameras at a large site fire at once.
    """
    slot = slot_index("start_ts", within_seconds)
    event = struct("start_ts", "camera_id")
    salt = pmod(xxhash64("camera_id"), "tiles")
    all_salts = sequence(lit(0), col("tiles") - 1)
    earlier_events = starts.select(
        "site_id",
        explode(array(slot, slot + 1)).alias("slot"),
        salt.alias("tile"),
        event.alias("leader"),
    )
    later_events = starts.select(
        "site_id",
        slot.alias("slot"),
        explode(all_salts).alias("tile"),
        event.alias("follower"),
    )
    pair = col("leader.camera_id"), col("follower.camera_id")
    return (
        earlier_events.join(no_broadcast(later_events), ["site_id", "slot", "tile"])
        .filter((col("leader") < col("follower")) & (pair[0] != pair[1]))
        .filter(
            micros_between("leader.start_ts", "follower.start_ts")
            <= to_micros(within_seconds)
        )
        .groupBy(
            least(*pair).alias("camera_a"), greatest(*pair).alias("camera_b"), "site_id"
        )
        .agg(count("*").alias("match_count"))
        .filter(col("match_count") >= min_matches)
    )
