"""Queries for event sessionization, trailing counts and gaps between alarms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from watchfloor.functions.times import Instant, timestamp_lit
from watchfloor.jobs.event_table import EventTable
from watchfloor.operators import co_firing, events, gaps, trailing
from watchfloor.operators.raw_alarms import parse_alarms
from watchfloor.sources import exports
from watchfloor.sources.tables import read_table, read_tables
from watchfloor.sources.workspace import create_scratch_dir

FEATURE_WINDOWS = {
    "count_2500ms": 2.5,
    "count_1m": 60,
    "count_1h": 3600,
    "count_1d": 86400,
}


def sessionize(
    spark: SparkSession, data_dir: str, gap_seconds: int = events.DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Sessionize each camera's alarms into events, with start time, end time, alarm count and alarm types."""
    return events.with_alarm_types_as_string(
        events.sessionize(read_table(spark, data_dir, "alarms"), gap_seconds)
    )


def number_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each alarm with its event's consecutive id and its sequence number within that event."""
    return events.label_alarms(read_table(spark, data_dir, "alarms"))


def export_events(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Sessionize the stored alarms into numbered events, export them to CSV and read the export back."""
    path = path or create_scratch_dir(spark, "events")
    exports.export_events(
        events.numbered_events(read_table(spark, data_dir, "alarms")), path
    )
    exported_df = exports.read_export(spark, path, exports.EVENT_EXPORT_SCHEMA)
    return exported_df.withColumnsRenamed({"start": "start_utc", "end": "end_utc"})


def incremental_event_grouping(
    spark: SparkSession, data_dir: str, cutover: Instant = "2026-06-14"
) -> DataFrame:
    """Build the event table from raw alarms received before ``cutover``, then incrementally merge the rest."""
    raw_df = read_table(spark, data_dir, "raw_alarms")
    is_before_cutover = col("received_at") < timestamp_lit(cutover)
    table = EventTable(spark, create_scratch_dir(spark, "events"))
    table.merge(0, parse_alarms(raw_df.filter(is_before_cutover)))
    table.merge(1, parse_alarms(raw_df.filter(~is_before_cutover)))
    return events.with_alarm_types_as_string(table.events())


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare event counts and sizes across several session gap thresholds."""
    return events.sweep_gap_limits(read_table(spark, data_dir, "alarms"))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the time since a camera's previous alarm, by alarm type."""
    return gaps.gap_quantiles(read_table(spark, data_dir, "alarms"))


def learned_gap_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each camera's session gap threshold from its alarm inter-arrival times."""
    return gaps.learn_gap_thresholds(read_table(spark, data_dir, "alarms"))


def camera_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find camera idle periods longer than three days, including ongoing ones."""
    return events.idle_periods(read_table(spark, data_dir, "alarms"))


def event_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's verdict, time to first acknowledgement and dispatch status."""
    return events.event_outcomes(
        *read_tables(spark, data_dir, "alarms", "dispositions")
    )


def noise_reduction_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much sessionizing alarms into events reduces each site's volume."""
    return events.noise_reduction(
        *read_tables(spark, data_dir, "alarms", "cameras", "sites")
    )


def site_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incidents that involve multiple cameras at the same site."""
    return co_firing.site_incidents(*read_tables(spark, data_dir, "alarms", "cameras"))


def co_firing_camera_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find camera pairs whose event starts repeatedly co-occur, which suggests overlapping fields of view."""
    return co_firing.co_firing_pairs(*read_tables(spark, data_dir, "alarms", "cameras"))


def co_firing_camera_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cameras into connected components of the co-occurrence graph."""
    return co_firing.co_firing_groups(
        *read_tables(spark, data_dir, "alarms", "cameras")
    )


def recent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each raw alarm, count the alarms on the same camera in the preceding minute."""
    raw_df = read_table(spark, data_dir, "raw_alarms")
    alarms = parse_alarms(raw_df).select("line_no", "alarm_id", "camera_id", "alarm_ts")
    return trailing.recent_counts(
        alarms, flooded=trailing.has_hot_block(raw_df, parse=parse_alarms)
    )


def recent_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alarm's trailing counts over four windows, from 2.5 seconds to one day."""
    counts_df = trailing.trailing_counts(
        read_table(spark, data_dir, "alarms"), FEATURE_WINDOWS
    )
    return counts_df.select("alarm_id", "camera_id", *FEATURE_WINDOWS)


def false_alarm_rate_by_recent_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute false-alarm rates by alarm type and trailing count, to show whether they rise after a burst."""
    return trailing.false_alarm_rate_by_burst(
        *read_tables(spark, data_dir, "alarms", "dispositions")
    )
