"""Data-quality validation and profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.operators import quality, raw_alarms
from watchfloor.sources.drop_folder import parse_files
from watchfloor.sources.tables import (
    read_table,
    read_tables,
    register_tables,
    repartition_if_small,
)


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five relational tables for SQL queries and return a profile of each."""
    return quality.profile_tables(register_tables(spark, data_dir))


def audit_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uniqueness, not-null, foreign key and domain violations in the relational tables and disposition feed."""
    return quality.audit_constraints(
        {name: read_table(spark, data_dir, name) for name in quality.CONSTRAINTS}
    )


def normalize_timestamps(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each raw alarm's timestamp normalized to UTC, or the reason it is invalid."""
    normalized = raw_alarms.normalize_timestamps(
        read_table(spark, data_dir, "raw_alarms"), strict=strict
    )
    return normalized.select("line_no", "timestamp_text", "alarm_ts", "reason")


def alarm_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict validation result for each delivered CSV file."""
    parsed = parse_files(
        repartition_if_small(read_table(spark, data_dir, "alarm_files"))
    )
    return parsed.select("file_name", "verdict", "record_count", "bad_time_count")


def reconcile_csv_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alarms that are missing or mismatched between the raw CSV and the ingestion store."""
    raw, stored = read_tables(spark, data_dir, "raw_alarms", "alarm_events")
    return quality.reconcile(raw_alarms.parse_alarms(raw), stored)


def metadata_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys, JSON types and numeric ranges in the stored alarms' free-form metadata."""
    return quality.profile_metadata(
        repartition_if_small(read_table(spark, data_dir, "alarm_events"))
    )


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw alarms that would be dropped at each allowed-lateness threshold."""
    return raw_alarms.lateness_profile(
        raw_alarms.parse_alarms(read_table(spark, data_dir, "raw_alarms"))
    )


def profile_raw_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw alarms of each camera.

    Report invalid, non-UTC, out-of-order and duplicate timestamps, duplicate rows, reused IDs and the longest gap.
    """
    return raw_alarms.profile_by_camera(read_table(spark, data_dir, "raw_alarms"))
