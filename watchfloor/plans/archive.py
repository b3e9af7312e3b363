"""Queries that load, search and expire dispositions. They operate on copies written to scratch directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from watchfloor.functions.times import Instant
from watchfloor.jobs import archiving
from watchfloor.jobs.disposition_load import DispositionTable
from watchfloor.operators import dispositions as disposition_operators
from watchfloor.operators.response_times import approximate_dispatch_percentiles
from watchfloor.operators.verdicts import camera_owners
from watchfloor.sources.archive import WorkingArchive
from watchfloor.sources.tables import read_table, read_tables
from watchfloor.sources.workspace import create_scratch_dir


def load_disposition_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load console messages into the dispositions table and return each message's validation result."""
    feed, dispositions, alarms = read_tables(
        spark, data_dir, "disposition_feed", "dispositions", "alarms"
    )
    table = DispositionTable(
        spark, create_scratch_dir(spark, "dispositions")
    ).create_if_missing(dispositions)
    table.load(feed, alarms)
    return table.verdicts().select(
        "message_id", "disposition_id", "alarm_id", "verdict"
    )


def write_disposition_history(
    spark: SparkSession, data_dir: str, created_at: Instant = "2026-06-26"
) -> DataFrame:
    """Add the current dispositions to the month-partitioned archive and return the archive."""
    history, dispositions, alarms = read_tables(
        spark, data_dir, "disposition_history", "dispositions", "alarms"
    )
    archive = WorkingArchive(history)
    archiving.archive_dispositions(
        archive,
        dispositions,
        alarms,
        created_at,
        create_scratch_dir(spark, "quarantine"),
    )
    return archive.read()


def lookup_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived dispositions that match each lookup's camera, time range and outcome."""
    history, lookups = read_tables(
        spark, data_dir, "disposition_history", "history_lookups"
    )
    return archiving.search_batch(WorkingArchive(history), lookups).select(
        "lookup_id",
        "alarm_id",
        "alarm_ts",
        "disposition_id",
        "camera_id",
        "outcome",
        "operator_id",
        "acknowledged_at",
        "dispatched_at",
    )


def expire_dispositions(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = "2026-06-15",
    months: int = archiving.RETENTION_MONTHS,
) -> DataFrame:
    """Apply the retention policy to the archive and report which monthly partitions were kept or dropped."""
    return archiving.drop_expired_partitions(
        WorkingArchive(read_table(spark, data_dir, "disposition_history")),
        as_of,
        months,
    )


def archive_partition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly, weekly and daily archive partitioning by the scan cost of the logged lookups."""
    history, lookups = read_tables(
        spark, data_dir, "disposition_history", "history_lookups"
    )
    return disposition_operators.compare_partitionings(history, lookups)


def monthly_outcome_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's monthly false-alarm rate with a year-over-year comparison."""
    history, cameras, sites = read_tables(
        spark, data_dir, "disposition_history", "cameras", "sites"
    )
    return disposition_operators.monthly_outcome_trend(
        history, camera_owners(cameras, sites)
    )


def approx_dispatch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate dispatch-time percentiles per customer over the full archive."""
    return approximate_dispatch_percentiles(
        *read_tables(spark, data_dir, "disposition_history", "cameras", "sites")
    )
