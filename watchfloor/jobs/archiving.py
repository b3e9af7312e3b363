"""Load, search and apply retention to the monthly disposition archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from watchfloor.functions.times import (
    Instant,
    timestamp_lit,
    add_micros,
    to_utc,
    utc_month,
)
from watchfloor.operators.dispositions import (
    clip_lookups_to_archive,
    validate_dispositions,
    match_lookups,
)
from watchfloor.operators.ordered import first_per_key
from watchfloor.operators.reports import in_period
from watchfloor.session import run_concurrently
from watchfloor.sources.archive import ARCHIVE_KEY, MonthlyArchive, WorkingArchive
from watchfloor.sources.exports import write_snapshot
from watchfloor.sources.workspace import materialize

RETENTION_MONTHS = 24


def archive_dispositions(
    archive: MonthlyArchive,
    dispositions: DataFrame,
    alarms: DataFrame,
    created_at: Instant,
    quarantine_path: str,
) -> None:
    """Append new dispositions to the archive, enriched with each alarm's camera and timestamp.

    Input is deduplicated against the archived rows, so a rerun completes a partial load. Each alarm is
    archived once, with its lowest disposition ID. Dispositions with an unknown outcome or alarm are
    written to ``quarantine_path``.
    """
    validated_df = materialize(validate_dispositions(dispositions, alarms))
    valid_df = validated_df.filter(col("reason").isNull())

    def append_new_rows() -> None:
        existing_df = archive.read_months_of(valid_df)
        new_df = valid_df.join(
            existing_df, ["disposition_id", "alarm_ts"], "left_anti"
        ).join(existing_df, ARCHIVE_KEY, "left_anti")
        deduplicated_df = first_per_key(new_df, ARCHIVE_KEY, ["disposition_id"])
        archive.append(
            deduplicated_df.withColumn("created_at", timestamp_lit(created_at))
        )

    rejected_df = validated_df.filter(col("reason").isNotNull())
    run_concurrently(
        archive.spark,
        append_new_rows,
        lambda: write_snapshot(rejected_df, quarantine_path),
    )


def search_camera(
    archive: MonthlyArchive,
    camera_id: int,
    start: Instant,
    end: Instant,
    outcome: str | None = None,
) -> DataFrame:
    """Return a camera's archived dispositions in ``[start, end)``, pruning partitions outside that window."""
    first_month = _month_start(start)
    months = [
        month
        for month in archive.months()
        if month >= first_month and to_utc(month) < to_utc(end)
    ]
    matches = archive.read(months).filter(
        (col("camera_id") == camera_id) & in_period(start, end)
    )
    return matches if outcome is None else matches.filter(col("outcome") == outcome)


def search_batch(archive: MonthlyArchive, lookups: DataFrame) -> DataFrame:
    """Run a batch of lookups, reading only the monthly partitions that overlap a lookup window."""
    archived_months = archive.months() or [date.min]
    lookups = clip_lookups_to_archive(
        lookups,
        timestamp_lit(archived_months[0]),
        timestamp_lit(_month_start(archived_months[-1], months_later=1)),
    )
    month_ranges = (
        lookups.select(utc_month("start_ts"), utc_month(add_micros("end_ts", -1)))
        .distinct()
        .collect()
    )
    months_to_read = [
        month
        for month in archived_months
        if any(first <= month <= last for first, last in month_ranges)
    ]
    return match_lookups(lookups, archive.read(months_to_read))


def first_retained_month(
    as_of: Instant, retention_months: int = RETENTION_MONTHS
) -> date:
    """Return the earliest retained month. The month of ``as_of`` counts as the last of ``retention_months``."""
    if retention_months < 1:
        raise ValueError(f"at least one month must be kept, got {retention_months}")
    return _month_start(as_of, months_later=1 - retention_months)


def list_expired_partitions(
    archive: MonthlyArchive, as_of: Instant, retention_months: int = RETENTION_MONTHS
) -> list[str]:
    """List expired partition directories for the owner of a long-lived archive to delete."""
    cutoff_month = first_retained_month(as_of, retention_months)
    return [
        archive.month_folder(month)
        for month in archive.months()
        if month < cutoff_month
    ]


def drop_expired_partitions(
    archive: WorkingArchive, as_of: Instant, retention_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Drop expired partitions from a working archive and return each month's row counts before and after."""
    cutoff_month = first_retained_month(as_of, retention_months)
    counts_before = materialize(
        archive.read().groupBy("alarm_month").agg(count("*").alias("rows_before"))
    )
    dropped_months = archive.drop_months_before(cutoff_month)
    counts_after = (
        archive.read().groupBy("alarm_month").agg(count("*").alias("rows_after"))
    )
    return counts_before.join(counts_after, "alarm_month", "left").select(
        "alarm_month",
        when(col("alarm_month").isin(dropped_months), "dropped")
        .otherwise("kept")
        .alias("action"),
        "rows_before",
        coalesce("rows_after", lit(0)).alias("rows_after"),
    )


def _month_start(timestamp: Instant, months_later: int = 0) -> date:
    utc_datetime = to_utc(timestamp)
    year, month = divmod(
        utc_datetime.year * 12 + utc_datetime.month - 1 + months_later, 12
    )
    return date(year, month + 1, 1)
